"""Loading the Parquet tables a log collection is stored in.

A tables folder holds one Parquet file or folder per table:

* ``log_lines``: one row per delivered line (re-deliveries repeat a ``line_id``)
* ``log_files``: one row per file found in the log directories
* ``report_lines``: text lines of report files written by earlier runs
* ``report_requests``: stored parameter sets for report runs
* ``incident_labels``: operator labels for host-hours
* ``host_zones``: the time zone of each host's clock
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# The columns of each table. Reading with a declared schema skips the job that
# would read file footers to infer one, and a table of different types fails
# at the read instead of inside a job.
SCHEMAS = {
    "log_lines": "line_id long, file_id long, host string, line_no long, value string, received_at timestamp_ntz",
    "log_files": (
        "file_id long, path string, host string, log_date date, compression string, line_ending string, "
        "arrived_at timestamp_ntz"
    ),
    "report_lines": (
        "entry_id long, run_id long, report string, part_file string, line_no int, line string, "
        "written_at timestamp_ntz"
    ),
    "report_requests": (
        "request_id long, name string, line_pattern string, pattern string, start_time string, "
        "end_time string, levels array<string>, bucket_ms long, out_dir string"
    ),
    "incident_labels": (
        "label_id long, host string, log_date date, hour_of_day int, incident int, labeled_at timestamp_ntz"
    ),
    "host_zones": "zone_id long, host string, zone string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; Parquet gives column pruning and filter push-down."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "log_lines")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "log_files")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "report_lines")


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "report_requests")


def incident_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "incident_labels")


def host_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "host_zones")
