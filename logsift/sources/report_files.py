"""Report folders: headerless ``key,value`` CSV text, one folder per report.

Reports are aggregates whose row count is bounded by their key domain (four
levels, at most a hundred hour texts), so writing them as one ordered file is
cheap; the heavy work happened before the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import refuse_existing


def write_report(
    df: DataFrame, path: str, order: Sequence[str | Column] = (), columns: Sequence[str] | None = None
) -> str:
    """Write ``df`` as headerless CSV into a new folder; refuse an existing one.

    With ``order`` the rows land in one part file in that order; ``columns``
    picks the written columns after sorting (default: all).
    """
    refuse_existing(df.sparkSession, path)
    out = df
    if order:
        out = df.repartition(1).sortWithinPartitions(*order)
    if columns is not None:
        out = out.select(*columns)
    out.write.mode("errorifexists").csv(path, header=False, quote='"', escape='"')
    return path


def read_report(spark: SparkSession, path: str, key: str = "key", value: str = "n") -> DataFrame:
    """Read a report folder back as typed rows without inferring types.

    Keys stay text (an hour ``01`` stays ``01``); a malformed row fails the read,
    and an empty count, which the CSV reader would turn into null, fails too.
    """
    df = spark.read.schema(f"`{key}` string, `{value}` long").csv(path, header=False, mode="FAILFAST")
    return df.select(
        key,
        F.coalesce(F.col(value), F.raise_error(F.lit(f"empty count in report {path}")).cast("long")).alias(value),
    )


def write_split_report(df: DataFrame, path: str, key: str = "level", isolate: Sequence[str] = ("INFO",)) -> DataFrame:
    """Write rows with keys in ``isolate`` to ``bucket=1`` and all others to ``bucket=0``.

    Within each folder rows are sorted by key. Returns ``(bucket, key, ...)``.
    """
    refuse_existing(df.sparkSession, path)
    split = df.select(
        F.when(F.col(key).isin(*isolate), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("bucket"), *df.columns
    )
    (
        split.repartition("bucket")
        .sortWithinPartitions("bucket", key)
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .csv(path, header=False)
    )
    return split


def write_single_csv(
    df: DataFrame, path: str, order: Sequence[str | Column], columns: Sequence[str] | None = None
) -> str:
    """Deliver an aggregated report as exactly one CSV file, rows in ``order``."""
    return write_report(df, path, order, columns)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the part files of a written folder (markers excluded)."""
    from logsift.session import list_files

    return [n for n in list_files(spark, path) if not n.startswith(("_", "."))]
