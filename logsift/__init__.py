"""logsift: log analytics on Spark.

Turns collections of application log lines into tables of events and reports:
counts by level, hour, host, day, logger and thread; time-of-day interval
reports; rankings; data-quality checks; saved-report validation; incremental
and streaming ingestion. Every job is a composition of Spark DataFrame
operations over Parquet tables, so it scales with the cluster.
"""

__version__ = "0.1.0"
