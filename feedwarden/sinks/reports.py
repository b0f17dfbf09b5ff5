"""Append-only report tables that preserve the results of earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedwarden.functions.times import time_literal, utc_now


def append_report(report: DataFrame, location: str) -> DataFrame:
    """Append `report` with a `run_at` timestamp and return the rows stored for this run."""
    run_at = time_literal(utc_now())
    timestamped = report.withColumn("run_at", run_at)
    timestamped.write.mode("append").parquet(location)
    stored = report.sparkSession.read.schema(timestamped.schema).parquet(location)
    return stored.where(col("run_at") == run_at)
