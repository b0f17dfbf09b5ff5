"""Streaming trip audit for files whose rows arrive incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwarden.operators.columns import nans_to_nulls
from feedwarden.operators.rules import any_violation
from feedwarden.plans.trips import checks
from feedwarden.streaming.job import StreamJob


class RunningAudit(StreamJob):
    """Maintains an audit result per monthly file. The state is one row of counters per file."""

    output_mode = "update"
    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.verdicts = self.table(
            "verdicts",
            "source_file string, rows_seen bigint, error_rows bigint, first_error_trip_id bigint, "
            "reversed_rows bigint, zero_duration_rows bigint, negative_fare_rows bigint, "
            "passing boolean",
            ["source_file"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        counters = (
            "count(*) AS rows_seen",
            "count_if(has_error) AS error_rows",
            "min(if(has_error, trip_id, NULL)) AS first_error_trip_id",
            f"count_if({checks.NEGATIVE_DURATION}) AS reversed_rows",
            f"count_if({checks.ZERO_DURATION}) AS zero_duration_rows",
            f"count_if({checks.NEGATIVE_FARE}) AS negative_fare_rows",
        )
        return (
            nans_to_nulls(stream)
            .withColumn("has_error", any_violation(checks.ERROR_CHECKS))
            .groupBy("source_file")
            .agg(*map(expr, counters))
            .withColumn("passing", col("error_rows") == 0)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.verdicts.write(batch_id, batch)

    def read(self) -> DataFrame:
        return self.verdicts.read()
