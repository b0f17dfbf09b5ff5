"""Streaming jobs for admission records. Each delivery must arrive within a single micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from feedwarden.operators.columns import escape_formulas
from feedwarden.operators.groups import join_groups
from feedwarden.plans.admissions.deliveries import assess_deliveries
from feedwarden.plans.admissions.outputs import CLEAN_SCHEMA, QUARANTINE_SCHEMA
from feedwarden.plans.admissions.records import FIELDS, RULES, validate
from feedwarden.plans.stays.current import DELIVERY_CLUSTER_EXPR, StayTable
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently, get_io_task_count
from feedwarden.streaming.job import StreamJob

_WARD = ("site_id", "ward")

# Costs up to this limit are summed as decimals, so retracting one leaves no rounding error.
_EXACT_COST_LIMIT = 1e15


class CleanDeliveries(StreamJob):
    """Splits deliveries into clean and quarantine tables, and records each delivery in a ledger.

    Deliveries already in the ledger are skipped, so the job is idempotent for duplicate deliveries
    as well as replayed batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = self.table("clean", CLEAN_SCHEMA)
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self.ledger = self.table(
            "ledger",
            "delivery_id bigint, source_file string, received_at timestamp_ntz, status string, "
            "failure string, total_rows bigint, output_rows bigint, invalid_rows bigint",
            clustered_by=DELIVERY_CLUSTER_EXPR,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delivery_ids = materialize(batch.select("delivery_id").distinct())
        processed = materialize(self.ledger.lookup(delivery_ids, before=batch_id))
        assessment = assess_deliveries(
            join_groups(batch, processed, ["delivery_id"], "left_anti")
        )
        outcomes = assessment.summary.selectExpr(
            "*", "if(failure IS NULL, 'succeeded', 'failed') AS status"
        )
        run_concurrently(
            self.spark,
            lambda: self.clean.write(
                batch_id, escape_formulas(assessment.publishable, FIELDS)
            ),
            lambda: self.quarantine.write(
                batch_id, escape_formulas(assessment.rejected, FIELDS)
            ),
        )
        self.ledger.write(batch_id, outcomes)

    def read(self) -> DataFrame:
        """Return each delivery's status with totals from the clean and quarantine tables."""
        clean = self.clean.read().groupBy("delivery_id")
        quarantined = self.quarantine.read().groupBy("delivery_id")
        clean_aggs = [
            count("*").alias("clean_rows"),
            F.sum("cost_eur").alias("clean_cost_eur"),
        ]
        return (
            self.ledger.read()
            .select("delivery_id", "status")
            .join(clean.agg(*clean_aggs), "delivery_id", "left")
            .join(
                quarantined.agg(count("*").alias("quarantined_rows")),
                "delivery_id",
                "left",
            )
            .fillna(0)
        )


class RejectRates(StreamJob):
    """Tracks each site's invalid record rate in sliding windows that start every midnight."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.state_partitions = get_io_task_count(spark)
        self.rates = self.table(
            "rates",
            "site_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
            "total_rows bigint, invalid_rows bigint, reject_rate double, top_rule string",
            ["site_id", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        rule_ranks_sql = ", ".join(
            f"struct(-count_if(find_in_set('{rule}', failed_rules) > 0) AS rank, '{rule}' AS rule)"
            for rule in RULES
        )
        agg_exprs = (
            "count(*) AS total_rows",
            "count_if(NOT is_valid) AS invalid_rows",
            f"least({rule_ranks_sql}).rule AS top_rule",
        )
        return (
            validate(stream)
            .groupBy(
                "site_id", window("received_at", f"{self.window_days} days", "1 day")
            )
            .agg(*map(expr, agg_exprs))
            .selectExpr(
                "site_id",
                "window.start AS window_start",
                "window.end AS window_end",
                "total_rows",
                "invalid_rows",
                "invalid_rows / total_rows AS reject_rate",
                "if(invalid_rows > 0, top_rule, NULL) AS top_rule",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.rates.write(batch_id, batch)

    def read(self) -> DataFrame:
        return self.rates.read()


def _compute_ward_deltas(stays: DataFrame, sign: int) -> DataFrame:
    exceeds_limit = f"cost_eur > {_EXACT_COST_LIMIT}"
    return stays.selectExpr(
        *_WARD,
        f"{sign}L AS stays",
        f"{sign} * length_of_stay_days AS bed_days",
        f"{sign}L * int(readmission) AS readmissions",
        f"CAST(if({exceeds_limit}, 0, {sign} * cost_eur) AS decimal(38, 10)) AS exact_cost",
        f"if({exceeds_limit}, {sign} * cost_eur, 0) AS outsized_cost",
        f"{sign}L * int({exceeds_limit}) AS outsized_stays",
    )


class WardTotals(StreamJob):
    """Maintains ward totals incrementally by adding new stay versions and retracting old ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stays = StayTable(spark, folder)
        self.totals = self.table(
            "totals",
            "site_id bigint, ward string, stays bigint, bed_days bigint, readmissions bigint, "
            "exact_cost decimal(38, 10), outsized_cost double, outsized_stays bigint",
            _WARD,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def sum_by_ward(df: DataFrame) -> DataFrame:
            measures = df.drop(*_WARD).columns
            return df.groupBy(*_WARD).agg(
                *(F.sum(name).alias(name) for name in measures)
            )

        changes = self.stays.merge(batch, batch_id)
        stay_deltas = _compute_ward_deltas(changes.after, 1).unionByName(
            _compute_ward_deltas(changes.before, -1)
        )
        ward_deltas = materialize(sum_by_ward(stay_deltas))
        previous_totals = self.totals.lookup(
            ward_deltas.select(*_WARD), before=batch_id
        )
        updated_totals = sum_by_ward(previous_totals.unionByName(ward_deltas)).where(
            "stays > 0"
        )
        self.totals.write(
            batch_id, updated_totals, replacing=ward_deltas.select(*_WARD)
        )

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            *_WARD,
            "stays",
            "bed_days",
            "double(exact_cost) + if(outsized_stays > 0, outsized_cost, 0) AS total_cost_eur",
            "readmissions",
        )
