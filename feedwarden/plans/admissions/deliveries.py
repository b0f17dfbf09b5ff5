"""Validate and deduplicate deliveries, and decide which ones can be published.

One query plan handles any number of deliveries. The rows of a large delivery are only grouped by
stay, and are pre-aggregated to counts before being grouped by delivery, so large deliveries do not
cause data skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from feedwarden.batch_planning import tune_for_tables
from feedwarden.operators.columns import evaluate_once
from feedwarden.operators.groups import is_broadcastable, join_groups, keep_first
from feedwarden.plans.admissions import reaudit
from feedwarden.plans.admissions.records import FIELDS, STAY_DEDUP_KEY, enrich, validate
from feedwarden.scratch import materialize

SUMMARY_COUNTERS = (
    "total_rows",
    "valid_rows",
    "invalid_rows",
    "duplicates_removed",
    "processed_rows",
    *reaudit.COUNTERS,
    "output_rows",
    "invalid_rows_written",
)

# The fields that deduplication, enrichment and the re-audit read.
_REQUIRED_FIELDS = (*STAY_DEDUP_KEY, "age", "cost_eur", "readmission")

# A delivery with at most this many records (about 15 MB) is small enough for a single task.
_SMALL_DELIVERY = 50_000


def process_records(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the first valid record per delivery and stay, enriched, with at least `fields`.

    All fields are validated, but those unused downstream are dropped before the shuffle.
    """
    unused_fields = [
        field for field in FIELDS if field not in (*fields, *_REQUIRED_FIELDS)
    ]
    valid_df = (
        validate(records)
        .where("is_valid")
        .drop("is_valid", "failed_rules", *unused_fields)
    )
    return enrich(keep_first(valid_df, ["delivery_id", *STAY_DEDUP_KEY], ["record_id"]))


def get_publishable_stays(
    records: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the processed records of deliveries that pass the re-audit, without publishing."""
    # Both consumers share one scan and shuffle, as long as no later filter is pushed into either.
    stays_df = evaluate_once(process_records(records.drop("source_file"), fields))
    failed_df = reaudit.find_failing_runs(stays_df, "delivery_id")
    if not is_broadcastable(failed_df):
        # Otherwise Spark would shuffle all stays for the join before seeing how few deliveries failed.
        stays_df = materialize(stays_df)
        failed_df = materialize(reaudit.find_failing_runs(stays_df, "delivery_id"))
    return join_groups(stays_df, failed_df, ["delivery_id"], "left_anti")


@dataclass(frozen=True)
class Assessment:
    """The results needed to write the outputs of a batch of deliveries.

    `key` is the column that identifies a delivery, and `order` the one that orders its records.
    `summary` has one row per delivery with its counters and `failure`, null if it is publishable.
    """

    key: str
    order: str
    rejected: DataFrame
    processed: DataFrame
    summary: DataFrame

    @property
    def passed(self) -> DataFrame:
        """The summaries of the deliveries that may be published."""
        return self.summary.where("failure IS NULL")

    @property
    def failed(self) -> DataFrame:
        """The summaries of the deliveries that are blocked from publishing."""
        return self.summary.where("failure IS NOT NULL")

    @property
    def publishable(self) -> DataFrame:
        """The processed records of the deliveries that may be published."""
        return join_groups(
            self.processed, self.failed.select(self.key), [self.key], "left_anti"
        )


def validate_and_deduplicate(
    records: DataFrame, key: str, order: str, all_small: bool = False
) -> DataFrame:
    """Return all invalid records and the first valid record per stay, with a `copies` count.

    With `all_small`, no stay can be a hot key, so the raw rows are repartitioned by delivery. This
    shuffles fewer bytes than partial aggregation and avoids the sort that it requires.
    """
    # Give each invalid record a unique group key to exclude it from deduplication.
    validated_df = validate(records).withColumn(
        "_apart", expr(f"if(is_valid, NULL, {order})")
    )
    if all_small:
        validated_df = validated_df.repartition(key)
    return keep_first(
        validated_df, [key, *STAY_DEDUP_KEY, "_apart"], [order], copies=count("*")
    ).drop("_apart")


def _validate_and_deduplicate_by_size(
    records: DataFrame, key: str, order: str
) -> DataFrame:
    """Validate and deduplicate, partitioning small deliveries by `key` and large ones by stay."""
    large_keys_df = materialize(
        records.groupBy(key).count().where(col("count") > _SMALL_DELIVERY)
    )
    if large_keys_df.isEmpty():
        return validate_and_deduplicate(records, key, order, all_small=True)
    small_df = join_groups(records, large_keys_df, [key], "left_anti")
    large_df = join_groups(records, large_keys_df, [key], "left_semi")
    return validate_and_deduplicate(small_df, key, order, all_small=True).unionByName(
        validate_and_deduplicate(large_df, key, order)
    )


def summarize_deliveries(
    deduped_df: DataFrame,
    key: str,
    order: str,
    attributes: Sequence[str],
    metadata_df: DataFrame | None = None,
) -> Assessment:
    """Count and re-audit the materialized output of `validate_and_deduplicate`.

    Each summary includes the `attributes` columns, which are constant within a delivery, and the
    delivery's row from `metadata_df`, if given.
    """
    processed_df = enrich(deduped_df.where("is_valid")).drop(
        "is_valid", "failed_rules", "copies"
    )

    count_exprs = (
        "sum(copies) AS total_rows",
        "sum(if(is_valid, copies, 0)) AS valid_rows",
        "count_if(NOT is_valid) AS invalid_rows",
        "sum(copies - 1) AS duplicates_removed",
        "count_if(is_valid) AS processed_rows",
    )
    counts_df = deduped_df.groupBy(key, *attributes).agg(*map(expr, count_exprs))
    counts_df = counts_df.withColumn("column_names", lit(processed_df.columns))
    audited_df = reaudit.report(counts_df, processed_df, key)
    summary_df = audited_df.selectExpr(
        "* EXCEPT (column_names, first_failure)",
        "first_failure AS failure",
        "if(first_failure IS NULL, processed_rows, 0) AS output_rows",
        "invalid_rows AS invalid_rows_written",
    )
    if metadata_df is not None:
        summary_df = summary_df.join(metadata_df, key)
    rejected_df = deduped_df.where("NOT is_valid").drop("is_valid", "copies")
    return Assessment(key, order, rejected_df, processed_df, materialize(summary_df))


def assess_deliveries(records: DataFrame) -> Assessment:
    """Validate, deduplicate and re-audit deliveries, parsing and shuffling each record once."""
    deduped_df = materialize(
        _validate_and_deduplicate_by_size(records, "delivery_id", "record_id")
    )
    tune_for_tables(deduped_df)
    return summarize_deliveries(
        deduped_df, "delivery_id", "record_id", ("source_file", "received_at")
    )


def split_into_two_loads(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into two consecutive loads at the midpoint id, keeping deliveries intact."""
    min_id, max_id = records.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    in_first_load = col("delivery_id") <= ((min_id or 0) + (max_id or 0)) // 2
    return records.where(in_first_load), records.where(~in_first_load)
