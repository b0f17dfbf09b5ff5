"""Incremental recomputation that keeps order-dependent results exact on out-of-order input."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedwarden.batch_planning import broadcast_if_small, tune_for_tables
from feedwarden.functions.times import add_seconds
from feedwarden.operators.groups import join_groups
from feedwarden.scratch import materialize
from feedwarden.sinks.versioned import VersionedTable


def _build_disjunction(conditions: list[str]) -> str:
    """Combine conditions with OR as a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_disjunction(conditions[:mid])}) OR ({_build_disjunction(conditions[mid:])})"


def read_tails(
    table: VersionedTable, time_col: str, lower_bounds: DataFrame, before: int
) -> DataFrame:
    """Read the rows of each group in `lower_bounds` at or after its earliest `since`.

    Rows of those groups with a null `time_col` are included.

    The table must be clustered by group into a fixed number of buckets. The scan filters each
    bucket by its own start date, so a late row widens the scan for that bucket only.
    """
    keys = lower_bounds.drop("since").columns
    lower_bounds = lower_bounds.dropna(subset="since")
    buckets_by_date = defaultdict(list)
    start_dates = lower_bounds.groupBy(expr(table.clustered_by)).agg(
        expr("string(date(min(since)))")
    )
    for bucket, start_date in start_dates.collect():
        buckets_by_date[start_date].append(str(bucket))
    predicates = [
        f"_cluster IN ({', '.join(buckets)}) AND ({time_col} IS NULL OR {time_col} >= TIMESTAMP_NTZ '{start_date}')"
        for start_date, buckets in buckets_by_date.items()
    ]
    group_bounds = lower_bounds.groupBy(*keys).agg(F.min("since").alias("since"))

    def filter_tails(df: DataFrame) -> DataFrame:
        candidates = join_groups(
            df.where(_build_disjunction(predicates)),
            broadcast_if_small(group_bounds),
            keys,
        )
        return candidates.where(f"({time_col} < since) IS NOT TRUE")

    return table.read(before, narrow=filter_tails)


@dataclass(frozen=True)
class TailRecomputation:
    """Recomputes only the affected time range of each group that a batch changes.

    `compute` transforms a group's `inputs`, ordered by `time`, into `results`. Each result depends
    only on the inputs from its `span_start` until `reach_seconds` after its `span_end` (null while
    the span is open). A change therefore invalidates only the results whose range ends after it.
    """

    inputs: VersionedTable
    results: VersionedTable
    keys: Sequence[str]
    time: str
    span_start: str
    span_end: str
    compute: Callable[[DataFrame], DataFrame]
    reach_seconds: float = 0

    def apply(self, changed_inputs: DataFrame, version: int) -> DataFrame:
        """Update the results for the input rows changed in `version` and return the changed results."""
        tune_for_tables(changed_inputs)
        if version == 0:
            return self.results.write(version, self.compute(changed_inputs))
        change_times = changed_inputs.selectExpr(*self.keys, f"{self.time} AS since")
        result_bounds = change_times.withColumn(
            "since", add_seconds(col("since"), -self.reach_seconds)
        )
        stale_results = materialize(
            read_tails(self.results, self.span_end, result_bounds, before=version)
        )
        tune_for_tables(changed_inputs, stale_results)
        input_bounds = change_times.union(
            stale_results.selectExpr(*self.keys, self.span_start)
        )
        affected_inputs = read_tails(
            self.inputs, self.time, input_bounds, before=version + 1
        )
        return self.results.write(
            version, self.compute(affected_inputs), replacing=stale_results
        )
