"""Running aggregates over ordered groups that may be too large for one task.

A window processes each group in a single task. Here each group is range-partitioned into slices.
One window runs within each slice, and a second, over one summary row per slice, carries in the
aggregate of the preceding slices. Row numbers, lags, leads and as-of lookups all reduce to this.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    minute,
    monotonically_increasing_id,
    shiftright,
    signum,
    struct,
    unix_date,
    zeroifnull,
)

from feedwarden.scratch import materialize


@dataclass(frozen=True, eq=False)
class SlicedOrder:
    """Sort columns that order a group without ties, and a slice id non-decreasing in that order."""

    columns: Sequence[str]
    slice: Column


def order_by_id(column: str) -> SlicedOrder:
    """Order by a sequential id, with 65,536 ids per slice."""
    return SlicedOrder([column], shiftright(column, 16))


def order_by_time(column: str, *tie_breakers: str) -> SlicedOrder:
    """Order by a wall-clock timestamp, with one slice per minute."""
    epoch_hour = unix_date(col(column).cast("date")).cast("long") * 24 + hour(column)
    return SlicedOrder([column, *tie_breakers], epoch_hour * 60 + minute(column))


def order_by_value(column: str) -> SlicedOrder:
    """Order by a number, with log-scale slices spanning about 0.1% of their values' magnitude."""
    return SlicedOrder([column], signum(column) * floor(log1p(F.abs(column)) * 1024))


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of `value`, and a function that merges two nullable partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null for an empty window."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum, which is null for an empty window."""
    return RunningAggregate(value, F.min, least)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], direction
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: SlicedOrder,
    earlier: Mapping[str, RunningAggregate],
    later: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over the preceding (`earlier`) and following (`later`) rows in each group."""
    slice_keys = ["_group", "_slice"]
    slice_aggs = []
    across_slices = {}
    within_slice = {}
    merged_cols = {}
    for aggregates, direction in ((earlier, asc), (later, desc)):
        for name, agg in aggregates.items():
            carry_col = f"_carried_{name}"
            agg_expr = agg.aggregate(agg.value)
            slice_aggs.append(agg_expr.alias(carry_col))
            cross_slice_window = _preceding_rows_window(
                ["_group"], ["_slice"], direction
            )
            across_slices[carry_col] = agg.aggregate(carry_col).over(cross_slice_window)
            within_slice[name] = agg_expr.over(
                _preceding_rows_window(slice_keys, order.columns, direction)
            )
            merged_cols[name] = agg.merge(col(carry_col), col(name))

    # A struct key is null-safe and lets the window and the join share one shuffle.
    sliced_df = frame.withColumns({"_group": struct(*keys), "_slice": order.slice})
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*slice_aggs)
        .withColumns(across_slices)
        # Most groups fit in one slice and have no carry, which keeps this side of the join small.
        .dropna(how="all", subset=list(across_slices))
    )
    joined_df = sliced_df.withColumns(within_slice).join(carry_df, slice_keys, "left")
    return joined_df.withColumns(merged_cols).drop(*slice_keys, *across_slices)


def with_preceding_aggregates(
    frame: DataFrame, keys: Sequence[str], order: SlicedOrder, **folds: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in each row's group."""
    return with_running_aggregates(frame, keys, order, earlier=folds, later={})


def over_later(
    frame: DataFrame, keys: Sequence[str], order: SlicedOrder, **folds: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the following rows in each row's group."""
    return with_running_aggregates(frame, keys, order, earlier={}, later=folds)


def with_row_number(
    frame: DataFrame, keys: Sequence[str], order: SlicedOrder, output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group."""
    counted_df = with_preceding_aggregates(
        frame, keys, order, **{output_col: total(lit(1))}
    )
    return counted_df.withColumn(output_col, col(output_col) + 1)


def with_global_row_number(
    frame: DataFrame, order_cols: Sequence[str], output_col: str, first: int
) -> DataFrame:
    """Add `output_col` with a global row number starting at `first`, sorted by any `order_cols`."""
    helper_cols = {"_whole": lit(0), "_place": monotonically_increasing_id()}
    indexed_df = materialize(frame.orderBy(*order_cols).withColumns(helper_cols))
    numbered_df = with_row_number(
        indexed_df, ["_whole"], order_by_id("_place"), output_col
    )
    return numbered_df.withColumn(output_col, col(output_col) + (first - 1)).drop(
        *helper_cols
    )
