"""Select one row per group, and join group-level data back onto the rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from feedwarden.operators.columns import quoted


def _select_row_per_group(
    df: DataFrame, keys, order_by, select_fn, aggregates: dict[str, Column]
) -> DataFrame:
    value_cols = [
        quoted(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    ]
    selected_row = select_fn(struct(*value_cols), struct(*order_by)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(
            selected_row,
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        .select(*keys, "_row.*", *aggregates)
        .select(*(quoted(name) for name in dict.fromkeys([*df.columns, *aggregates])))
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row of each group by `order_by`, with optional group-level aggregates.

    Unlike `dropDuplicates`, this is deterministic. Unlike a window, it uses partial aggregation,
    so a hot key shuffles only one row per task.
    """
    return _select_row_per_group(df, keys, order_by, min_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row of each group by `order_by`; see `keep_first`."""
    return _select_row_per_group(df, keys, order_by, max_by, aggregates)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether plan statistics put `df` within the broadcast threshold. Runs no Spark job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `groups_df`, which has at most one row per group, onto `df` with null-safe keys.

    The join key is a single struct. Besides being null-safe, this forces a separate shuffle of
    `groups_df` even when it was just aggregated on the same keys, which matters because Spark
    splits a skewed partition only if both sides come directly from a shuffle. Spark decides by size
    whether to broadcast `groups_df` instead. If `groups_df` is materialized, its size is known at
    planning time, and a small one avoids shuffling `df` at all.
    """
    join_key = struct(*keys)
    groups_df = groups_df.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key).join(groups_df, "_group", how).drop("_group")
    )
