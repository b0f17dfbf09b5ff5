"""Exact quantiles per group. Spark's `percentile` holds a group's values in one task's memory."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, isnotnull, lit, when

from feedwarden.operators.running import order_by_value, with_running_aggregates, total

PositionFn = Callable[[Column], Column]
"""Maps the number of values in a group to a 1-based position in their sort order."""


def nearest_rank(numerator: int, denominator: int) -> PositionFn:
    """Return a function that computes the position `ceil(n * numerator / denominator)`."""
    return lambda n: call_function(
        "div", n * numerator + (denominator - 1), lit(denominator)
    )


def order_statistics(
    df: DataFrame, keys: Sequence[str], column: str, **positions: PositionFn
) -> DataFrame:
    """Return one row per group with `value_count` and the value of `column` at each named position.

    Nulls are ignored, and groups that contain only nulls are omitted.
    """
    histogram_df = (
        df.where(isnotnull(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("_copies"))
    )
    running_count = total(col("_copies"))
    ranked_df = with_running_aggregates(
        histogram_df,
        keys,
        order_by_value(column),
        earlier={"_smaller": running_count},
        later={"_larger": running_count},
    )

    def value_at(position_fn: PositionFn) -> Column:
        return F.max(
            when(col("_smaller") < position_fn(col("value_count")), col(column))
        )

    return (
        ranked_df.withColumn("value_count", expr("_smaller + _copies + _larger"))
        .groupBy(*keys, "value_count")
        .agg(
            *(
                value_at(position_fn).alias(name)
                for name, position_fn in positions.items()
            )
        )
    )


def median_by_group(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the median of `column` per group, averaging the middle values for an even count."""
    lower_rank = nearest_rank(1, 2)
    middle_values_df = order_statistics(
        df, keys, column, _lower=lower_rank, _upper=lambda n: lower_rank(n + 1)
    )
    return middle_values_df.select(
        *keys, ((col("_lower") + col("_upper")) / 2).alias(output_col)
    )
