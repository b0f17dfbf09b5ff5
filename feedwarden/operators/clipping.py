"""Iterative outlier trimming (sigma clipping) per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, stddev_pop

from feedwarden.scratch import materialize

# Tolerance that keeps values exactly on the boundary despite floating-point error.
_TIE_MARGIN = 1e-12


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    num_stddevs: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively remove values more than `num_stddevs` standard deviations from the group mean.

    Stops on convergence or after `max_passes`. Returns one row per group with `initial_count`, the
    number of `passes` that removed values, and the `kept_count`, `mean`, `minimum` and `maximum` of
    the remaining values. Rows with a null key or value are ignored.

    A group's remaining values always form an interval, so the data is never rewritten. Each pass
    aggregates the values within the current bounds of each group that has not yet converged.
    """
    value = col(column)
    values = materialize(df.select(*keys, column).dropna())
    aggregations = [
        count("*").alias("kept_count"),
        avg(value).alias("mean"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        (stddev_pop(value) * (num_stddevs * (1 + _TIE_MARGIN))).alias("_reach"),
    ]
    has_outliers = expr(
        "minimum < maximum AND (mean - minimum > _reach OR maximum - mean > _reach)"
    )
    next_interval = [
        expr("passes + 1 AS passes"),
        expr("greatest(minimum, mean - _reach) AS _low"),
        expr("least(maximum, mean + _reach) AS _high"),
    ]
    in_bounds = value.between(col("_low"), col("_high"))

    group_stats = values.groupBy(*keys).agg(
        count("*").alias("initial_count"), lit(0).alias("passes"), *aggregations
    )
    for _ in range(max_passes):
        group_stats = materialize(group_stats)
        if group_stats.where(has_outliers).isEmpty():
            break
        intervals = group_stats.where(has_outliers).select(
            *keys, "initial_count", *next_interval
        )
        trimmed_stats = (
            values.join(intervals, list(keys))
            .where(in_bounds)
            .groupBy(*keys, "initial_count", "passes")
            .agg(*aggregations)
        )
        group_stats = group_stats.where(~has_outliers).unionByName(trimmed_stats)
    return group_stats.drop("_reach")
