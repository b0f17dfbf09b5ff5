"""Profile trip data to tune audit rules and detect outliers that fixed range checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from feedwarden.functions.numbers import finite_or_null
from feedwarden.operators.clipping import clip_outliers
from feedwarden.operators.columns import evaluate_once, quoted
from feedwarden.operators.groups import join_groups
from feedwarden.operators.quantiles import nearest_rank, order_statistics
from feedwarden.plans.trips.enrich import METRICS, add_derived_columns, enrich
from feedwarden.plans.trips.layout import ZONE_COLUMNS
from feedwarden.scratch import materialize

PERCENTILES = (1, 50, 95, 99)


def profile_columns(trips: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and mode for each numeric column, per file."""
    numeric_fields = [
        field
        for field in trips.schema
        if isinstance(field.dataType, NumericType) and field.name != "trip_id"
    ]
    # Also keep integers as bigint, because distinct large values can round to the same double.
    stack_args = ", ".join(
        f"{index}, double({quoted(field.name)}), "
        f"bigint({quoted(field.name) if isinstance(field.dataType, IntegralType) else 'NULL'})"
        for index, field in enumerate(numeric_fields)
    )
    statistics = (
        "sum(if(value IS NULL, count, 0)) AS missing_rows",
        "sum(present) AS present_rows",
        "count(value) AS distinct_values",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "try_divide(sum(value * count), sum(present)) AS mean_value",
        "min_by(value, struct(-present, value)) AS top_value",
        "max(present) AS top_rows",
    )
    return (
        trips.selectExpr(
            "source_file",
            f"stack({len(numeric_fields)}, {stack_args}) AS (column, value, whole)",
        )
        .groupBy(
            "source_file",
            "column",
            finite_or_null(col("value")).alias("value"),
            "whole",
        )
        .count()
        .withColumn("present", expr("if(value IS NULL, 0, count)"))
        .groupBy("source_file", "column")
        .agg(*map(expr, statistics))
        .withColumn(
            "column", get(lit([field.name for field in numeric_fields]), "column")
        )
        .withColumnRenamed("column", "column_name")
    )


def estimate_percentiles(trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate metric percentiles per pickup zone, within a `1 / accuracy` relative rank error."""
    fractions = [pct / 100 for pct in PERCENTILES]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(metric, fractions, accuracy).alias("estimates"),
        )
        for metric in METRICS
    ]
    return (
        enrich(trips.where("pulocationid IS NOT NULL"))
        .withColumns({metric: finite_or_null(col(metric)) for metric in METRICS})
        .groupBy("pulocationid")
        .agg(array(*summaries).alias("summaries"))
        .select("pulocationid", inline("summaries"))
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .withColumn("pct", get(lit(list(PERCENTILES)), "position"))
        .select("pulocationid", "metric", "pct", "value_count", "estimate")
    )


def find_route_fare_outliers(
    trips: DataFrame, min_trips: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find trips with fares more than `iqr_multiplier` IQRs outside their route's quartiles."""
    fare = col("fare_amount")
    fares = (
        trips.select("trip_id", *ZONE_COLUMNS, fare)
        .dropna(subset=list(ZONE_COLUMNS))
        .where(finite_or_null(fare) > 0)
    )
    quartiles = order_statistics(
        fares, ZONE_COLUMNS, "fare_amount", q1=nearest_rank(1, 4), q3=nearest_rank(3, 4)
    ).withColumnRenamed("value_count", "route_trips")
    eligible_routes = materialize(quartiles.where(col("route_trips") >= min_trips))
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return (
        join_groups(fares, eligible_routes, ZONE_COLUMNS)
        .withColumn(
            "side", when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
        )
        .where("side IS NOT NULL")
    )


def compute_clipped_speed_bounds(trips: DataFrame) -> DataFrame:
    """Compute plausible speed bounds per pickup zone by iteratively removing outliers."""
    speeds = evaluate_once(
        add_derived_columns(trips).select("pulocationid", "average_speed_mph")
    )
    valid_speeds = speeds.where(finite_or_null(col("average_speed_mph")) > 0)
    return clip_outliers(
        valid_speeds, ["pulocationid"], "average_speed_mph"
    ).selectExpr(
        "pulocationid",
        "initial_count AS trip_count",
        "kept_count AS kept_trips",
        "passes AS rounds",
        "mean AS mean_speed_mph",
        "minimum AS min_speed_mph",
        "maximum AS max_speed_mph",
    )
