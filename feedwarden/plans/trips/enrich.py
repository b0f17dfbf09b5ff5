"""Add derived trip columns in a single projection, without shuffling or dropping rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, month, year

from feedwarden.functions.numbers import bucketize_exclusive, parse_number, safe_ratio
from feedwarden.functions.times import parse_time, seconds_between
from feedwarden.operators.columns import (
    nans_to_nulls,
    require_columns,
    strip_columns,
    text_columns,
)
from feedwarden.plans.trips.layout import DROPOFF, PICKUP, TIME_COLUMNS

AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "total_amount")
UNUSED_COLUMNS = ("vendorid", "ratecodeid", "store_and_fwd_flag")
METRICS = ("trip_duration_minutes", "average_speed_mph", "revenue_per_mile")

# Each category's bucket labels and their exclusive upper bounds (miles, dollars, hour of day).
CATEGORIES = {
    "trip_distance_category": {"Short": 2, "Medium": 10, "Long": math.inf},
    "fare_category": {"Low": 20, "Medium": 50, "High": math.inf},
    "trip_time_of_day": {"Night": 6, "Morning": 12, "Afternoon": 18, "Evening": 24},
}


def duration_minutes() -> Column:
    """Return the wall-clock trip duration in minutes. Meter errors can make it zero or negative."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF)) / 60


def _parse_string_columns(trips: DataFrame) -> DataFrame:
    string_columns = text_columns(trips)
    parsed = {
        col: parse_time(F.col(col)) for col in TIME_COLUMNS if col in string_columns
    }
    parsed |= {
        col: parse_number(F.col(col))
        for col in (*AMOUNT_COLUMNS, "passenger_count")
        if col in string_columns
    }
    return strip_columns(trips, parsed).withColumns(parsed)


def add_derived_columns(trips: DataFrame) -> DataFrame:
    """Add the eight derived columns at full precision, parsing any string inputs first."""
    require_columns(trips, (*TIME_COLUMNS, *AMOUNT_COLUMNS))
    distance = F.col("trip_distance")
    category_inputs = zip(
        CATEGORIES.items(), (distance, F.col("fare_amount"), hour(PICKUP))
    )
    return (
        _parse_string_columns(nans_to_nulls(trips))
        .withColumn("trip_duration_minutes", duration_minutes())
        .withColumns(
            {
                "average_speed_mph": safe_ratio(
                    distance, F.col("trip_duration_minutes") / 60
                ),
                "pickup_year": year(PICKUP).try_cast("smallint"),
                "pickup_month": month(PICKUP).cast("tinyint"),
                "revenue_per_mile": safe_ratio(F.col("total_amount"), distance),
                **{
                    name: bucketize_exclusive(value, bounds)
                    for (name, bounds), value in category_inputs
                },
            }
        )
    )


def enrich(trips: DataFrame) -> DataFrame:
    """Add derived columns, drop unused ones and downcast measures to float for publication."""
    enriched = add_derived_columns(trips).drop(*UNUSED_COLUMNS)
    float_columns = [
        name
        for name in enriched.columns
        if name in ("passenger_count", *AMOUNT_COLUMNS, *METRICS)
    ]
    return enriched.withColumns(
        {name: F.col(name).cast("float") for name in float_columns}
    )
