"""Schema and file naming conventions for the trip feed."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    lit,
    rlike,
    substring,
    substring_index,
    when,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TIME_COLUMNS = (PICKUP, DROPOFF)
ZONE_COLUMNS = ("pulocationid", "dolocationid")
MANDATORY_NUMERIC_COLUMNS = (
    "trip_distance",
    *ZONE_COLUMNS,
    "payment_type",
    "fare_amount",
    "total_amount",
)
MANDATORY_COLUMNS = (*TIME_COLUMNS, *MANDATORY_NUMERIC_COLUMNS)
FEE_COLUMNS = (
    "tip_amount",
    "tolls_amount",
    "extra",
    "airport_fee",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
OPTIONAL_COLUMNS = ("passenger_count", *FEE_COLUMNS, "store_and_fwd_flag", "ratecodeid")

# Added during ingestion; all other columns describe the trip itself.
LINEAGE_COLUMNS = ("trip_id", "source_file")

FIRST_ZONE, LAST_ZONE = 1, 265

TRIP_SCHEMA = (
    "trip_id bigint, source_file string, vendorid int, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
    "ratecodeid bigint, store_and_fwd_flag string, pulocationid int, dolocationid int, "
    "payment_type bigint, fare_amount double, extra double, tip_amount double, "
    "tolls_amount double, total_amount double, congestion_surcharge double, airport_fee double, "
    "cbd_congestion_fee double"
)

_PREFIX, _SUFFIX = "yellow_tripdata_", ".parquet"
_PERIOD = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def file_name_for_period(period: str) -> str:
    """Return the file name for a `YYYY-MM` period."""
    if not re.fullmatch(_PERIOD, period):
        raise ValueError(f"{period!r} is not a period of the form YYYY-MM")
    return f"{_PREFIX}{period}{_SUFFIX}"


def periods_between(first: str, last: str) -> list[str]:
    """Return all periods from `first` to `last`, inclusive."""
    if file_name_for_period(first) > file_name_for_period(last):
        raise ValueError(f"{first} lies after {last}")
    start, end = (
        int(period[:4]) * 12 + int(period[5:]) - 1 for period in (first, last)
    )
    return [
        f"{month // 12:04d}-{month % 12 + 1:02d}" for month in range(start, end + 1)
    ]


def is_valid_file_name(source_file: Column | str) -> Column:
    """Check whether a file name exactly matches the monthly file pattern."""
    return rlike(source_file, lit(rf"\A{_PREFIX}{_PERIOD}{re.escape(_SUFFIX)}\z"))


def extract_period(source_file: Column | str) -> Column:
    """Extract the period from a file name that is known to be valid."""
    return substring(source_file, len(_PREFIX) + 1, len("YYYY-MM"))


def try_extract_period(source_file: Column | str) -> Column:
    """Extract the period from a file name, or return null if the name is malformed."""
    return when(is_valid_file_name(source_file), extract_period(source_file))


def month_number(period: Column | str) -> Column:
    """Convert a period to the number of months since year 0, for month arithmetic."""
    year, month = (
        substring_index(period, "-", index).try_cast("int") for index in (1, -1)
    )
    return year * 12 + month - 1


def file_name_for_month(month_index: Column) -> Column:
    """Return the file name for a `month_number` value."""
    return format_string(
        f"{_PREFIX}%04d-%02d{_SUFFIX}", floor(month_index / 12), month_index % 12 + 1
    )
