"""Data quality checks for trips. Errors block a file's publication; warnings are only reported."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index, when, year

from feedwarden.functions.paths import stem
from feedwarden.operators.rules import ERROR, WARNING, Check
from feedwarden.plans.trips.layout import (
    DROPOFF,
    FEE_COLUMNS,
    FIRST_ZONE,
    LAST_ZONE,
    MANDATORY_COLUMNS,
    PICKUP,
    ZONE_COLUMNS,
)

# Valid payment type and rate codes, as defined in the feed's data dictionary.
KNOWN_CODES = (1, 2, 3, 4, 5, 6)
MAX_PASSENGERS = 9

NULL_CHECK = "mandatory_null_check"

# All conditions in this module assume NaN values have been converted to null.
NEGATIVE_DURATION = f"{DROPOFF} < {PICKUP}"
ZERO_DURATION = f"{DROPOFF} = {PICKUP}"
NEGATIVE_FARE = "fare_amount < 0"
TOTAL_BELOW_FARE = "total_amount >= 0 AND total_amount < fare_amount"
UNKNOWN_PAYMENT = f"payment_type NOT IN {KNOWN_CODES}"


def _build_null_check(column: str) -> Check:
    detail = "Null values found in mandatory column"
    return Check(ERROR, NULL_CHECK, column, f"{column} IS NULL", detail)


def _build_min_check(column: str, bound: int) -> Check:
    detail = f"Values below minimum ({bound})"
    return Check(ERROR, "range_check", column, f"{column} < {bound}", detail)


def _build_max_check(column: str, bound: int) -> Check:
    detail = f"Values above maximum ({bound})"
    return Check(ERROR, "range_check", column, f"{column} > {bound}", detail)


ERROR_CHECKS = (
    *(_build_null_check(column) for column in MANDATORY_COLUMNS),
    _build_min_check("trip_distance", 0),
    *(_build_min_check(column, FIRST_ZONE) for column in ZONE_COLUMNS),
    *(_build_max_check(column, LAST_ZONE) for column in ZONE_COLUMNS),
)


def _is_outside_file_year() -> Column:
    """Check whether the pickup year differs from the year in the file name.

    The file year is the text after the stem's last underscore, up to any hyphen.
    """
    file_year = substring_index(substring_index(stem("source_file"), "_", -1), "-", 1)
    year_differs = when(
        file_year.rlike(r"\A[0-9]+\z"), year(PICKUP) != file_year.cast("double")
    )
    # Fast path: nearly every row matches here, which avoids fully parsing the file name.
    fast_path_match = f"""endswith(source_file, '.parquet')
        AND startswith(substring_index(source_file, '_', -1), year({PICKUP}) || '-')"""
    return ~expr(fast_path_match) & year_differs


def build_warning_checks() -> list[Check]:
    """Build the checks that flag suspicious values without blocking publication."""
    unknown_flag = r"NOT store_and_fwd_flag RLIKE r'(?U)\A\s*+[YNyn]\s*+\z'"
    check_specs = [
        ("passenger_count", "below_minimum", "passenger_count < 0"),
        ("passenger_count", "above_maximum", f"passenger_count > {MAX_PASSENGERS}"),
        ("fare_amount", "below_minimum", NEGATIVE_FARE),
        ("total_amount", "below_minimum", "total_amount < 0"),
        ("total_amount", "below_fare", TOTAL_BELOW_FARE),
        ("payment_type", "outside_set", UNKNOWN_PAYMENT),
        ("ratecodeid", "outside_set", f"ratecodeid NOT IN {KNOWN_CODES}"),
        ("store_and_fwd_flag", "outside_set", unknown_flag),
        (PICKUP, "wrong_year", _is_outside_file_year()),
        (DROPOFF, "before_pickup", NEGATIVE_DURATION),
        (DROPOFF, "equals_pickup", ZERO_DURATION),
        *((fee, "null", f"{fee} IS NULL") for fee in FEE_COLUMNS),
        *((fee, "negative", f"{fee} < 0") for fee in FEE_COLUMNS),
    ]
    return [
        Check(WARNING, check_name, column, condition)
        for column, check_name, condition in check_specs
    ]
