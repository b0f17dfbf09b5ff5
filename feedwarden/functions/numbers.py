"""Arithmetic that treats NaN as missing, and bucketing into labelled ranges."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, when

# Spark's own cast also accepts '12d', hexadecimal floats, 'NaN' and 'Infinity'.
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(number, lit(None))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse trimmed ASCII decimal `text` as a finite double, or return null if invalid."""
    return when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def safe_ratio(amount: Column, denominator: Column) -> Column:
    """Return `amount / denominator` if the denominator is positive, otherwise null."""
    return nan_to_null(when(denominator > 0, amount / denominator))


def round_cents(amount: Column) -> Column:
    """Round to two decimals, half to even on the scaled double (`bround` uses the decimal text)."""
    return rint(amount * 100) / 100


def bucketize_exclusive(number: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound exceeds `number`, or null if there is none."""
    return coalesce(
        *(when(number < bound, label) for label, bound in upper_bounds.items())
    )


def bucketize_inclusive(number: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is at least `number`, or null if there is none."""
    return coalesce(
        *(when(number <= bound, label) for label, bound in upper_bounds.items())
    )
