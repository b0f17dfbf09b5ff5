"""Validation and bulk transformations for DataFrame columns."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from feedwarden.errors import MissingColumnsError
from feedwarden.functions.csv import escape_formula
from feedwarden.functions.numbers import nan_to_null
from feedwarden.functions.text import strip


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing all missing required columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_cols})


def strip_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip `columns` in a separate projection so downstream parsers do not repeat the work."""
    return df.withColumns({name: strip(quoted(name)) for name in columns})


def escape_formulas(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Escape string `columns` against spreadsheet formula injection. Other types are unchanged."""
    string_cols = [name for name in text_columns(df) if name in columns]
    return df.withColumns(
        {name: escape_formula(col(quoted(name))) for name in string_cols}
    )


def evaluate_once(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so the columns of `df` are evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expressions, so a filter on
    parsed values would parse them again for every comparison. It cannot push a filter below the
    generator that produces its columns.
    """
    return df.select(inline(array(struct("*"))))
