"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(
    statement: str, data_dir: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run `statement` in DuckDB over the Parquet tables in `data_dir` and the named `tables`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot change which rows are compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).replace("large_", "").replace("_view", "")
        for field in table.schema
    }


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order."""
    schema_diff = (
        _get_column_types(actual).items() ^ _get_column_types(expected).items()
    )
    assert not schema_diff, f"columns differ: {sorted(schema_diff)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    names = actual.column_names
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"found and expected {mismatches} in {actual_row[:3]}"


def assert_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that `actual` matches the `expected` rows, comparing only the columns in `actual`."""
    actual_table = actual.toArrow()
    assert_same_tables(
        actual_table, pa.Table.from_pylist(expected, actual_table.schema)
    )
