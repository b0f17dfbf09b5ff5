"""Table-driven audit, so range and allowed-value rules can be updated without code changes."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline
from pyspark.sql.types import NumericType

from feedwarden.operators.columns import nans_to_nulls, quoted

# Keeps each aggregation small enough to compile. Larger rule tables need additional scans.
RULES_PER_SCAN = 100

_COUNTS = ("checked_rows", "below_rows", "above_rows", "outside_rows")


def _is_number(value: float | None) -> bool:
    return value is not None and not math.isnan(value)


def _double_literal(number: float) -> str:
    return f"double('{number + 0.0}')"


def _build_rule_conditions(rule: Row) -> list[str]:
    """Build the SQL predicates for a rule's four counts, in `_COUNTS` order."""
    # Adding zero normalizes -0.0 to 0.0, which matters for set membership checks.
    value = f"(double({quoted(rule.column_name)}) + 0)"
    below_min = (
        f"{value} < {_double_literal(rule.min_value)}"
        if _is_number(rule.min_value)
        else "false"
    )
    above_max = (
        f"{value} > {_double_literal(rule.max_value)}"
        if _is_number(rule.max_value)
        else "false"
    )
    not_null = f"{value} IS NOT NULL"
    if rule.allowed_values is None:
        return [not_null, below_min, above_max, "false"]
    allowed = ", ".join(
        _double_literal(x) for x in rule.allowed_values if _is_number(x)
    )
    return [
        not_null,
        below_min,
        above_max,
        f"{value} NOT IN ({allowed})" if allowed else not_null,
    ]


def _aggregate_rule_counts(trips: DataFrame, rules: Sequence[Row]) -> DataFrame:
    numeric_columns = {
        field.name for field in trips.schema if isinstance(field.dataType, NumericType)
    }

    def build_counts_struct(rule: Row) -> Column:
        count_exprs = ["bigint(NULL)"] * len(_COUNTS)
        if rule.column_name in numeric_columns:
            count_exprs = [
                f"count_if({condition})" for condition in _build_rule_conditions(rule)
            ]
        fields = ", ".join(
            f"{expr} AS {name}" for name, expr in zip(_COUNTS, count_exprs)
        )
        return F.expr(f"struct(bigint({rule.rule_id:d}) AS rule_id, {fields})")

    counts_type = f"array<struct<rule_id bigint, {', '.join(f'{name} bigint' for name in _COUNTS)}>>"
    rule_counts = (
        array(*map(build_counts_struct, rules)).cast(counts_type).alias("counts")
    )
    return (
        trips.groupBy("source_file")
        .agg(rule_counts)
        .select("source_file", inline("counts"))
    )


def audit_by_rule_table(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per file and rule, with its status and counts.

    Rules are treated as configuration and compiled into one aggregation per batch, because joining
    them to the trips would multiply the row count by the number of rules.
    """
    trips = nans_to_nulls(trips)
    rule_batches = list(batched(rules.toLocalIterator(), RULES_PER_SCAN)) or [()]
    counts = reduce(
        DataFrame.unionByName,
        (_aggregate_rule_counts(trips, batch) for batch in rule_batches),
    )
    return counts.join(rules, "rule_id").selectExpr(
        "source_file",
        "rule_id",
        "column_name",
        "severity",
        """CASE WHEN checked_rows IS NULL THEN 'skipped'
                WHEN below_rows + above_rows + outside_rows > 0 THEN 'violated'
                ELSE 'passed' END AS status""",
        *_COUNTS,
    )
