"""Declarative data quality rules: validate rows, or count violations per group in one scan."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    split,
    when,
    zip_with,
)

ERROR = "error"
WARNING = "warning"

_FINDING_COLUMNS = ("severity", "check_name", "column_name", "detail")
_FINDING_FIELDS_DDL = ", ".join(f"{name} string" for name in _FINDING_COLUMNS)

Predicate = Column | str
"""A boolean Column or a SQL expression. The latter can be declared before a session exists."""


def as_column(predicate: Predicate) -> Column:
    """Convert a predicate to a Column."""
    return expr(predicate) if isinstance(predicate, str) else predicate


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check. A row violates it only if `offends` is true; null is no violation."""

    severity: str
    check_name: str
    column_name: str
    offends: Predicate
    detail: str = ""


def run_checks(
    df: DataFrame, keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Run all checks in one aggregation.

    Returns one row per group with `rows_read` and `findings`, an array of `severity`,
    `check_name`, `column_name`, `detail` and `affected_rows` for each check with violations.
    Counts are summed for checks that share all four labels.
    """
    counts_by_label: dict[tuple, Column] = {}
    for check in checks:
        label, count = attrgetter(*_FINDING_COLUMNS)(check), count_if(
            as_column(check.offends)
        )
        counts_by_label[label] = (
            counts_by_label[label] + count if label in counts_by_label else count
        )
    labels_json = json.dumps(
        [dict(zip(_FINDING_COLUMNS, label)) for label in counts_by_label]
    )
    labels = from_json(lit(labels_json), f"array<struct<{_FINDING_FIELDS_DDL}>>")
    counts = array(*counts_by_label.values())
    findings = zip_with(
        labels, counts, lambda label, n: label.withField("affected_rows", n)
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows_read"),
        F.filter(findings, lambda finding: finding.affected_rows > 0).alias("findings"),
    )


def any_violation(checks: Iterable[Check]) -> Column:
    """Return whether a row violates at least one check. The result is never null."""
    has_violation = lit(False)
    for check in checks:
        has_violation |= as_column(check.offends)
    return coalesce(has_violation, lit(False))


def all_matching_names(conditions: Mapping[str, Predicate]) -> Column:
    """Return the comma-separated names of all true conditions, in order, or an empty string."""
    return concat_ws(
        ",",
        *(when(as_column(predicate), name) for name, predicate in conditions.items()),
    )


def first_matching_name(
    conditions: Mapping[str, Predicate], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default` if there is none."""
    matches = (
        when(as_column(predicate), name) for name, predicate in conditions.items()
    )
    return coalesce(*matches, lit(default))


def failed_rule_names(rules: Mapping[str, Predicate]) -> Column:
    """Return the names of the rules that a row fails. A null result counts as a failure."""
    return all_matching_names(
        {
            name: ~as_column(predicate).eqNullSafe(True)
            for name, predicate in rules.items()
        }
    )


def explode_names(names: Column | str) -> Column:
    """Explode a comma-separated list into one row per name. An empty list yields no rows."""
    return explode(array_remove(split(names, ","), ""))
