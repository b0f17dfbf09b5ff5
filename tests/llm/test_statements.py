"""Compare reports that are fully expressible in SQL against their SQL definitions."""

import pytest

from feedwarden.definitions import load_sql_definition
from feedwarden.llm import queries
from tests.comparing import assert_same_tables, run_sql

REPORT_QUERIES = {
    "benchmark_hits": queries.benchmark_overlap,
    "page_records": queries.archived_pages,
}


@pytest.mark.parametrize("statement", REPORT_QUERIES)
def test_report_matches_sql_definition(spark, small_dir, statement):
    expected = run_sql(load_sql_definition(statement), small_dir)
    assert_same_tables(REPORT_QUERIES[statement](spark, small_dir).toArrow(), expected)
