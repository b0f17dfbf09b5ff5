"""Test skew-aware operators against simple single-task reference implementations."""

import math
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from operator import itemgetter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, zeroifnull

from feedwarden.errors import MissingColumnsError
from feedwarden.operators import running
from feedwarden.operators.clipping import clip_outliers
from feedwarden.operators.columns import require_columns
from feedwarden.operators.components import connected_components
from feedwarden.operators.groups import join_groups, keep_first, keep_last
from feedwarden.operators.quantiles import (
    median_by_group,
    nearest_rank,
    order_statistics,
)
from feedwarden.operators.rules import Check, failed_rule_names, run_checks
from feedwarden.operators.sampling import (
    sample_approx_per_group,
    sample_exact_per_group,
)
from feedwarden.operators.throttle import throttle
from tests import by_hand
from tests.comparing import assert_rows, assert_same_tables
from tests.rows import arrow_to_df, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows with a hot key, a null key, many small groups and IDs spanning many slices."""
    return spark.range(3000).selectExpr(
        "id * 997 - 1000000 AS id",
        "nullif(if(pmod(hash(id), 3) < 2, pmod(hash(id), 3), pmod(hash(-id), 400)), 1) AS key",
        "nullif(pmod(hash(id, 1), 2001) - 1000, 7) / 8 AS value",
    )


def test_running_aggregates_match_window_functions(skewed):
    value = col("value")
    actual_df = running.with_running_aggregates(
        skewed,
        ["key"],
        running.order_by_id("id"),
        earlier={"sum": running.total(value), "max": running.running_max(value)},
        later={"min": running.running_min(value)},
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding)).alias("sum"),
        F.max(value).over(preceding).alias("max"),
        F.min(value).over(following).alias("min"),
    )
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def test_order_by_time_splits_an_hour_into_minute_slices(spark):
    df = spark.range(3600).selectExpr(
        "make_timestamp_ntz(2025, 3, 9, 2, id / 60, id % 60) AS at"
    )
    slice_sizes = df.groupBy(running.order_by_time("at").slice).count()
    assert values(slice_sizes, "count") == [60] * 60


def test_global_row_numbers_are_ordered_across_partitions(skewed, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.selectExpr("string(id) AS name")
    numbered_df = running.with_global_row_number(df, ["name"], "number", first=10)
    assert values(numbered_df, "number", "name") == list(
        enumerate(values(df, "name"), start=10)
    )


def test_medians_are_exact(skewed):
    expected_df = (
        skewed.groupBy("key")
        .agg(median("value").alias("middle"))
        .dropna(subset="middle")
    )
    assert_same_tables(
        median_by_group(skewed, ["key"], "value", "middle").toArrow(),
        expected_df.toArrow(),
    )


def test_order_statistics_handle_extreme_values(spark):
    numbers = [-math.inf, -1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300, math.inf]
    df = arrow_to_df(spark, pa.table({"key": [1] * 8, "value": numbers}))
    positions = {f"p{rank}": nearest_rank(rank, 8) for rank in range(1, 9)}
    assert list(order_statistics(df, ["key"], "value", **positions).first()) == [
        1,
        8,
        *numbers,
    ]


def test_first_and_last_rows_do_not_depend_on_partitioning(skewed):
    bounds_df = skewed.groupBy("key").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shuffled_df = skewed.repartition(7)
    first_rows_df = keep_first(shuffled_df, ["key"], ["id"])
    assert values(first_rows_df, "key", "id") == values(bounds_df, "key", "first")
    assert values(keep_last(shuffled_df, ["key"], ["id"]), "key", "id") == values(
        bounds_df, "key", "last"
    )


def test_join_on_hot_key_uses_aqe_skew_join(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 5000) AS key"
    )
    joined_df = join_groups(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = Random(0).sample(range(300), 300)
    cycle = [901, 903, 902, 904, 901]
    edges = [
        *pairwise(path),
        *((700, node) for node in range(500, 700)),
        *pairwise(cycle),
        (950, 950),
    ]
    edges_df = arrow_to_df(spark, pa.table(dict(zip("ab", zip(*edges)))))
    nodes_by_root = {0: range(1, 300), 500: range(501, 701), 901: range(902, 905)}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert values(connected_components(edges_df, "a", "b"), "node", "root") == expected


@pytest.mark.parametrize(
    "gaps", [[20], [0, 0.000001, 7, 29.999999], [1, 15, 30, 45, 60, 3000]]
)
def test_throttle_matches_sequential_reference(spark, gaps):
    rng = Random(0)
    start = datetime(1969, 12, 31, 23)
    events = [
        {
            "key": key,
            "time": start + timedelta(seconds=offset),
            "event_id": rng.getrandbits(60),
        }
        for key in ("hot", None)
        for offset in accumulate(rng.choices(gaps, k=1000))
    ]
    events_df = arrow_to_df(spark, pa.Table.from_pylist(events))
    throttled_df = throttle(events_df, ["key"], "time", "event_id", 30)
    assert_rows(throttled_df, by_hand.throttle(events, "time", 30, itemgetter("key")))


def test_clipping_stops_on_boundary_values_zero_variance_and_max_passes(spark):
    groups = {
        "on the limit": [0.1] * 9 + [0.7],
        "all equal": [0.1] * 3,
        "endless": [1.0, 2.0] * 20 + [100.0**power for power in range(1, 6)],
    }
    rows = [
        {"key": key, "value": value} for key, group in groups.items() for value in group
    ]
    df = arrow_to_df(spark, pa.Table.from_pylist(rows))
    clipped_df = clip_outliers(df, ["key"], "value", max_passes=3)
    assert values(clipped_df, "key", "passes", "kept_count", "maximum") == [
        ("all equal", 0, 3, 0.1),
        ("endless", 3, 42, 1e4),
        ("on the limit", 0, 10, 0.7),
    ]


def test_exact_samples_are_deterministic_uniform_and_correctly_sized(skewed):
    def collect_sample(df, seed):
        return values(
            sample_exact_per_group(df, ["key"], "id", 200, seed), "key", "draw_no", "id"
        )

    sample = collect_sample(skewed, seed=1)
    assert (
        sample
        == collect_sample(skewed.repartition(5), seed=1)
        != collect_sample(skewed, seed=2)
    )
    sizes = Counter(values(skewed, "key"))
    assert Counter(key for key, _, _ in sample) == {
        key: min(n, 200) for key, n in sizes.items()
    }
    hot_key_ids = [row_id for key, _, row_id in sample if key == 0]
    assert statistics.mean(hot_key_ids) == pytest.approx(500_000, abs=250_000)


def test_approximate_samples_keep_all_rows_of_small_groups(skewed):
    counts_df = (
        sample_approx_per_group(skewed, ["key"], "id", 400, seed=1)
        .groupBy("key", "group_rows")
        .count()
    )
    for group_size, sample_size in values(counts_df, "group_rows", "count"):
        assert sample_size == (
            group_size if group_size <= 400 else pytest.approx(400, rel=0.15)
        )


def test_null_passes_checks_but_fails_rules(spark):
    df = arrow_to_df(spark, pa.table({"key": [1, 1, 1], "value": [-1, 1, None]}))
    checks = [
        Check("error", "low", "value", "value < 0"),
        Check("error", "high", "value", "value > 5"),
    ]
    (result,) = run_checks(df, ["key"], checks).collect()
    assert [
        (finding.check_name, finding.affected_rows) for finding in result.findings
    ] == [("low", 1)]
    validated_df = df.withColumn(
        "broken", failed_rule_names({"low": "value >= 0", "high": "value <= 5"})
    )
    assert values(validated_df, "value", "broken") == [
        (None, "low,high"),
        (-1, "low"),
        (1, ""),
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="ID, other"):
        require_columns(spark.range(1), ["id", "ID", "other"])
