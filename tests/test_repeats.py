"""Test deduplication of trips that were delivered more than once."""

import re

from feedwarden.plans.trips.matching import deduplicate_trips

SCHEMA = "trip_id long, source_file string, fare_amount double"


def test_distinct_source_files_are_counted_across_multiple_bitmasks(spark):
    duplicate_trips = [(1000 - i, f"file {i % 130}", 1.0) for i in range(260)]
    unique_trips = [(2000 + i, f"file {i}", 2.0 + i) for i in range(130)]
    deduplicated_df = deduplicate_trips(
        spark.createDataFrame(duplicate_trips + unique_trips, SCHEMA)
    )
    expected = [
        (741, "file 129", 1.0, 260, 130),
        *((*trip, 1, 1) for trip in unique_trips),
    ]
    assert sorted(deduplicated_df.collect()) == expected


def test_nan_equals_null_and_null_source_file_is_not_counted(spark):
    trips_df = spark.createDataFrame(
        [(1, None, float("nan")), (2, "a", None), (3, "a", None)], SCHEMA
    )
    assert deduplicate_trips(trips_df).collect() == [(1, None, None, 3, 1)]
    assert deduplicate_trips(trips_df.limit(0)).collect() == []


def test_deduplication_uses_hash_aggregation_with_one_shuffle(spark, small_dir):
    deduplicated_df = deduplicate_trips(
        spark.read.parquet(f"{small_dir}/trips.parquet")
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Sort|ObjectHash", plan)
