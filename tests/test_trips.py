"""Tests for the trip jobs, covering raw input folders, reruns and interrupted runs."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwarden.definitions import load_sql_definition
from feedwarden.errors import MissingColumnsError, MissingInputError
from feedwarden.operators.rules import ERROR, Check
from feedwarden.plans.trips import load, queries, rule_table, salvage
from feedwarden.plans.trips.enrich import enrich
from feedwarden.plans.trips.feed import TripFeed, load_feed_from_folder, scan_files
from feedwarden.plans.trips.layout import (
    DROPOFF,
    PICKUP,
    file_name_for_period,
    periods_between,
)
from tests.comparing import assert_same_tables, run_sql
from tests.rows import TRIP_SPEC, create_df, table, values


@pytest.fixture
def areas(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "output"), str(tmp_path / "error")


@pytest.fixture
def raw_dir(tmp_path) -> str:
    """Create a folder of raw monthly files with schema drift between them."""
    folder = tmp_path / "raw"
    folder.mkdir()
    base_table = table(TRIP_SPEC, [{}, {"tip_amount": -1.0}]).drop_columns(
        ["trip_id", "source_file"]
    )

    def replace_column(arrow_table: pa.Table, name: str, column) -> pa.Table:
        return arrow_table.set_column(
            arrow_table.column_names.index(name), name, column
        )

    tables_by_period = {
        "2025-01": base_table.rename_columns(
            {"pulocationid": "PULocationID", "airport_fee": "Airport_fee"}
        ),
        "2025-02": replace_column(
            base_table, PICKUP, base_table[PICKUP].cast(pa.timestamp("us", "UTC"))
        )
        .drop_columns("extra")
        .append_column("meter.note", pa.array(["a", "b"])),
        "2025-03": replace_column(
            base_table, "trip_distance", pa.array(["1.5", "far"])
        ),
        "2025-04": base_table.drop_columns(["payment_type", "fare_amount"])
        .append_column("Fare_Amount", pa.array(["free", "9"]))
        .append_column("meter.note", pa.array([[1], [2]])),
        "2025-06": base_table.slice(0, 0),
        "2025-13": base_table,
    }
    for period, period_table in tables_by_period.items():
        pq.write_table(period_table, folder / f"yellow_tripdata_{period}.parquet")
    (folder / file_name_for_period("2025-07")).touch()
    return str(folder)


def create_monthly_trip_feed(spark, **overrides: dict) -> TripFeed:
    """Create a feed with one trip per month, from column overrides keyed by month (e.g. `m03`)."""
    rows = [
        row | {"source_file": file_name_for_period(f"2025-{month[1:]}")}
        for month, row in overrides.items()
    ]
    return TripFeed(create_df(spark, TRIP_SPEC, *rows))


def test_period_range_and_format_validation():
    assert periods_between("2024-11", "2025-01") == ["2024-11", "2024-12", "2025-01"]
    for malformed in ("2026-13", "2026-1", "2026-01\n", "../2026-01"):
        with pytest.raises(ValueError, match="YYYY-MM"):
            file_name_for_period(malformed)


def test_category_lower_bounds_are_inclusive(spark):
    amounts = [-1.0, 1.99, 2.0, 10.0, 20.0, 49.999999999, 50.0, math.inf, math.nan]
    trips_df = create_df(
        spark,
        TRIP_SPEC,
        *({"trip_distance": amount, "fare_amount": amount} for amount in amounts),
    )
    categories = values(
        enrich(trips_df), "trip_id", "trip_distance_category", "fare_category"
    )
    _, distances, fares = zip(*categories)
    assert distances == (
        "Short",
        "Short",
        "Medium",
        "Long",
        "Long",
        "Long",
        "Long",
        None,
        None,
    )
    assert fares == ("Low", "Low", "Low", "Low", "Medium", "Medium", "High", None, None)


def test_durations_ignore_daylight_saving(spark):
    trip = {PICKUP: datetime(2025, 3, 9, 1, 30), DROPOFF: datetime(2025, 3, 9, 3, 30)}
    enriched_df = enrich(create_df(spark, TRIP_SPEC, trip))
    assert values(enriched_df, "trip_duration_minutes", "average_speed_mph") == [
        (120.0, 2.5)
    ]


def test_enrich_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match=f"{DROPOFF}, fare_amount"):
        enrich(
            create_df(spark, TRIP_SPEC).drop(DROPOFF, "fare_amount", "passenger_count")
        )


def test_scan_reports_status_of_each_raw_file(spark, raw_dir):
    feed = load_feed_from_folder(spark, raw_dir)
    assert values(
        scan_files(feed.files, feed.rows), "period", "status", "row_count"
    ) == [
        (None, "bad_name", 2),
        *((f"2025-0{month}", "ok", 2) for month in (1, 2, 3, 4)),
        ("2025-05", "missing", 0),
        ("2025-06", "no_rows", 0),
        ("2025-07", "unreadable", 0),
    ]


def test_raw_files_are_validated_using_per_file_schemas(spark, raw_dir, areas):
    published_df = load.load_months(
        load_feed_from_folder(spark, raw_dir), *areas
    ).published
    assert values(published_df, "trip_id", "period", "`meter.note`") == [
        (202501_000_000_000_001, "2025-01", None),
        (202501_000_000_000_002, "2025-01", None),
        (202502_000_000_000_001, "2025-02", "a"),
        (202502_000_000_000_002, "2025-02", "b"),
    ]
    assert set(values(published_df, "pulocationid", "trip_duration_minutes")) == {
        (7, 30.0)
    }
    errors_df, warnings_df = (
        spark.read.parquet(f"{areas[1]}/{subdir}") for subdir in ("errors", "warnings")
    )
    assert values(errors_df, "check_name", "column_name") == [
        ("data_type_check", "trip_distance"),
        ("file_name_check", ""),
        ("mandatory_columns_exist", "fare_amount,payment_type"),
        ("mandatory_null_check", "trip_distance"),
        ("non_numeric", "trip_distance"),
    ]
    assert set(values(warnings_df, "column_name", "check_name")) == {
        ("tip_amount", "negative")
    }


def test_missing_period_error_lists_available_files(spark, raw_dir, areas):
    periods = ["2025-01", "2025-05", "2025-06"]
    message = (
        r"2025-05 \(missing\), 2025-06 \(no_rows\); available files: .*2025-02.parquet"
    )
    with pytest.raises(MissingInputError, match=message):
        load.load_months(
            load_feed_from_folder(spark, raw_dir, periods), *areas, periods
        )


def test_reload_overwrites_only_partitions_that_pass_validation(spark, tmp_path, areas):
    load.load_months(create_monthly_trip_feed(spark, m01={}, m02={}, m03={}), *areas)
    original_files = sorted(tmp_path.glob("output/period=2025-0[13]/*"))
    max_tip_check = Check(ERROR, "tipped", "tip_amount", "tip_amount > 100")
    reissued_feed = create_monthly_trip_feed(
        spark, m02={"fare_amount": 22.0}, m03={"tip_amount": 101.0}
    )
    published_df = load.load_months(
        reissued_feed, *areas, extra_checks=[max_tip_check]
    ).published
    assert values(published_df, "fare_amount") == [21.0, 21.0, 22.0]
    assert sorted(tmp_path.glob("output/period=2025-0[13]/*")) == original_files
    assert all(
        path.name.endswith(".snappy.parquet")
        for path in tmp_path.glob("output/*/part*")
    )


def test_backfill_resumes_from_failed_step(spark, tmp_path, areas, monkeypatch):
    feed = create_monthly_trip_feed(
        spark, m01={}, m02={}, m03={"pulocationid": 0}, m09={}
    )
    backfill_args = (feed, *areas, str(tmp_path / "journal"), ("2025-01", "2025-04"))
    load.backfill(*backfill_args, files_per_step=1, max_steps=1)
    january_files = sorted(tmp_path.glob("output/period=2025-01/*"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "_check_written", lambda *_: 1 / 0)
        load.backfill(*backfill_args)

    assert values(
        load.backfill(*backfill_args), "finished_in_run", "status", "rows_published"
    ) == [
        (1, "published", 1),
        (2, "failed", 0),
        (2, "published", 1),
    ]
    assert sorted(tmp_path.glob("output/period=2025-01/*")) == january_files


def test_rewriting_file_preserves_other_files_in_same_partition(spark, tmp_path):
    for feed in (
        create_monthly_trip_feed(spark, m03={}),
        create_monthly_trip_feed(spark, m05={}),
        create_monthly_trip_feed(spark, m05={}),
    ):
        partitioned_df = salvage.write_by_pickup_month(feed.rows, str(tmp_path))
    assert values(
        salvage.summarize_lateness(partitioned_df),
        "pickup_period",
        "months_late",
        "row_count",
    ) == [
        ("2025-03", 0, 1),
        ("2025-03", 2, 1),
    ]


def test_rewriting_corrected_file_removes_rows_from_old_partitions(spark, tmp_path):
    table_path = str(tmp_path / "by month")
    salvage.write_by_pickup_month(
        create_df(spark, TRIP_SPEC, {}, {PICKUP: datetime(2025, 1, 1)}), table_path
    )
    salvage.write_by_pickup_month(create_df(spark, TRIP_SPEC, {}, {}), table_path)
    stored_df = spark.read.parquet(table_path)
    assert values(stored_df, "trip_id", "pickup_period") == [
        (1, "2025-03"),
        (2, "2025-03"),
    ]


def test_quarantine_rerun_on_corrected_file_creates_no_duplicates(spark, areas):
    original_df = create_df(
        spark, TRIP_SPEC, {}, {"pulocationid": 0}, {"source_file": "x"}
    )
    salvage.quarantine_rows(original_df, *areas)
    routed_df = salvage.quarantine_rows(create_df(spark, TRIP_SPEC, {}, {}), *areas)
    assert values(routed_df, "trip_id", "destination") == [
        (1, "published"),
        (2, "published"),
    ]
    assert [values(spark.read.parquet(path), "trip_id") for path in areas] == [
        [1, 2, 3],
        [],
    ]


def test_quarantined_trips_are_stored_unchanged(spark, areas):
    salvage.quarantine_rows(
        create_df(spark, TRIP_SPEC, {}, {"fare_amount": math.nan}), *areas
    )
    (stored_row,) = spark.read.parquet(f"{areas[1]}/*").collect()
    assert math.isnan(stored_row.fare_amount) and stored_row.vendorid == 1
    assert stored_row.bad_columns == "fare_amount"


def test_rule_table_audit_is_correct_across_multiple_scans(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rule_table, "RULES_PER_SCAN", 4)
    audit_df = queries.trips_rule_table_audit(spark, odd_dir)
    assert_same_tables(
        audit_df.toArrow(), run_sql(load_sql_definition("rule_table_counts"), odd_dir)
    )
