"""Tests for each report, using small synthetic inputs and hand-calculated expected values."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from feedwarden.plans.admissions import queries as admissions
from feedwarden.plans.runs import queries as runs
from feedwarden.plans.stays import queries as stays
from feedwarden.plans.stays.reports import compute_ward_census
from feedwarden.plans.trips import queries as trips
from feedwarden.plans.trips.feed import TripFeed
from feedwarden.plans.trips.layout import DROPOFF, PICKUP, file_name_for_period
from feedwarden.plans.trips.monitoring import build_category_cube
from tests import rows
from tests.rows import values

TABLE_SPECS = {
    "trips": rows.TRIP_SPEC,
    "trips_reissued": rows.TRIP_SPEC,
    "admissions": rows.ADMISSION_RECORD_SPEC,
    "run_states": rows.RUN_STATE_SPEC,
    "staged_runs": rows.STAGED_RUN_SPEC,
    "staged_stays": rows.STAGED_STAY_SPEC,
}
APRIL_SOURCE = {"source_file": file_name_for_period("2025-04")}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that takes each table as a list of overrides to a valid default row."""

    def run_query(query, **tables: list[dict]):
        for name, overrides in tables.items():
            pq.write_table(
                rows.table(TABLE_SPECS[name], overrides), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_trip(day: int, **overrides) -> dict:
    return {
        PICKUP: datetime(2025, 3, day, 10),
        DROPOFF: datetime(2025, 3, day, 11),
    } | overrides


def make_stay(admission_day: int, discharge_day: int, **overrides) -> dict:
    admission_date, discharge_date = (
        f"2025-03-{day:02d}" for day in (admission_day, discharge_day)
    )
    return {
        "admission_date": admission_date,
        "discharge_date": discharge_date,
    } | overrides


def make_delivery(day: int, **overrides) -> dict:
    return {"delivery_id": day, "received_at": datetime(2025, 4, day)} | overrides


def test_amount_reconciliation_counts_discrepancies_of_any_size(ask):
    totals = [25.0, 25.01, 24.0, 1e12, math.inf, None]
    result_df = ask(
        trips.trips_amount_reconciliation,
        trips=[{"total_amount": total} for total in totals],
    )
    assert values(result_df, *result_df.columns[2:]) == [
        (5, 2, 1, 1, 10**14 - 2500 - 100)
    ]


def test_deduplicates_trips(ask):
    input_rows = [
        {"extra": None},
        {"extra": math.nan} | APRIL_SOURCE,
        {"store_and_fwd_flag": "n"},
        {},
        {},
    ]
    result_df = ask(trips.trips_dedup, trips=input_rows)
    assert values(result_df, "trip_id", "copies", "file_count") == [
        (1, 2, 2),
        (3, 1, 1),
        (4, 2, 1),
    ]


def test_reissue_diff_reports_added_and_removed_trips(ask):
    original_rows = [{}, {}, {"total_amount": 9.0}, APRIL_SOURCE]
    reissued_rows = [{"total_amount": 8.0}, {}]
    result_df = ask(
        trips.trips_reissue_diff, trips=original_rows, trips_reissued=reissued_rows
    )
    assert values(result_df, "change_kind", "trip_id") == [
        ("added", 1),
        ("removed", 2),
        ("removed", 3),
    ]


def test_each_charge_matches_at_most_one_refund(ask):
    fares = [-21.0, 21.0, -21.0, -5.0, 6.0]
    result_df = ask(
        trips.trips_refund_matching, trips=[{"fare_amount": fare} for fare in fares]
    )
    assert values(result_df, "refund_trip_id", "charge_trip_id") == [
        (1, 2),
        (3, None),
        (4, None),
    ]


def test_column_profile(ask):
    extras = [0.0, -0.0, 3.0, 3.0, 4.0, math.inf, None]
    result_df = ask(
        trips.trips_column_profile, trips=[{"extra": extra} for extra in extras]
    )
    row = result_df.where("column_name = 'extra'").first()
    assert (row.missing_rows, row.present_rows, row.distinct_values) == (2, 5, 3)
    assert (row.max_value, row.mean_value, row.top_value, row.top_rows) == (4, 2, 0, 2)


def test_vendor_baseline_uses_four_week_lookback(ask):
    input_rows = [
        make_trip(1, fare_amount=-1.0),
        make_trip(1),
        make_trip(29),
        make_trip(30, total_amount=20.0),
    ]
    result_df = ask(trips.trips_quality_by_vendor_day, trips=input_rows)
    shares = [
        row[1:]
        for row in values(result_df, "pickup_date", "flagged_share", "baseline_share")
    ]
    assert shares == [(0.5, None), (0, 0.5), (1, 0)]


def test_daily_completeness_flags_empty_and_low_volume_days(ask):
    input_rows = [make_trip(day) for day in range(1, 29)] * 4 + [
        make_trip(29),
        make_trip(29),
        make_trip(30),
    ]
    result_df = ask(trips.trips_daily_completeness, trips=input_rows)
    daily_rows = values(result_df, "pickup_date", "median_count", "status")
    assert [row[1:] for row in daily_rows] == [(4, "ok")] * 29 + [
        (4, "thin"),
        (4, "empty"),
    ]


def test_category_drift(ask):
    result_df = ask(
        trips.trips_category_drift, trips=[{}, {"fare_amount": 5.0} | APRIL_SOURCE]
    )
    fare_drift = {"fare_category": 2 * (0.4 - 0.2) * math.log(2)}
    expected = fare_drift | {"trip_distance_category": 0, "trip_time_of_day": 0}
    assert dict(values(result_df, "column_name", "drift")) == pytest.approx(expected)


def test_category_cube_aggregates_only_published_trips(spark):
    input_rows = [
        {},
        make_trip(1, fare_amount=5.0, total_amount=0.125),
        APRIL_SOURCE | {"pulocationid": 0},
    ]
    cube_df = build_category_cube(
        TripFeed(rows.create_df(spark, rows.TRIP_SPEC, *input_rows))
    )
    other_dimensions = ("period", "trip_distance_category", "trip_time_of_day")
    by_fare_df = cube_df.where(
        " AND ".join(f"{name} = 'ALL'" for name in other_dimensions)
    )
    assert values(
        by_fare_df, "fare_category", "trip_count", "revenue_cents", "mean_minutes"
    ) == [
        ("ALL", 2, 2512, 45),
        ("Low", 1, 12, 60),
        ("Medium", 1, 2500, 30),
    ]


def test_flags_fares_beyond_three_interquartile_ranges(ask):
    fares = [3.9, 4.0, *[10.0] * 8, *[12.0] * 8, 18.0, 18.1]
    result_df = ask(
        trips.trips_route_fare_outliers, trips=[{"fare_amount": fare} for fare in fares]
    )
    assert values(result_df, "fare_amount", "q3", "side") == [
        (3.9, 12, "low"),
        (18.1, 12, "high"),
    ]


def test_iterative_clipping_detects_masked_outlier(ask):
    distances = [*[10.0] * 12, 100.0, 100_000.0]
    result_df = ask(
        trips.trips_clipped_speed_bounds,
        trips=[make_trip(1, trip_distance=miles) for miles in distances],
    )
    assert values(result_df, "trip_count", "kept_trips", "rounds", "max_speed_mph") == [
        (14, 12, 2, 10)
    ]


def test_change_history_ignores_resends_but_records_reverts(ask):
    input_rows = [
        make_delivery(1),
        make_delivery(2, cost_eur="900.0"),
        make_delivery(3, ward="South"),
        make_delivery(4),
    ]
    result_df = ask(stays.stays_change_history, admissions=input_rows)
    assert values(result_df, "version_no", "record_id", "valid_to") == [
        (1, 1, datetime(2025, 4, 3)),
        (2, 3, datetime(2025, 4, 4)),
        (3, 4, None),
    ]


def test_episodes_and_readmissions(ask):
    input_rows = [
        make_stay(1, 10),
        make_stay(2, 4),
        make_stay(10, 12, readmission="true"),
        make_stay(14, 14),
    ]
    episodes_df = ask(
        stays.stays_overlaps,
        admissions=[*input_rows, make_stay(1, 30, patient_id="P0000")],
    )
    assert values(episodes_df, "episode_end", "stays", "double_counted_days") == [
        (date(2025, 3, 12), 3, 2),
        (date(2025, 3, 14), 1, 0),
    ]
    readmission_checks = values(
        ask(stays.stays_readmission_check), "record_id", "days_since", "flag_agrees"
    )
    assert readmission_checks == [
        (1, None, True),
        (2, None, True),
        (3, 0, True),
        (4, 2, False),
    ]


def test_ward_census_and_cost_rollup(ask):
    input_rows = [
        make_stay(1, 3),
        make_stay(2, 2, cost_eur="50", readmission="true", patient_id="P0000"),
    ]
    census_df = ask(stays.stays_ward_census, admissions=input_rows)
    daily_rows = values(
        census_df, "census_date", "occupied_beds", "admitted", "day_cost_eur"
    )
    assert daily_rows == [(date(2025, 3, 1), 1, 1, 450), (date(2025, 3, 2), 2, 1, 500)]
    measures = (
        "stays",
        "patients",
        "total_cost_eur",
        "median_cost_per_day",
        "readmission_share",
    )
    rollup = values(ask(stays.stays_cost_rollup), "depth", *measures)
    assert rollup == [(depth, 2, 1, 950, 250, 0.5) for depth in range(4)]


def test_ward_census_spans_year_boundary(ask):
    date_ranges = [
        ("2023-12-30", "2024-01-01"),
        ("2023-12-31", "2024-12-30"),
        ("2024-01-01",) * 2,
    ]
    input_rows = [
        {
            "admission_date": admission_date,
            "discharge_date": discharge_date,
            "cost_eur": "730",
        }
        for admission_date, discharge_date in date_ranges
    ]
    census_df = ask(
        stays.stays_ward_census,
        admissions=[*input_rows, input_rows[0] | {"record_id": 1}],
    )
    daily_rows = values(
        census_df, "census_date", "occupied_beds", "admitted", "day_cost_eur"
    )
    assert daily_rows[:3] == [
        (date(2023, 12, 30), 1, 1, 365),
        (date(2023, 12, 31), 2, 1, 367),
        (date(2024, 1, 1), 2, 1, 732),
    ]
    assert len(daily_rows) == 366 and daily_rows[-1] == (date(2024, 12, 29), 1, 0, 2)


def test_ward_census_keeps_stays_with_null_values(spark):
    stays_df = spark.createDataFrame(
        [(None, None, "2025-03-01", None, 5.0), (1, "North", None, 3, None)],
        "site_id bigint, ward string, admission_date string, length_of_stay_days bigint, "
        "cost_per_day double",
    )
    assert values(
        compute_ward_census(stays_df), *compute_ward_census(stays_df).columns
    ) == [
        (None, None, date(2025, 3, 1), 1, 1, 5),
        (1, "North", None, 3, 1, None),
    ]
    assert compute_ward_census(stays_df.limit(0)).isEmpty()


def test_reporting_delay_uses_first_delivery(ask):
    input_rows = [make_delivery(1) | make_stay(1, day) for day in (1, 2, 31)] + [
        make_delivery(30) | make_stay(1, 31)
    ]
    result_df = ask(stays.stays_reporting_delay, admissions=input_rows)
    assert values(result_df, "stays", "median_days", "p95_days", "late_stays") == [
        (3, 30, 31, 1)
    ]


def test_rule_scorecard_and_top_bad_values(ask):
    input_rows = [
        {"age": "old"},
        {"age": "old", "gender": "?"},
        {},
        {},
        {"age": None, "site_id": 2},
    ]
    age_rule_df = ask(
        admissions.admissions_rule_scorecard, admissions=input_rows
    ).where("rule_name = 'age'")
    columns = (
        "site_id",
        "failed_rows",
        "sole_failure_rows",
        "failed_share",
        "site_rank",
    )
    assert values(age_rule_df, *columns) == [(1, 2, 1, 0.5, 2), (2, 1, 1, 1, 1)]
    top_values_df = ask(admissions.admissions_top_bad_values)
    assert values(
        top_values_df, "column_name", "value_rank", "raw_value", "record_count"
    ) == [
        ("age", 1, "old", 2),
        ("age", 2, None, 1),
        ("gender", 1, "?", 1),
    ]


def test_quarantine_recovery_requires_later_record(ask):
    input_rows = [
        make_delivery(1, age="?"),
        make_delivery(1),
        make_delivery(3),
        make_delivery(4, age="?"),
        make_delivery(4, patient_id="X"),
    ]
    result_df = ask(admissions.admissions_quarantine_recovery, admissions=input_rows)
    assert values(
        result_df, "record_id", "status", "fixed_record_id", "hours_to_fix"
    ) == [
        (1, "recovered", 3, 48),
        (4, "open", None, None),
        (5, "untraceable", None, None),
    ]


def test_quarantine_recovery_handles_missing_keys_and_duplicates(ask):
    input_rows = [
        *[make_delivery(1, record_id=1, age="?", site_id=None)] * 2,
        *[make_delivery(2, record_id=3, site_id=None)] * 2,
        make_delivery(1, age="?", received_at=None),
        make_delivery(3),
        make_delivery(1, age="?", site_id=2),
        make_delivery(2, site_id=2, received_at=None),
        make_delivery(1, patient_id=None),
        make_delivery(1, admission_date=""),
    ]
    result_df = ask(admissions.admissions_quarantine_recovery, admissions=input_rows)
    assert values(
        result_df, "record_id", "status", "fixed_record_id", "hours_to_fix"
    ) == [
        *[(1, "recovered", 3, 24)] * 2,
        (5, "open", None, None),
        (7, "open", None, None),
        (9, "untraceable", None, None),
        (10, "untraceable", None, None),
    ]
    assert ask(
        admissions.admissions_quarantine_recovery, admissions=[make_delivery(1)]
    ).isEmpty()


def test_removed_duplicates_report_lists_differing_columns(ask):
    input_rows = [
        {},
        {"gender": " female"},
        {"ward": "north", "age": "41"},
        {"delivery_id": 2},
    ]
    result_df = ask(admissions.admissions_removed_duplicates, admissions=input_rows)
    differences = values(result_df, "record_id", "kept_record_id", "differing_columns")
    assert differences == [(2, 1, ""), (3, 1, "age,ward")]


def test_daily_run_health(ask):
    def make_state(run_id: int, status: str, second: int) -> dict:
        row = {"run_id": run_id, "saved_at": datetime(2025, 3, 1, 0, 0, second)}
        return row | {"state_json": rows.state_json(status, size_bytes=10)}

    input_rows = [make_state(run_id, "picked", 1) for run_id in (1, 2, 3)]
    input_rows += [make_state(1, "succeeded", 5), make_state(2, "succeeded", 31)]
    result_df = ask(runs.run_health_daily, run_states=input_rows)
    columns = (
        "runs",
        "unfinished_runs",
        "bytes_picked",
        "median_seconds",
        "p95_seconds",
    )
    assert values(result_df, *columns) == [(3, 1, 30, 4, 30)]


def test_staged_verification_detects_each_failure_type(ask):
    stay_over_one_year = {
        "discharge_date": "2026-03-02",
        "length_of_stay_days": 366,
        "cost_per_day": 2.46,
    }
    row_cases = {
        "null_critical": [{"patient_id": None}],
        "stay_mismatch": [{"discharge_date": "2025-03-05"}],
        "cost_per_day_mismatch": [{"cost_per_day": 300.02}],
        "invalid_age_group": [{"age_group": "Adult"}],
        "invalid_readmission_type": [{"readmission": "yes"}],
        "stay_out_of_bounds": [stay_over_one_year],
        "negative_cost_per_day": [{"cost_eur": 0.0, "cost_per_day": -0.005}],
        "negative_cost": [{"cost_eur": -0.003, "cost_per_day": 0.0}],
        "remaining_duplicates": [{}, {}],
    }
    cases = row_cases | {
        "no_rows": [],
        "missing_columns": [{}],
        "row_count": [{}],
        None: [{}],
    }
    staged_runs = [
        {"metrics": (9, len(case_rows), int(name == "row_count"))}
        | ({"column_names": ["age_group"]} if name == "missing_columns" else {})
        for name, case_rows in cases.items()
    ]
    staged_stays = [
        row | {"run_id": run_id}
        for run_id, case_rows in enumerate(cases.values(), 1)
        for row in case_rows
    ]
    report_df = ask(
        runs.staged_verify_report, staged_runs=staged_runs, staged_stays=staged_stays
    )
    assert values(report_df, "run_id", "first_failure") == list(
        enumerate(cases, start=1)
    )
    violations = values(ask(runs.staged_verify_rows), "run_id", "check_name")
    assert violations == list(enumerate(row_cases, start=1))
