"""Streaming jobs must match a single ordered batch pass, regardless of input order or batching."""

import os
import time
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedwarden.definitions import load_sql_definition
from feedwarden.functions.times import time_literal
from feedwarden.plans.admissions.records import RECORD_SCHEMA
from feedwarden.plans.trips.layout import TRIP_SCHEMA
from feedwarden.sources.tables import read_parquet_stream
from feedwarden.streaming import admissions, run_alerts, watcher
from feedwarden.streaming.tails import read_tails
from feedwarden.streaming.trips import RunningAudit
from tests import by_hand, rows
from tests.comparing import assert_rows, assert_same_tables, run_sql
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.rows import values

EVENTS = watcher.FILE_EVENT_SCHEMA
STATES = run_alerts.RUN_STATE_SCHEMA


def split_into_shuffled_batches(
    data_dir: str, table_name: str, group_column: str | None = None
) -> list[pa.Table]:
    """Split a table into three pseudo-random batches, keeping `group_column` groups together."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    seeds = table[group_column].to_pylist() if group_column else range(len(table))
    assignments = [Random(seed).randrange(3) for seed in seeds]
    return [
        table.filter([assigned == batch_id for assigned in assignments])
        for batch_id in range(3)
    ]


def run(job, *sources: tuple[str, list[pa.Table]], fail_after: int | None = 1) -> None:
    """Restart the job for every batch. Batch `fail_after` fails once, just before its commit."""
    input_dirs = [f"{job.folder}/inbox{index}" for index in range(len(sources))]
    original_apply = job.apply
    pending_failures = {fail_after}

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id in pending_failures:
            pending_failures.clear()
            raise RuntimeError("lost before the commit")

    def run_query():
        schemas = (schema for schema, _ in sources)
        streams = [
            read_parquet_stream(job.spark, *source)
            for source in zip(input_dirs, schemas)
        ]
        job.start(*streams).awaitTermination()

    job.apply = apply_and_fail
    for batch_id, tables in enumerate(zip(*(batches for _, batches in sources))):
        for input_dir, table in zip(input_dirs, tables):
            os.makedirs(input_dir, exist_ok=True)
            pq.write_table(table, f"{input_dir}/{time.time_ns()}.parquet")
        if batch_id == fail_after:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                run_query()
        run_query()


def timestamp_at(seconds: float):
    return DST_GAP_TIMESTAMP + timedelta(seconds=seconds)


def compute_expected_arrivals(batches: list[pa.Table]) -> list[dict]:
    return by_hand.arrivals(pa.concat_tables(batches).to_pylist())


def test_file_trigger_job_corrects_output_for_late_events(spark, tmp_path, odd_dir):
    job = watcher.Triggers(spark, str(tmp_path))
    batches = split_into_shuffled_batches(odd_dir, "file_events")
    run(job, (EVENTS, batches))
    releases = by_hand.debounce(compute_expected_arrivals(batches))
    assert_rows(job.arrivals.read(), compute_expected_arrivals(batches))
    assert_rows(job.releases.read().dropna(subset="released_at"), releases)
    triggers = by_hand.throttle(releases, "released_at")
    assert_rows(
        job.read(), [row | {"triggered_at": row["released_at"]} for row in triggers]
    )


def test_triggers_are_appended_once_and_only_when_due(spark, tmp_path):
    job = watcher.Triggers(spark, str(tmp_path), min_age_seconds=0)
    write_events = [
        {"seen_at": timestamp_at(0), "size_bytes": 5},
        {"seen_at": timestamp_at(1)},
    ]
    events = [
        *write_events,
        {"seen_at": timestamp_at(3), "event_type": "heartbeat"},
        {"seen_at": timestamp_at(20)},
    ]
    batches = [
        rows.table(rows.FILE_EVENT_SPEC, [event | {"event_id": i}])
        for i, event in enumerate(events)
    ]
    run(job, (EVENTS, batches[:3]), fail_after=2)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    run(job, (EVENTS, batches[3:]), fail_after=None)
    assert scheduler.numTotalJobs() - jobs_before <= 23
    appended = [
        values(job.triggers.change(version), "event_id", "triggered_at")
        for version in range(4)
    ]
    assert appended == [[], [], [(1, timestamp_at(3))], []]
    assert job.waiting().isEmpty()


def test_late_row_lookup_scans_only_matching_clusters(spark, tmp_path, configured):
    configured({"spark.sql.files.maxRecordsPerFile": "200"})
    table = watcher.Arrivals(spark, str(tmp_path)).arrivals
    paths_df = (
        spark.range(1000)
        .selectExpr("id AS event_id", "id || '.csv' AS file_path")
        .coalesce(1)
    )
    for day in range(40):
        table.write(
            day, paths_df.withColumn("seen_at", time_literal(timestamp_at(day * 86400)))
        )
    start_times = [("7.csv", timestamp_at(86400)), ("8.csv", timestamp_at(39 * 86400))]
    start_times = spark.createDataFrame(
        start_times, "file_path string, since timestamp_ntz"
    )
    configured({"spark.sql.adaptive.enabled": "false"})
    tails_df = read_tails(table, "seen_at", start_times, before=40)
    assert len(tails_df.collect()) == 39 + 1
    scan = tails_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4000


def test_arrivals_are_deduplicated_across_batches(spark, tmp_path, odd_dir):
    events = pq.read_table(f"{odd_dir}/file_events.parquet").sort_by("seen_at")
    batches = [events.slice(0, 150), events.slice(300), events.slice(150, 150)]
    job = watcher.DistinctArrivals(spark, str(tmp_path), suppress_seconds=45)
    run(job, (EVENTS, batches), fail_after=None)
    existing_file_arrivals = [
        row for row in compute_expected_arrivals(batches) if row["modified_at"]
    ]
    assert_rows(job.read(), by_hand.throttle(existing_file_arrivals, "seen_at", 45))


def test_debounce_state_survives_restart(spark, tmp_path):
    job = watcher.Releases(spark, str(tmp_path), quiet_seconds=10, min_age_seconds=0)
    first_batch, second_batch = (
        rows.table(
            rows.FILE_EVENT_SPEC,
            [{"event_id": offset, "seen_at": timestamp_at(offset)}],
        )
        for offset in (1, 9)
    )
    run(job, (EVENTS, [first_batch]), fail_after=None)
    assert job.read(as_of=timestamp_at(5)).isEmpty()
    run(job, (EVENTS, [second_batch]), fail_after=None)
    assert values(job.read(as_of=timestamp_at(19)), "released_at", "merged_events") == [
        (timestamp_at(19), 2)
    ]


def test_monitor_flags_missed_arrivals(spark, tmp_path, odd_dir):
    job = run_alerts.MissedArrivals(spark, str(tmp_path), patience_seconds=600)
    event_batches = split_into_shuffled_batches(odd_dir, "file_events")
    run(
        job,
        (EVENTS, event_batches),
        (STATES, split_into_shuffled_batches(odd_dir, "run_states")),
    )
    picked_states_sql = f"""
        FROM ({load_sql_definition("parsed_states")}) WHERE status = 'picked' ORDER BY saved_at, state_id"""
    picked_states = [
        state
        for state in run_sql(picked_states_sql, odd_dir).to_pylist()
        if state["sha256"]
    ]
    expected = []
    for release in by_hand.debounce(compute_expected_arrivals(event_batches)):
        matches = (
            {"run_id": state["run_id"], "picked_at": state["saved_at"], "missed": False}
            for state in picked_states
            if all(state[key] == release[key] for key in ("file_path", "sha256"))
            and state["saved_at"] >= release["seen_at"]
            and state["saved_at"] <= release["released_at"] + timedelta(minutes=10)
        )
        expected.append(release | next(matches, {"missed": True}))
    assert {row["missed"] for row in expected} == {True, False}
    assert_rows(job.read(), expected)


def test_alerts_use_event_time_and_are_retracted_by_late_states(spark, tmp_path):
    job = run_alerts.StalledRuns(spark, str(tmp_path))

    def process_and_get_alerts(*states: tuple[int, str, float]) -> list:
        state_rows = [
            {
                "run_id": run_id,
                "state_json": rows.state_json(status),
                "saved_at": timestamp_at(seconds),
            }
            for run_id, status, seconds in states
        ]
        run(
            job,
            (STATES, [rows.table(rows.RUN_STATE_SPEC, state_rows)]),
            fail_after=None,
        )
        return values(job.read(), "run_id", "outcome")

    assert (
        process_and_get_alerts(
            (1, "picked", 0), (2, "picked", 0), (3, "succeeded", 1800)
        )
        == []
    )
    assert process_and_get_alerts((4, "corrupt", 1801)) == [
        (1, "never_finished"),
        (2, "never_finished"),
    ]
    assert process_and_get_alerts((1, "succeeded", 1800), (2, "succeeded", 1801)) == [
        (2, "finished_late")
    ]


def test_deliveries_are_stored_once_despite_replay_and_resend(spark, tmp_path, odd_dir):
    job = admissions.CleanDeliveries(spark, str(tmp_path))
    first_batch, second_batch, third_batch = split_into_shuffled_batches(
        odd_dir, "admissions", "delivery_id"
    )
    run(
        job,
        (
            RECORD_SCHEMA,
            [first_batch, second_batch, pa.concat_tables([first_batch, third_batch])],
        ),
    )
    assert_same_tables(
        job.clean.read().toArrow(),
        run_sql(load_sql_definition("clean_records"), odd_dir),
    )
    expected_sql = f"""
        SELECT delivery_id, if(failure IS NULL, 'succeeded', 'failed') AS status,
               output_rows AS clean_rows, invalid_rows AS quarantined_rows
        FROM ({load_sql_definition("delivery_summaries")})"""
    assert_same_tables(
        job.read().drop("clean_cost_eur").toArrow(), run_sql(expected_sql, odd_dir)
    )


def test_ward_totals_reflect_corrections(spark, tmp_path, odd_dir):
    job = admissions.WardTotals(spark, str(tmp_path))
    run(
        job,
        (
            RECORD_SCHEMA,
            split_into_shuffled_batches(odd_dir, "admissions", "delivery_id"),
        ),
    )
    expected_sql = f"""
        SELECT site_id, ward, count(*) AS stays, sum(length_of_stay_days)::BIGINT AS bed_days,
               sum(cost_eur) AS total_cost_eur, count(*) FILTER (readmission) AS readmissions
        FROM ({load_sql_definition("current_stays")}) GROUP BY ALL"""
    assert_same_tables(job.read().toArrow(), run_sql(expected_sql, odd_dir))


def test_reject_rates_include_late_records(spark, tmp_path):
    job = admissions.RejectRates(spark, str(tmp_path), window_days=2)
    late_record = {"received_at": timestamp_at(-86400), "gender": "?", "age": "?"}
    run(
        job,
        (
            RECORD_SCHEMA,
            [
                rows.table(rows.ADMISSION_RECORD_SPEC, [record])
                for record in ({}, late_record)
            ],
        ),
    )
    window_starts = [timestamp_at(-9000 - days * 86400) for days in (2, 1, 0)]
    expected = zip(window_starts, (1.0, 0.5, 0.0), ("age", "age", None))
    assert values(job.read(), "window_start", "reject_rate", "top_rule") == list(
        expected
    )


def test_later_batch_can_change_audit_result(spark, tmp_path):
    job = RunningAudit(spark, str(tmp_path))
    first_batch = [{"fare_amount": -1.0}, {"source_file": "other"}]
    second_batch = [{"trip_id": 8, "pulocationid": 0, "payment_type": None}]
    run(
        job,
        (
            TRIP_SCHEMA,
            [
                rows.table(rows.TRIP_SPEC, batch)
                for batch in (first_batch, second_batch)
            ],
        ),
    )
    columns = (
        "passing",
        "rows_seen",
        "error_rows",
        "first_error_trip_id",
        "negative_fare_rows",
    )
    assert values(job.read(), *columns) == [(False, 2, 1, 8, 1), (True, 1, 0, None, 0)]
