"""End-to-end tests for the CLI commands, from argument parsing to exit codes."""

import os
import signal
import threading
import time

import pyarrow.parquet as pq
import pytest

from feedwarden import cli
from feedwarden.streaming.watcher import Releases
from tests import rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing `@` with the test's temp directory."""
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_trips_are_loaded_copied_and_snapshotted(run, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    for period, trip in {"2025-03": {}, "2025-04": {"trip_distance": -1.0}}.items():
        path = tmp_path / f"raw/yellow_tripdata_{period}.parquet"
        pq.write_table(rows.table(rows.TRIP_SPEC, [trip]), path)
    dir_args = "--input @/raw --output @/output --errors @/error"
    store_args = "--processed @/processed --snapshot-store @/store"

    assert run(f"load-trips {dir_args} {store_args} --periods 2025-03") == cli.SUCCEEDED
    assert list(tmp_path.glob("store/trips/*Z/period=2025-03/*.parquet"))
    assert run(f"load-trips {dir_args} --periods 2025-05") == cli.FAILED
    period_args = "--first 2025-03 --last 2025-04"
    assert (
        run(f"backfill-trips {dir_args} --journal @/journal {period_args}")
        == cli.WITHHELD
    )
    assert capsys.readouterr().out.splitlines() == [
        "published: 1",
        "failed: 1, published: 1",
    ]


def test_clean_landing_and_watch_landing_produce_same_output(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_bytes(rows.build_csv_bytes({}))
    dir_args = "--landing @/landing --errors @/error"
    assert run(f"clean-landing {dir_args} --output @/once") == cli.SUCCEEDED
    watch_args = "--archive @/archive --state @/state --min-age-seconds 0 --drain"
    assert (
        run(f"watch-landing {dir_args} --output @/watched {watch_args}")
        == cli.SUCCEEDED
    )
    batch_output, watch_output = (
        tmp_path / subdir / "a_clean.csv" for subdir in ("once", "watched")
    )
    assert batch_output.read_text() == watch_output.read_text()


def test_catch_up_processes_single_file_backlog(run, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_bytes(rows.build_csv_bytes({}))
    os.utime(tmp_path / "landing/a.csv", (time.time() - 86400,) * 2)
    dir_args = (
        "--landing @/landing --archive @/archive --output @/output --errors @/error"
    )
    assert run(f"catch-up {dir_args} --state @/state") == cli.SUCCEEDED
    assert capsys.readouterr().out.splitlines() == ["succeeded: 1"]


def test_withheld_fleet_files_are_logged_and_schema_drift_is_reported(
    run, tmp_path, capsys, caplog
):
    (tmp_path / "raw/north").mkdir(parents=True)
    for period, dropped_columns in {"2025-03": [], "2025-04": ["extra"]}.items():
        path = tmp_path / f"raw/north/yellow_tripdata_{period}.parquet"
        pq.write_table(
            rows.table(rows.TRIP_SPEC, []).drop_columns(dropped_columns), path
        )
    dir_args = (
        "--input @/raw --processed @/processed --output @/output --errors @/error"
    )
    assert run(f"load-fleet-trips {dir_args}") == cli.WITHHELD
    assert (
        sum(str(path) in caplog.text for path in tmp_path.glob("error/reports/*/*"))
        == 2
    )
    assert run("trace-schemas --input @/raw --report @/drift") == cli.SUCCEEDED
    assert "removed" in capsys.readouterr().out


def test_inspect_landing_reports_next_file_and_status_counts(run, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    for name, age_seconds in {"a.csv": 0, "b.csv": 900, "c.csv": 600}.items():
        (tmp_path / "landing" / name).write_bytes(
            rows.build_csv_bytes({}) if age_seconds else b'"half'
        )
        os.utime(tmp_path / "landing" / name, (time.time() - age_seconds,) * 2)
    assert run("inspect-landing --landing @/landing --report @/report") == cli.WITHHELD
    assert capsys.readouterr().out.splitlines() == [
        "next: b.csv",
        "malformed: 1, ok: 2",
    ]


def test_deliveries_are_cleaned_compacted_and_merged(spark, run, tmp_path):
    pq.write_table(
        rows.table(rows.ADMISSION_RECORD_SPEC, [{}]), tmp_path / "admissions.parquet"
    )
    for command in (
        "clean-deliveries --input @/admissions.parquet --output @/output --errors @/error",
        "compact-clean --input @/output --table @/compact",
        "merge-stays --input @/admissions.parquet --table @/stays",
        "query admissions_validate --input @ --output @/verdicts",
    ):
        assert run(command) == cli.SUCCEEDED
    for table in ("compact", "stays/stays/*", "verdicts"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 1


def test_staged_runs_are_resumed(run, odd_dir, capsys):
    assert (
        run(f"resume-runs --input {odd_dir} --ledger @/ledger --output @/output")
        == cli.WITHHELD
    )
    assert "published: " in capsys.readouterr().out


def test_stream_options_are_passed_to_job(spark, run, tmp_path):
    (tmp_path / "events").mkdir()
    pq.write_table(
        rows.table(rows.FILE_EVENT_SPEC, [{}]), tmp_path / "events/1.parquet"
    )
    command = "stream releases --events @/events --state @/state --quiet-seconds 7"
    assert run(command) == cli.SUCCEEDED
    assert Releases(spark, f"{tmp_path}/state").read().first().released_at.second == 7


def test_running_stream_stops_on_sigterm(spark, tmp_path):
    (tmp_path / "events").mkdir()

    def terminate_once_running():
        while signal.getsignal(signal.SIGTERM) == signal.SIG_DFL:
            time.sleep(0.1)
        signal.raise_signal(signal.SIGTERM)

    threading.Thread(target=terminate_once_running, daemon=True).start()
    dir_args = ["--events", f"{tmp_path}/events", "--state", f"{tmp_path}/state"]
    assert (
        cli.main(["stream", "arrivals", *dir_args, "--every", "1 second"])
        == cli.SUCCEEDED
    )
    assert not spark.streams.active


def test_malformed_period_exits_with_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("load-trips --input @ --output @ --errors @ --periods 2025-13")
