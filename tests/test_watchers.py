"""Tests for jobs on a real landing folder. Files are synthetic, and some deliberately invalid."""

import errno
import json
import os
import re
import time
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from feedwarden.functions.times import utc_now
from feedwarden.plans.landing.cleaning import clean_landing_folder
from feedwarden.plans.runs.ledger import OUTPUT_PATHS
from feedwarden.sources.folder import Folder
from feedwarden.sources.landing import read_content
from feedwarden.streaming import landing
from feedwarden.streaming.settled_runs import TriggeredRunJob
from tests import rows
from tests.rows import values

TWO_STAYS_CSV = rows.build_csv_bytes({}, {"patient_id": "P0002"})


def get_watcher_dirs(base_dir: Path) -> list[str]:
    return [
        str(base_dir / name)
        for name in ("state", "landing", "archive", "output", "error")
    ]


def drop(folder, name: str, content: bytes, age_seconds: float = 7200) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(content)
    os.utime(folder / name, (time.time() - age_seconds,) * 2)


def test_landing_watcher_processes_files_exactly_once(spark, tmp_path, monkeypatch):
    job = landing.LandingWatcher(spark, *get_watcher_dirs(tmp_path))
    landing_dir = tmp_path / "landing"
    drop(landing_dir, "current.csv", rows.build_csv_bytes({}))
    drop(landing_dir, "empty.CSV", b"")
    drop(landing_dir, "notes.txt", b"")
    drop(landing_dir, "uploading.csv", b"patient_id,na", age_seconds=0)
    with monkeypatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(landing, "clean_files", lambda files_df, *_: files_df.count() / 0)
        job.drain(min_age_seconds=3600)
    assert values(job.read(), "status") == ["picked", "picked"]

    drop(landing_dir, "current.csv", rows.build_csv_bytes({}, {"patient_id": "P0002"}))
    job.drain(min_age_seconds=3600)
    assert values(
        job.read(), "queue_no", "file_path", "status", "failure", "output_rows"
    ) == [
        (1, "current.csv", "succeeded", None, 1),
        (2, "empty.CSV", "failed", "empty", 0),
        (3, "current.csv", "succeeded", None, 2),
    ]
    assert sorted(path.name for path in landing_dir.iterdir()) == [
        "notes.txt",
        "uploading.csv",
    ]
    assert len(list(tmp_path.glob("archive/*"))) == 3
    assert len((tmp_path / "output/current_clean.csv").read_text().splitlines()) == 3


def test_backlog_is_archived_in_name_order_without_overwriting(spark, tmp_path):
    job_dirs = (f"{tmp_path}/{name}" for name in ("state", "landing", "archive"))
    job = landing.BacklogArchiver(spark, *job_dirs)
    for name in ("b.csv", "B.csv", "_a.csv", "c.CSV"):
        drop(tmp_path / "landing", name, name.encode())
    for seconds in range(120):
        timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime(time.time() + seconds))
        drop(tmp_path / "archive", f"b_{timestamp}.csv", b"earlier")
    for _ in range(2):
        job.drain()

    _, paths, archived_names = zip(
        *values(job.read(), "queue_no", "file_path", "archived_name")
    )
    assert paths == ("B.csv", "_a.csv", "b.csv")
    assert re.fullmatch(r"b_\d{8}T\d{6}Z_1\.csv", archived_names[2])
    assert (
        tuple((tmp_path / "archive" / name).read_text() for name in archived_names)
        == paths
    )
    assert [path.name for path in tmp_path.glob("landing/*")] == ["c.CSV"]


def mock_open_failure(monkeypatch, prefix: str, error_code: int) -> None:
    original_open = Folder.open

    def failing_open(folder, name):
        if name.startswith(prefix):
            raise OSError(error_code, os.strerror(error_code))
        return original_open(folder, name)

    monkeypatch.setattr(Folder, "open", failing_open)


def test_bad_files_do_not_abort_landing_jobs(spark, tmp_path, monkeypatch):
    mock_open_failure(monkeypatch, "locked", errno.EACCES)
    long_name = "\N{EURO SIGN}" * 82 + ".csv"
    latin1_stem = os.fsdecode(b"caf\xe9")
    expected_failures = {
        r"caf\xe9.csv": "illegible_name",
        "good.csv": None,
        "locked.csv": "unreadable",
    }

    def set_up_landing(base_dir: Path) -> list[str]:
        base_dir.mkdir()
        for name in (
            "good.csv",
            "locked.csv",
            long_name,
            f"{latin1_stem}.csv",
            f"{latin1_stem}.txt",
        ):
            drop(base_dir / "landing", name, TWO_STAYS_CSV)
        return get_watcher_dirs(base_dir)

    _, landing_dir, _, *destinations = set_up_landing(tmp_path / "once")
    batch_outcomes_df = clean_landing_folder(spark, landing_dir, *destinations).outcomes
    watcher = landing.LandingWatcher(spark, *set_up_landing(tmp_path / "watched"))
    archiver = landing.BacklogArchiver(spark, *set_up_landing(tmp_path / "backlog")[:3])
    watcher.drain()
    archiver.drain()
    for outcomes_df in (
        batch_outcomes_df,
        watcher.read(),
        archiver.read().withColumnRenamed("problem", "failure"),
    ):
        assert values(outcomes_df, "file_path", "failure") == [
            *expected_failures.items(),
            (long_name, None),
        ]
    assert len(list(tmp_path.glob("*/output/*_summary.json"))) == 4
    assert len(list(tmp_path.glob("*/archive/*Z.csv"))) == 6


def test_read_content_propagates_storage_errors(tmp_path, monkeypatch):
    mock_open_failure(monkeypatch, "", errno.EIO)
    drop(tmp_path, "a.csv", TWO_STAYS_CSV)
    with pytest.raises(OSError, match="Input/output"):
        read_content(Folder(tmp_path.as_uri()), "a.csv")


def test_batch_size_does_not_affect_queue_or_outputs(spark, tmp_path):
    results = []
    for batch_size in (1, 5):
        base_dir = tmp_path / str(batch_size)
        base_dir.mkdir()
        drop(base_dir / "landing", "a.csv", TWO_STAYS_CSV)
        drop(base_dir / "landing", "a.CSV", rows.build_csv_bytes({}))
        job = landing.LandingWatcher(spark, *get_watcher_dirs(base_dir))
        job.drain(files_per_batch=batch_size)
        assert (job.queue.next_version(), job.finished.next_version()) == (
            1,
            1 + (batch_size == 1),
        )
        assert values(job.read(), "queue_no", "file_path") == [
            (1, "a.CSV"),
            (2, "a.csv"),
        ]
        results.append(
            {path.name: path.read_text() for path in base_dir.glob("output/*")}
        )
    assert results[0] == results[1] and len(results[0]) == 4


def test_watcher_resumes_after_outage_and_catch_up(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    watcher = landing.LandingWatcher(spark, *get_watcher_dirs(tmp_path))
    for name in ("again.csv", "broken later.csv"):
        drop(landing_dir, name, TWO_STAYS_CSV)
    os.utime(landing_dir / "again.csv", (1000, 1000))
    watcher.drain()
    drop(landing_dir, "again.csv", TWO_STAYS_CSV)
    os.utime(landing_dir / "again.csv", (1000, 1000))
    drop(
        landing_dir,
        "broken later.csv",
        rows.build_csv_bytes({"age": "old"}, {"age": "older"}),
    )
    drop(landing_dir, "newest.csv", rows.build_csv_bytes({}), age_seconds=20)
    landing.CatchUpWatcher(spark, *get_watcher_dirs(tmp_path)).drain()
    watcher.drain()

    runs_df = watcher.ledger.runs()
    assert values(runs_df, "file_path", "status", "failure") == [
        ("again.csv", "succeeded", None),
        ("broken later.csv", "failed", "no_rows"),
        ("broken later.csv", "succeeded", None),
        ("newest.csv", "succeeded", None),
    ]
    for paths in values(
        runs_df.where("failure IS NULL"), "archived_source_file", *OUTPUT_PATHS
    ):
        assert all(Path(urlsplit(path).path).is_file() for path in paths)
    assert (
        not list(landing_dir.iterdir()) and len(list(tmp_path.glob("archive/*"))) == 5
    )

    current_df = watcher.verify().where("is_current AND file_path = 'broken later.csv'")
    assert values(current_df, "clean_rows", "invalid_rows", "clean_cost_eur") == [
        (2, 0, 1800.0)
    ]
    summary = json.loads((tmp_path / "output/broken later_summary.json").read_text())
    assert (summary["output_rows"], summary["invalid_rows_written"]) == (2, 0)
    assert (tmp_path / "error/withheld/broken later_invalid.csv").read_text().count(
        "\n"
    ) == 3


def test_polling_debounces_writes_and_suppresses_duplicates(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    start_time = utc_now()

    def poll_and_read_archive(seconds: float, **new_files: bytes) -> list[bytes]:
        for name, content in new_files.items():
            drop(landing_dir, f"{name}.csv", content)
            os.utime(landing_dir / f"{name}.csv", (1000, 1000))
        TriggeredRunJob(spark, *get_watcher_dirs(tmp_path)).poll(
            start_time + timedelta(seconds=seconds)
        )
        return [path.read_bytes() for path in tmp_path.glob("archive/*")]

    assert poll_and_read_archive(0, a=TWO_STAYS_CSV[:50]) == []
    assert poll_and_read_archive(1, a=TWO_STAYS_CSV) == []
    assert poll_and_read_archive(2.5) == []
    assert poll_and_read_archive(3) == [TWO_STAYS_CSV]
    assert (
        poll_and_read_archive(10, a=TWO_STAYS_CSV)
        == poll_and_read_archive(60)
        == [TWO_STAYS_CSV]
    )
    ledger = TriggeredRunJob(spark, *get_watcher_dirs(tmp_path)).ledger
    assert values(ledger.states(), "status") == ["picked", "succeeded"]
    assert (landing_dir / "a.csv").exists() and (
        tmp_path / "output/a_clean.csv"
    ).exists()
