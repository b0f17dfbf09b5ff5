"""Landing jobs exposed as queries over the `landing_files` table, a snapshot of a folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.landing import manifest, reading
from feedwarden.plans.landing.cleaning import process_pending_files
from feedwarden.plans.runs.ledger import RunLedger, get_current_runs, parse_states
from feedwarden.scratch import create_scratch_folder
from feedwarden.sources.landing import add_content_metadata
from feedwarden.sources.tables import load_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_content_metadata(load_table(spark, data_dir, "landing_files"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's name, extension, size, modification time and checksum."""
    return manifest.build_manifest(_files(spark, data_dir))


def landing_stable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that are not empty, oversized or still being written."""
    return manifest.filter_stable_files(_files(spark, data_dir))


def landing_oldest_ready_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest stable CSV file."""
    return manifest.get_oldest_ready_file(landing_stable_files(spark, data_dir))


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose content was already delivered under another name."""
    return manifest.find_duplicate_files(_files(spark, data_dir))


def landing_sweep_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV file as `new`, `changed`, `dropped_again`, `unfinished` or `done`."""
    runs = get_current_runs(parse_states(load_table(spark, data_dir, "run_states")))
    return manifest.classify_by_run_history(_files(spark, data_dir), runs)


def landing_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process only the stable files with no successful run, and return their outcomes.

    The table is a static snapshot of the folder, so every file is treated as fully written.
    """
    scratch_dir = create_scratch_folder(spark, "catch-up")
    ledger = RunLedger(spark, f"{scratch_dir}/ledger")
    ledger.append(parse_states(load_table(spark, data_dir, "run_states")))
    folders = (f"{scratch_dir}/output", f"{scratch_dir}/error")
    return process_pending_files(
        _files(spark, data_dir), ledger, *folders, as_of=datetime.max
    )


def landing_file_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file passes the file-level checks, and the reason if it does not."""
    inspected = reading.inspect_files(_files(spark, data_dir).drop("sha256"))
    return inspected.select("file_path", *reading.VERDICT_COLUMNS)


def landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header field with its canonical name, showing collisions and extra columns."""
    return reading.list_headers(
        reading.inspect_files(_files(spark, data_dir).drop("sha256"))
    )
