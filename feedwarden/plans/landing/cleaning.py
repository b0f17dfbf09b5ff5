"""Runs the admissions job on delivered files, from raw bytes to clean, invalid and summary files."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    substring,
    when,
    zeroifnull,
)

from feedwarden.functions import csv
from feedwarden.functions.paths import MAX_NAME_BYTES, stem
from feedwarden.functions.times import utc_now
from feedwarden.operators.columns import escape_formulas
from feedwarden.operators.file_tasks import map_files
from feedwarden.operators.groups import keep_last
from feedwarden.plans.admissions.deliveries import (
    validate_and_deduplicate,
    summarize_deliveries,
)
from feedwarden.plans.admissions.outputs import SUFFIXES, Publisher, mirror_files
from feedwarden.plans.admissions.records import DERIVED_COLUMNS, FIELDS
from feedwarden.plans.landing.manifest import (
    filter_stable_files,
    classify_by_run_history,
)
from feedwarden.plans.landing.reading import ReadResult, bind_records, inspect_files
from feedwarden.plans.runs.ledger import RunLedger, generate_base_run_id
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.landing import MAX_FILE_BYTES, read_landing_folder

# Error subfolder for rejected records from failed files. They must not overwrite the rejected
# records of an earlier successful run, which that run's summary still describes.
WITHHELD = "withheld"

# Short enough to fit the file name limit with a hash and suffix, even with multi-byte characters.
_TRUNCATED_STEM_CHARS = 50


def output_stem(path_col: str = "file_path") -> Column:
    """Return the stem used to name a CSV file's outputs, normally its name without `.csv`.

    A hash is appended if the extension is spelled differently, the name is too long for a suffix,
    or the name already looks hashed, so no two names ever share a stem.
    """
    plain_stem = stem(path_col)
    fits_limit = octet_length(plain_stem) <= MAX_NAME_BYTES - max(
        map(len, SUFFIXES.values())
    )
    is_plain = (
        col(path_col).endswith(".csv")
        & fits_limit
        & ~plain_stem.rlike(r"~[0-9a-f]{32}\z")
    )
    path_hash = substring(sha2(path_col, 256), 1, 32)
    hashed_stem = concat_ws(
        "~", substring(plain_stem, 1, _TRUNCATED_STEM_CHARS), path_hash
    )
    return when(is_plain, plain_stem).otherwise(hashed_stem)


@dataclass(frozen=True)
class CleanedFiles:
    """The `outcomes` of the CSV files, and the `published` rows of those that succeeded.

    An outcome is the file's input row without its bytes, plus `status`, `failure`, `output_rows`,
    `invalid_rows` and, on success, the three output paths.
    """

    outcomes: DataFrame
    published: DataFrame


def _output_paths(output_dir: str, error_dir: str) -> dict[str, Column]:
    destinations = {
        "processed_csv_path": (output_dir, "clean"),
        "invalid_csv_path": (error_dir, "invalid"),
        "summary_json_path": (output_dir, "summary"),
    }
    stem_if_written = when(isnull("failure"), output_stem())
    return {
        name: concat(lit(f"{folder}/"), stem_if_written, lit(SUFFIXES[kind]))
        for name, (folder, kind) in destinations.items()
    }


def clean_files(
    files: DataFrame,
    output_dir: str,
    error_dir: str,
    mirror_dir: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
    ledger: RunLedger | None = None,
) -> CleanedFiles:
    """Process each file as one delivery. A rejected or failed file does not affect the others.

    A successful file overwrites `{stem}_clean.csv` and `{stem}_summary.json` in `output_dir`,
    `{stem}_invalid.csv` in `error_dir`, and their copies in `mirror_dir` if given. A failed file
    leaves all three unchanged.

    With a `ledger`, each file must have a `run_id`, and is recorded as picked and then as
    succeeded or failed. A path may then appear several times; its last successful run is published.
    """
    key = "run_id" if ledger else "file_path"
    rows = bind_records(inspect_files(files, max_bytes), key).drop("extra_values")
    # Header rows are never valid records, so they pass through this step without special handling.
    read_result = ReadResult(
        materialize(validate_and_deduplicate(rows, key, "record_no"))
    )
    csv_files = read_result.files.where("status <> 'ignored'")
    file_metadata = csv_files.select(*dict.fromkeys([key, "file_path", "extra_header"]))
    assessment, *_ = run_concurrently(
        files.sparkSession,
        lambda: summarize_deliveries(
            read_result.records, key, "record_no", (), file_metadata
        ),
        lambda: read_result.report_rejected(error_dir),
        lambda: ledger
        and ledger.record_new(csv_files.withColumn("status", lit("picked"))),
    )

    path_prefix = when(isnull("failure"), "").otherwise(f"{WITHHELD}/")
    with_stems = assessment.summary.withColumn(
        "stem", concat(path_prefix, output_stem())
    )
    latest = (
        materialize(keep_last(with_stems, ["stem"], [key])) if ledger else with_stems
    )
    publisher = Publisher(
        replace(assessment, summary=latest), "stem", lineage=(), extras=True
    )
    written_files = publisher.publish(output_dir, error_dir)
    if mirror_dir is not None:
        passed_outputs = written_files.join(assessment.passed, key, "left_semi")
        mirror_files(
            passed_outputs.withColumn("target_name", col("name")), mirror_dir, error_dir
        )

    counts = assessment.summary.select(key, "failure", "output_rows", "invalid_rows")
    outcomes = (
        csv_files.drop("extra_header")
        .join(counts, key, "left")
        .withColumn("failure", expr("if(status = 'ok', failure, status)"))
        .withColumn("status", expr("if(failure IS NULL, 'succeeded', 'failed')"))
        .fillna({"output_rows": 0})
        .withColumns(_output_paths(output_dir, error_dir))
    )
    if ledger:
        ledger.record_new(outcomes)
    published = assessment.publishable.select(
        key, "record_no", *FIELDS, *DERIVED_COLUMNS
    )
    return CleanedFiles(outcomes, escape_formulas(published, FIELDS))


def clean_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    error_dir: str,
    mirror_dir: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> CleanedFiles:
    """Run `clean_files` once on every file in `landing_dir`, without modifying that folder."""
    files = read_landing_folder(spark, landing_dir, max_bytes)
    return clean_files(files, output_dir, error_dir, mirror_dir, max_bytes)


def add_output_metrics(paths: DataFrame, output_dir: str, error_dir: str) -> DataFrame:
    """Add metrics for the current outputs of each `file_path`.

    `clean_rows`, `invalid_rows` and `clean_cost_eur` are computed by reading the output files.
    """
    spark = paths.sparkSession
    folders = {
        "clean": resolve_folder(spark, output_dir),
        "invalid": resolve_folder(spark, error_dir),
    }

    def read_outputs(row: dict) -> dict:
        files = {
            kind: folder.map(row["stem"] + SUFFIXES[kind])
            for kind, folder in folders.items()
        }
        return {kind: file.to_pybytes() for kind, file in files.items()}

    def add_cost(acc: Column, record: Column) -> Column:
        cost = csv.split_fields(record)[FIELDS.index("cost_eur")]
        return acc + zeroifnull(cost.try_cast("double"))

    clean, invalid = (csv.split_records(col(kind).cast("string")) for kind in folders)
    with_stems = paths.withColumn("stem", output_stem())
    return map_files(
        with_stems, ["stem"], read_outputs, "clean binary, invalid binary"
    ).select(
        *paths.columns,
        (size(clean).cast("long") - 1).alias("clean_rows"),
        (size(invalid).cast("long") - 1).alias("invalid_rows"),
        aggregate(clean, lit(0.0), add_cost).alias("clean_cost_eur"),
    )


def process_pending_files(
    files: DataFrame,
    ledger: RunLedger,
    output_dir: str,
    error_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Process the stable files in `files` that have no successful run in the ledger.

    Stability is evaluated at `as_of` (UTC), which defaults to now. New runs are recorded, so the
    next sweep retries only the failures. Returns the outcomes, each with a `verdict` on why the
    file was pending. For a folder, whose files must also be archived, see `LandingWatcher`.
    """
    listing = materialize(files.drop("file_bytes"))
    stable_files = listing.join(
        filter_stable_files(listing, as_of or utc_now()), "file_path", "left_semi"
    )
    run_id = (monotonically_increasing_id() + generate_base_run_id()).alias("run_id")
    pending = (
        classify_by_run_history(stable_files, ledger.runs())
        .where("needs_run")
        .select("file_path", "verdict", run_id)
    )
    runs = files.join(materialize(pending), "file_path")
    outcomes = clean_files(runs, output_dir, error_dir, ledger=ledger).outcomes
    return outcomes.select("file_path", "verdict", "status", "failure", "output_rows")
