"""Lists and classifies landing files using only their name, size, age and checksum."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull

from feedwarden.functions.paths import extension, file_name, is_top_level_csv
from feedwarden.functions.text import lower_code
from feedwarden.functions.times import seconds_between, time_literal
from feedwarden.operators.groups import join_groups, keep_first
from feedwarden.operators.rules import first_matching_name
from feedwarden.scratch import materialize
from feedwarden.sources.landing import MAX_FILE_BYTES, MIN_AGE_SECONDS


def build_manifest(files: DataFrame, *other_columns: str) -> DataFrame:
    """Return each file's name, lowercase extension, size, modification time and checksum."""
    return files.select(
        "file_path",
        file_name("file_path").alias("file_name"),
        lower_code(extension("file_path")).alias("extension"),
        "size_bytes",
        "modified_at",
        "sha256",
        *other_columns,
    )


def filter_stable_files(
    files: DataFrame,
    as_of: datetime | None = None,
    min_age_seconds: float = MIN_AGE_SECONDS,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Return files that are safe to read at `as_of` (UTC), by default the latest `modified_at`."""
    reference_time = (
        files.agg(F.max("modified_at")).scalar()
        if as_of is None
        else time_literal(as_of)
    )
    return (
        files.select("file_path", "modified_at", "size_bytes")
        .withColumn("age_seconds", seconds_between(col("modified_at"), reference_time))
        .where(col("size_bytes").between(1, max_bytes))
        .where(col("age_seconds") >= min_age_seconds)
    )


def get_oldest_ready_file(stable_files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Return the next file to process: the oldest stable top-level file with `suffix`, if any."""
    path = col("file_path")
    candidates = stable_files.where(path.endswith(suffix) & ~path.contains("/"))
    return candidates.orderBy("modified_at", path).limit(1).drop("age_seconds")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each file whose content duplicates an older file, with the path of the original."""
    content_keys = ["sha256", "size_bytes"]
    non_empty_files = files.where("size_bytes > 0")
    checksums = materialize(
        non_empty_files.select("file_path", "modified_at", *content_keys)
    )
    originals = (
        keep_first(
            checksums,
            content_keys,
            ["modified_at", "file_path"],
            group_files=count("*"),
        )
        .where("group_files > 1")
        .selectExpr(*content_keys, "file_path AS original_path", "group_files")
    )
    return (
        join_groups(checksums, originals, content_keys)
        .where("file_path <> original_path")
        .select("file_path", "original_path", *content_keys, "group_files")
    )


def classify_by_run_history(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Determine whether each CSV file needs a run, based on its closest match in the run history.

    Runs are first aggregated to one row per join key for each match type, so a path with many runs
    does not fan out the join.
    """
    version_keys = ["file_path", "sha256", "size_bytes", "modified_at"]
    runs = materialize(runs.select("run_id", "status", *version_keys))
    match_rules = {
        "done": (runs.where("status = 'succeeded'"), version_keys),
        "unfinished": (runs, version_keys),
        "dropped_again": (runs, ["file_path", "sha256"]),
        "changed": (runs, ["file_path"]),
    }
    csv_files = files.where(is_top_level_csv("file_path")).select(*version_keys)
    for verdict, (history, join_keys) in match_rules.items():
        csv_files = csv_files.join(
            history.groupBy(*join_keys).agg(F.max("run_id").alias(verdict)),
            join_keys,
            "left",
        )
    verdict = first_matching_name(
        {name: isnotnull(name) for name in match_rules}, default="new"
    )
    return csv_files.select(
        "file_path",
        "sha256",
        verdict.alias("verdict"),
        coalesce(*match_rules).alias("run_id"),
        isnull("done").alias("needs_run"),
    )
