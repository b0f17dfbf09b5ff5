"""Write, mirror and compact the output files of each delivery (clean, invalid, summary)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, substring, zeroifnull

from feedwarden.errors import PublishError
from feedwarden.functions.csv import to_csv_record
from feedwarden.functions.paths import stem
from feedwarden.operators.columns import escape_formulas
from feedwarden.operators.groups import keep_last
from feedwarden.plans.admissions.deliveries import (
    SUMMARY_COUNTERS,
    Assessment,
    assess_deliveries,
)
from feedwarden.plans.admissions.records import DERIVED_COLUMNS, FIELDS
from feedwarden.session import run_concurrently
from feedwarden.sinks import named_files
from feedwarden.sinks.partitions import replace_partitions
from feedwarden.sinks.reports import append_report
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.tables import read_parquet

LINEAGE_COLUMNS = ("record_id", "delivery_id")
SUFFIXES = {
    "clean": "_clean.csv",
    "invalid": "_invalid.csv",
    "summary": "_summary.json",
}

CLEAN_SCHEMA = (
    "record_id bigint, delivery_id bigint, patient_id string, name string, age double, "
    "gender string, admission_date string, discharge_date string, diagnosis string, ward string, "
    "doctor_id string, cost_eur double, insurance string, readmission boolean, "
    "length_of_stay_days bigint, age_group string, cost_per_day double"
)
QUARANTINE_SCHEMA = (
    "record_id bigint, delivery_id bigint, patient_id string, name string, age double, "
    "gender string, admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, "
    "ward string, doctor_id string, cost_eur double, insurance string, readmission string, "
    "failed_rules string"
)


@dataclass(frozen=True)
class Publisher:
    """Writes the files of assessed deliveries. Each method returns a manifest of the files written.

    `stem` is a SQL expression over the summary that gives a delivery's file name prefix, and
    `lineage` lists the leading CSV columns. With `extras`, delivery-specific additional columns
    are written from `extra_header` in its summary and `extra_fields` in its rows.
    """

    assessment: Assessment
    stem: str = "delivery_id"
    lineage: Sequence[str] = LINEAGE_COLUMNS
    extras: bool = False

    def _name(self, kind: str) -> Column:
        return expr(f"concat({self.stem}, '{SUFFIXES[kind]}')")

    def _receipts(self, files_df: DataFrame, kind: str, location: str) -> DataFrame:
        summary_df = self.assessment.summary
        key = self.assessment.key
        folder_uri = resolve_folder(files_df.sparkSession, location).uri
        labelled_df = files_df.withColumns(
            {"kind": lit(kind), "source_folder": lit(folder_uri)}
        )
        return labelled_df.join(
            summary_df.select(key, self._name(kind).alias("name")), "name"
        )

    def _write_csv(
        self,
        kind: str,
        outputs_df: DataFrame,
        records: DataFrame,
        trailing_cols: Sequence[str],
        location: str,
    ) -> DataFrame:
        key = self.assessment.key
        leading_cols = [*self.lineage, *FIELDS]
        if self.extras:
            header_prefix = ",".join(leading_cols)
            header_suffix = "," + ",".join(trailing_cols)
            header = concat(lit(header_prefix), "extra_header", lit(header_suffix))
            line = concat(
                to_csv_record(*leading_cols),
                "extra_fields",
                lit(","),
                to_csv_record(*trailing_cols),
            )
        else:
            header = lit(",".join([*leading_cols, *trailing_cols]))
            line = to_csv_record(*leading_cols, *trailing_cols)
        outputs_df = outputs_df.withColumns(
            {"name": self._name(kind), "header": header}
        )
        lines_df = escape_formulas(records, FIELDS).select(
            key, col(self.assessment.order).alias("position"), line.alias("line")
        )
        files_df = named_files.write_outputs(outputs_df, lines_df, key, location)
        return self._receipts(files_df, kind, location)

    def write_clean(self, output_dir: str) -> DataFrame:
        """Write the valid, deduplicated records of each delivery that passed."""
        outputs_df = self.assessment.passed.withColumnRenamed(
            "output_rows", "row_count"
        )
        return self._write_csv(
            "clean", outputs_df, self.assessment.processed, DERIVED_COLUMNS, output_dir
        )

    def write_quarantine(self, error_dir: str) -> DataFrame:
        """Write a file of rejected records for every delivery, even if it failed or has none."""
        outputs_df = self.assessment.summary.withColumnRenamed(
            "invalid_rows", "row_count"
        )
        rejected_df = self.assessment.rejected
        return self._write_csv(
            "invalid", outputs_df, rejected_df, ["failed_rules"], error_dir
        )

    def write_summaries(self, output_dir: str) -> DataFrame:
        """Write the counters of each delivery that passed."""
        files_df = named_files.write_json_documents(
            self.assessment.passed, self._name("summary"), SUMMARY_COUNTERS, output_dir
        )
        return self._receipts(files_df, "summary", output_dir)

    def publish(self, output_dir: str, error_dir: str) -> DataFrame:
        """Write all files, and append the deliveries that failed to `{error_dir}/failures`.

        Summaries are written last, so consumers can use them as per-delivery completion markers.
        """
        clean_files_df, invalid_files_df, _ = run_concurrently(
            self.assessment.summary.sparkSession,
            lambda: self.write_clean(output_dir),
            lambda: self.write_quarantine(error_dir),
            lambda: append_report(self.assessment.failed, f"{error_dir}/failures"),
        )
        return clean_files_df.unionByName(invalid_files_df).unionByName(
            self.write_summaries(output_dir)
        )


def mirror_files(files_df: DataFrame, mirror_dir: str, error_dir: str) -> DataFrame:
    """Copy files to a secondary store as their `target_name` and return the successful copies.

    Copy failures are non-fatal and are appended to `{error_dir}/mirror_failures`.
    """
    copy_results_df = named_files.copy_files(files_df, mirror_dir)
    failures_df = copy_results_df.where("error IS NOT NULL")
    if not failures_df.isEmpty():
        append_report(failures_df, f"{error_dir}/mirror_failures")
    return copy_results_df.where("error IS NULL").drop("error")


@dataclass(frozen=True)
class PublishResult:
    """The `summary` of each delivery, and the mirrored files if a mirror is configured."""

    summary: DataFrame
    mirrored: DataFrame | None


def publish_deliveries(
    records: DataFrame, output_dir: str, error_dir: str, mirror_dir: str | None = None
) -> PublishResult:
    """Run the admissions job on a table of deliveries. Output files are named by `delivery_id`.

    The mirror is a flat directory that uses source file stems as names, so only the latest
    published delivery for each stem is mirrored.
    """
    assessment = assess_deliveries(records)
    files_df = Publisher(assessment).publish(output_dir, error_dir)
    if mirror_dir is None:
        return PublishResult(assessment.summary, None)
    source_stem = stem("source_file").alias("stem")
    stems_df = assessment.passed.select("delivery_id", "received_at", source_stem)
    latest_df = keep_last(stems_df, ["stem"], ["received_at", "delivery_id"])
    target_name = expr("concat(stem, substr(name, length(delivery_id) + 1))")
    to_mirror_df = files_df.join(latest_df, "delivery_id").withColumn(
        "target_name", target_name
    )
    mirrored_df = mirror_files(
        to_mirror_df.drop("stem", "received_at"), mirror_dir, error_dir
    )
    return PublishResult(assessment.summary, mirrored_df)


def read_clean(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all clean files written by `publish_deliveries`."""
    return named_files.read_csv_outputs(
        spark, output_dir, SUFFIXES["clean"], CLEAN_SCHEMA
    )


def read_quarantine(spark: SparkSession, error_dir: str) -> DataFrame:
    """Read all quarantine files written by `publish_deliveries`."""
    return named_files.read_csv_outputs(
        spark, error_dir, SUFFIXES["invalid"], QUARANTINE_SCHEMA
    )


def compact_outputs(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact clean files into `table` by admission month, reconciling counts with the summaries."""
    clean_df = read_clean(spark, output_dir).withColumn(
        "admission_month", substring("admission_date", 1, len("yyyy-MM"))
    )
    summaries_df = named_files.read_json_documents(
        spark, output_dir, SUFFIXES["summary"], "output_rows bigint"
    )
    # Rebalance so that a small partition is written as one file and a large one is split by size.
    rebalanced_df = clean_df.hint("rebalance", "admission_month")
    _, expected_count = run_concurrently(
        spark,
        lambda: replace_partitions(rebalanced_df, table, "admission_month"),
        lambda: summaries_df.agg(zeroifnull(F.sum("output_rows"))).first()[0],
    )
    compacted_df = read_parquet(spark, table, clean_df.schema)
    if (actual_count := compacted_df.count()) != expected_count:
        raise PublishError(
            f"the summaries promise {expected_count} rows, but {table} holds {actual_count}"
        )
    return compacted_df
