"""Admissions jobs exposed as queries over a directory of tables. Outputs go to scratch folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedwarden.plans.admissions import outputs, patients, rejections
from feedwarden.plans.admissions.anomalies import score_deliveries
from feedwarden.plans.admissions.deliveries import (
    assess_deliveries,
    split_into_two_loads,
    process_records,
)
from feedwarden.plans.admissions.outputs import LINEAGE_COLUMNS, Publisher
from feedwarden.plans.admissions.records import FIELDS, normalize, validate
from feedwarden.plans.admissions.redelivery import NamedOutputStore
from feedwarden.scratch import create_scratch_folder
from feedwarden.session import run_concurrently
from feedwarden.sources.tables import load_table


def _load_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "admissions")


def _load_admission_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_admissions(spark, data_dir).select(*LINEAGE_COLUMNS, *FIELDS)


def admissions_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with trimmed text, canonical codes, and parsed numbers and dates."""
    return normalize(_load_admission_fields(spark, data_dir))


def admissions_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity flag and failed rules for each record."""
    return validate(_load_admission_fields(spark, data_dir)).select(
        *LINEAGE_COLUMNS, "is_valid", "failed_rules"
    )


def admissions_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record per stay and delivery, with the derived columns."""
    return process_records(_load_admission_fields(spark, data_dir))


def admissions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean files for the deliveries that pass the re-audit and read them back."""
    scratch_dir = create_scratch_folder(spark, "admissions")
    outputs.publish_deliveries(
        _load_admissions(spark, data_dir),
        f"{scratch_dir}/output",
        f"{scratch_dir}/error",
    )
    return outputs.read_clean(spark, f"{scratch_dir}/output")


def admissions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records and their rejection reasons to the error folder and read them back."""
    error_dir = create_scratch_folder(spark, "quarantine")
    Publisher(assess_deliveries(_load_admissions(spark, data_dir))).write_quarantine(
        error_dir
    )
    return outputs.read_quarantine(spark, error_dir)


def admissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count reconciliation and re-audit result for each delivery."""
    assessment = assess_deliveries(_load_admissions(spark, data_dir))
    Publisher(assessment).write_summaries(create_scratch_folder(spark, "summaries"))
    return assessment.summary.select(
        "delivery_id",
        "failure",
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "duplicates_removed",
        "processed_rows",
        "backup_stay_mismatch",
        "backup_stay_out_of_bounds",
        "backup_remaining_duplicates",
        "output_rows",
        "invalid_rows_written",
    )


def admissions_mirror_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror outputs to a flat secondary store and list each object's delivery and row count."""
    scratch_dir = create_scratch_folder(spark, "admissions-mirror")
    publication = outputs.publish_deliveries(
        _load_admissions(spark, data_dir),
        f"{scratch_dir}/output",
        f"{scratch_dir}/error",
        f"{scratch_dir}/mirror",
    )
    objects = publication.mirrored.withColumnRenamed("target_name", "object_name")
    return objects.select("object_name", "kind", "delivery_id", "row_count")


def admissions_compact_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the clean files into a table and return its totals per admission month."""
    scratch_dir = create_scratch_folder(spark, "admissions-compact")
    output_dir = f"{scratch_dir}/output"
    publisher = Publisher(assess_deliveries(_load_admissions(spark, data_dir)))
    run_concurrently(
        spark,
        lambda: publisher.write_clean(output_dir),
        lambda: publisher.write_summaries(output_dir),
    )
    agg_exprs = (
        "count(*) AS row_count",
        "count(DISTINCT delivery_id) AS deliveries",
        "sum(cost_eur) AS total_cost_eur",
        "count_if(readmission) AS readmissions",
        "sum(length(concat(name, diagnosis, ward, insurance))) AS text_chars",
    )
    compacted = outputs.compact_outputs(spark, output_dir, f"{scratch_dir}/table")
    return compacted.groupBy("admission_month").agg(*map(expr, agg_exprs))


def admissions_redelivery_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in two batches and return the final output for each file name."""
    scratch_dir = create_scratch_folder(spark, "redeliveries")
    store = NamedOutputStore(spark, f"{scratch_dir}/output", f"{scratch_dir}/register")
    for records in split_into_two_loads(_load_admissions(spark, data_dir)):
        store.load(records)
    return store.read()


def admissions_removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped duplicate and the columns where it differs from the retained record."""
    return rejections.find_removed_duplicates(_load_admissions(spark, data_dir))


def admissions_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per site and rule, including how many rows fail only that rule."""
    return rejections.build_rule_scorecard(_load_admissions(spark, data_dir))


def admissions_top_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent invalid raw values for each field."""
    return rejections.get_top_invalid_values(_load_admissions(spark, data_dir))


def admissions_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected records were later redelivered as valid and which remain open."""
    return rejections.match_recovered_records(_load_admissions(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of five rejected records per site and rule for manual review."""
    return rejections.draw_review_sample(
        _load_admissions(spark, data_dir), create_scratch_folder(spark, "sample")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that belong to the same person."""
    return patients.cluster_patient_identities(_load_admissions(spark, data_dir))


def patients_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per ward from stored monthly sketches."""
    sketch_dir = create_scratch_folder(spark, "patient-sketches")
    patients.add_patient_sketches(_load_admissions(spark, data_dir), sketch_dir)
    return patients.estimate_patients(spark, sketch_dir)


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery against its site's baseline size, failures and value distribution."""
    return score_deliveries(_load_admissions(spark, data_dir))
