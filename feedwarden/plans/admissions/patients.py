"""Patient identity resolution and approximate distinct counts across deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from feedwarden.functions.times import format_month
from feedwarden.operators.components import connected_components
from feedwarden.operators.groups import join_groups
from feedwarden.plans.admissions.records import IS_IDENTIFIED, validate
from feedwarden.scratch import materialize
from feedwarden.sources.tables import read_parquet

# 16,384 registers: a standard error of 0.8 percent.
SKETCH_PRECISION = 14

_SKETCH_SCHEMA = "ward string, month string, record_count bigint, patients binary"


def _filter_identified_records(records: DataFrame) -> DataFrame:
    return validate(records).where(f"is_valid AND {IS_IDENTIFIED}")


def cluster_patient_identities(records: DataFrame) -> DataFrame:
    """Map each patient id to the smallest id of the same person, and add the cluster size.

    Ids within a site are matched on name, gender and admission date. Each is linked to the
    smallest matching id, which yields the same connected components as linking every pair.
    """
    visits_df = materialize(
        _filter_identified_records(records).selectExpr(
            "struct(site_id, patient_id) AS node",
            "struct(site_id, lower(name) AS name, gender, date(admission_date) AS day) AS visit",
        )
    )
    multi_id_visits_df = (
        visits_df.groupBy("visit")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .where("first <> last")
    )
    components_df = connected_components(
        join_groups(visits_df, multi_id_visits_df, ["visit"]), "node", "first"
    )
    cluster_sizes_df = components_df.groupBy("root").agg(expr("count(*) + 1 AS size"))
    patients_df = (
        visits_df.select("node")
        .distinct()
        .join(components_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return join_groups(patients_df, cluster_sizes_df, ["root"], "left").selectExpr(
        "node.*",
        "root.patient_id AS master_patient_id",
        "coalesce(size, 1) AS cluster_size",
    )


def add_patient_sketches(records: DataFrame, table: str) -> None:
    """Append one HyperLogLog sketch of patients per ward and month to `table`."""
    patient_key = concat_ws(":", "site_id", "patient_id")
    (
        _filter_identified_records(records)
        .groupBy("ward", format_month(col("admission_date")).alias("month"))
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(patient_key, SKETCH_PRECISION).alias("patients"),
        )
        .write.mode("append")
        .parquet(table)
    )


def estimate_patients(spark: SparkSession, table: str) -> DataFrame:
    """Estimate distinct patients per ward by month, year and overall from the stored sketches."""
    return (
        read_parquet(spark, table, _SKETCH_SCHEMA)
        .withColumn("span", expr("explode(array(month, left(month, 4), 'ALL'))"))
        .groupBy("ward", "span")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patients"),
        )
    )
