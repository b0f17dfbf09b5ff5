"""Reports on records excluded from the clean output: rejection reasons and recovery status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from feedwarden.functions.times import seconds_between
from feedwarden.operators.groups import join_groups, keep_first
from feedwarden.operators.rules import (
    failed_rule_names,
    explode_names,
    all_matching_names,
)
from feedwarden.operators.running import (
    order_by_time,
    order_by_value,
    over_later,
    running_min,
    total,
)
from feedwarden.operators.sampling import sample_exact_per_group
from feedwarden.plans.admissions.records import (
    FIELD_RULES,
    FIELDS,
    IS_IDENTIFIED,
    RULES,
    STAY_DEDUP_KEY,
    normalize,
    validate,
)
from feedwarden.scratch import materialize
from feedwarden.sinks.named_files import write_csv_outputs


def find_removed_duplicates(records: DataFrame) -> DataFrame:
    """Return valid records dropped as duplicates, and how each differs from the retained record."""
    dedup_keys = ["delivery_id", *STAY_DEDUP_KEY]
    validated = validate(records)
    valid_records = materialize(
        validated.where("is_valid").select("record_id", "delivery_id", *FIELDS)
    )
    # Duplicates are rare, so detect them on the keys alone before shuffling any full records.
    duplicate_keys = (
        valid_records.groupBy(*dedup_keys)
        .count()
        .where("count > 1")
        .select(*dedup_keys)
    )
    duplicates = join_groups(
        valid_records, materialize(duplicate_keys), dedup_keys, "left_semi"
    )
    retained = keep_first(duplicates, dedup_keys, ["record_id"]).select(
        *dedup_keys, struct("*").alias("kept")
    )
    differing_columns = all_matching_names(
        {field: f"{field} <> kept.{field}" for field in sorted(FIELDS)}
    )
    return (
        join_groups(duplicates, retained, dedup_keys)
        .where("record_id > kept.record_id")
        .select(
            "record_id",
            "delivery_id",
            col("kept.record_id").alias("kept_record_id"),
            differing_columns.alias("differing_columns"),
        )
    )


def build_rule_scorecard(records: DataFrame) -> DataFrame:
    """Compute failure metrics per site and rule, and rank sites by failure rate for each rule."""
    agg_exprs = (
        "sum(count) AS total_rows",
        "sum(if(broken, count, 0)) AS failed_rows",
        "sum(if(failed_rules = rule_name, count, 0)) AS sole_failure_rows",
        "count(DISTINCT if(broken, delivery_id, NULL)) AS failed_deliveries",
    )
    scores = materialize(
        validate(records)
        .groupBy("site_id", "delivery_id", "failed_rules")
        .count()
        .withColumn("rule_name", explode(lit(list(RULES))))
        .withColumn("broken", expr("find_in_set(rule_name, failed_rules) > 0"))
        .groupBy("site_id", "rule_name")
        .agg(*map(expr, agg_exprs))
        .withColumn("failed_share", expr("failed_rows / total_rows"))
    )
    tie_counts = scores.groupBy("rule_name", "failed_share").count()
    ranks = over_later(
        tie_counts,
        ["rule_name"],
        order_by_value("failed_share"),
        worse=total(col("count")),
    )
    ranked = join_groups(scores, ranks, ["rule_name", "failed_share"])
    return ranked.selectExpr(*scores.columns, "worse + 1 AS site_rank")


def get_top_invalid_values(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return, for each field, the most frequent raw values that fail its validation rule."""
    raw_values = map_from_arrays(lit(list(FIELDS)), array(*FIELDS))
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("record_count"), "raw_value"
    )
    return (
        normalize(records.withColumn("raw", raw_values))
        .withColumn("bad_fields", failed_rule_names(FIELD_RULES))
        .withColumn("column_name", explode_names("bad_fields"))
        .groupBy("column_name", expr("raw[column_name] AS raw_value"))
        .agg(
            count("*").alias("record_count"),
            count_distinct("site_id").alias("site_count"),
        )
        # Spark also pushes the rank limit down into each task, before the shuffle.
        .withColumn("value_rank", row_number().over(frequency_window))
        .where(col("value_rank") <= top_n)
        .select("column_name", "value_rank", "raw_value", "record_count", "site_count")
    )


def match_recovered_records(records: DataFrame) -> DataFrame:
    """Match each rejected record to the first later valid record of the same admission, if any."""
    is_traceable = (
        f"{RULES['patient']} AND {IS_IDENTIFIED} AND admission_date IS NOT NULL"
    )
    validated = materialize(
        validate(records).selectExpr(
            "record_id",
            "site_id",
            "received_at",
            "is_valid",
            f"""if({is_traceable}, struct(site_id, patient_id, date(admission_date) AS day), NULL)
                AS admission""",
        )
    )
    traceable = validated.where("admission IS NOT NULL")
    first_valid_id = expr("min(if(is_valid, record_id, NULL)) AS valid_id")
    arrivals = traceable.groupBy("admission", "received_at").agg(
        first_valid_id, expr("bool_and(is_valid) AS all_valid")
    )
    # Only arrivals for admissions with a rejected record need to be ordered, which scans them
    # twice. All these tables grow with the input, so the merge hints prevent broadcast joins.
    rejected_keys = materialize(
        traceable.where("NOT is_valid").select("admission").distinct()
    ).hint("merge")
    matched_arrivals = materialize(arrivals.join(rejected_keys, "admission")).hint(
        "merge"
    )
    candidate = expr("if(valid_id IS NULL, NULL, struct(received_at, valid_id))")
    fixes = over_later(
        matched_arrivals,
        ["admission"],
        order_by_time("received_at"),
        fix=running_min(candidate),
    )
    recoveries = fixes.where("NOT all_valid AND fix IS NOT NULL").hint("merge")
    hours_to_fix = seconds_between(col("received_at"), col("fix.received_at")) / 3600
    return (
        join_groups(
            validated.where("NOT is_valid"),
            recoveries,
            ["admission", "received_at"],
            "left",
        )
        .withColumn("hours_to_fix", hours_to_fix)
        .selectExpr(
            "record_id",
            "site_id",
            """CASE WHEN admission IS NULL THEN 'untraceable'
                    WHEN fix IS NULL THEN 'open'
                    ELSE 'recovered' END AS status""",
            "fix.valid_id AS fixed_record_id",
            "hours_to_fix",
        )
    )


def draw_review_sample(
    records: DataFrame, output_dir: str, samples_per_rule: int = 5, seed: int = 0
) -> DataFrame:
    """Sample rejected records per site and rule, and write them to `site_{id}_review.csv`."""
    rejected = materialize(validate(records).where("NOT is_valid"))
    violations = rejected.withColumn("rule_name", explode_names("failed_rules"))
    sampled = sample_exact_per_group(
        violations, ["site_id", "rule_name"], "record_id", samples_per_rule, seed
    )
    sampled = materialize(sampled.withColumnRenamed("group_rows", "failed_rows"))

    sample_columns = ["site_id", "rule_name", "draw_no", "failed_rows", "record_id"]
    review_files = sampled.groupBy("site_id").agg(
        count("*").alias("row_count"),
        expr("concat('site_', site_id, '_review.csv') AS name"),
    )
    with_sort_key = sampled.withColumn("place", struct("rule_name", "draw_no"))
    csv_columns = [*sample_columns, *FIELDS, "failed_rules"]
    write_csv_outputs(
        review_files, with_sort_key, "site_id", "place", csv_columns, output_dir
    )
    return sampled.select(*sample_columns)
