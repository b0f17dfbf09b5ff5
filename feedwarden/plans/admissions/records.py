"""Schema, normalization and validation rules for admission records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feedwarden.functions.numbers import bucketize_inclusive, parse_number, round_cents
from feedwarden.functions.text import lower_code, upper_code
from feedwarden.functions.times import parse_time
from feedwarden.operators.columns import evaluate_once, require_columns, strip_columns
from feedwarden.operators.rules import failed_rule_names

FIELDS = (
    "patient_id",
    "name",
    "age",
    "gender",
    "admission_date",
    "discharge_date",
    "diagnosis",
    "ward",
    "doctor_id",
    "cost_eur",
    "insurance",
    "readmission",
)
DERIVED_COLUMNS = ("length_of_stay_days", "age_group", "cost_per_day")
DATE_COLUMNS = ("admission_date", "discharge_date")
STAY_DEDUP_KEY = ("patient_id", *DATE_COLUMNS)

RECORD_SCHEMA = (
    "record_id bigint, delivery_id bigint, site_id bigint, source_file string, "
    "received_at timestamp_ntz, " + ", ".join(f"{field} string" for field in FIELDS)
)

# Placeholder id that sites use for any patient they could not identify.
UNIDENTIFIED_PATIENT = "P0000"
IS_IDENTIFIED = f"patient_id <> '{UNIDENTIFIED_PATIENT}'"

# Strings that represent a missing value in source exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

MAX_AGE = 120

# Inclusive upper bound of each age group.
AGE_GROUPS = {
    "child": 18,
    "young_adult": 35,
    "adult": 50,
    "middle_age": 65,
    "senior": MAX_AGE,
}

_REQUIRED_TEXT = ("name", "diagnosis", "ward", "insurance")

# Single-field validation rules, applied after normalization.
FIELD_RULES = {
    "patient_id": r"patient_id RLIKE r'\AP\p{Nd}{4}\z'",
    "doctor_id": r"doctor_id RLIKE r'\ADR\p{Nd}{3}\z'",
    "gender": "gender IN ('M', 'F')",
    "readmission": "readmission IN ('true', 'false')",
    "age": f"age BETWEEN 0 AND {MAX_AGE}",
    "cost_eur": "cost_eur >= 0",
    **{field: f"{field} IS NOT NULL" for field in DATE_COLUMNS},
    **{field: f"{field} <> ''" for field in _REQUIRED_TEXT},
}

# Record-level validation rules, in the order failures are reported.
RULES = {
    "gender": FIELD_RULES["gender"],
    "readmission": FIELD_RULES["readmission"],
    "patient": FIELD_RULES["patient_id"],
    "doctor": FIELD_RULES["doctor_id"],
    "age": FIELD_RULES["age"],
    "cost": FIELD_RULES["cost_eur"],
    "dates": "discharge_date >= admission_date",
    "required_text": " AND ".join(FIELD_RULES[field] for field in _REQUIRED_TEXT),
}


def normalize(records: DataFrame) -> DataFrame:
    """Parse the twelve string fields into trimmed text, codes, numbers and timestamps, or null."""
    require_columns(records, FIELDS)
    missing_to_null = {
        field: expr(f"if({field} IN {MISSING_TOKENS}, NULL, {field})")
        for field in FIELDS
    }
    parsers = {
        "gender": upper_code,
        "readmission": lower_code,
        **dict.fromkeys(("age", "cost_eur"), parse_number),
        **dict.fromkeys(DATE_COLUMNS, parse_time),
    }
    gender_code = (
        "CASE gender WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE gender END"
    )
    return (
        strip_columns(records.withColumns(missing_to_null), FIELDS)
        .withColumns({field: parse(col(field)) for field, parse in parsers.items()})
        .withColumn("gender", expr(gender_code))
    )


def validate(records: DataFrame) -> DataFrame:
    """Normalize the records and add `failed_rules` and `is_valid`."""
    validated = evaluate_once(
        normalize(records).withColumn("failed_rules", failed_rule_names(RULES))
    )
    return validated.withColumn("is_valid", expr("failed_rules = ''"))


def cost_per_day() -> Column:
    """Compute a stay's daily cost, rounded to cents. Stays shorter than a day count as one day."""
    return round_cents(
        expr("cost_eur / if(length_of_stay_days < 1, 1, length_of_stay_days)")
    )


def enrich(valid_records: DataFrame) -> DataFrame:
    """Prepare valid records for publishing: add the derived columns and format dates as strings."""
    stay_days = expr("bigint(CAST(discharge_date - admission_date AS INTERVAL DAY))")
    return valid_records.withColumn("length_of_stay_days", stay_days).withColumns(
        {
            "readmission": expr("readmission = 'true'"),
            "age_group": bucketize_inclusive(col("age"), AGE_GROUPS),
            "cost_per_day": cost_per_day(),
            **{field: expr(f"string(date({field}))") for field in DATE_COLUMNS},
        }
    )
