"""Evaluate models on holdout data and compare approximate results with exact ones."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from feedwarden.definitions import load_sql_definition
from feedwarden.plans.admissions import patients
from feedwarden.plans.admissions.anomalies import score_deliveries
from feedwarden.plans.admissions.deliveries import split_into_two_loads
from feedwarden.plans.stays import models as stay_models
from feedwarden.plans.stays import queries as stays
from feedwarden.plans.stays.current import current_stays
from feedwarden.plans.trips import models as trip_models
from feedwarden.plans.trips import queries as trips
from feedwarden.plans.trips.monitoring import estimate_warning_rates
from feedwarden.sources.tables import load_table
from tests.comparing import run_sql
from tests.rows import ADMISSION_RECORD_SPEC, TRIP_SPEC, create_df, values


def scalar(expression: str, definition_name: str, where: str, data_dir: str):
    query = f"SELECT {expression} FROM ({load_sql_definition(definition_name)}) WHERE {where}"
    return run_sql(query, data_dir)[0][0].as_py()


def test_cost_imputation_mae_is_under_half_of_median_baseline(spark, medium_dir):
    imputed = stays.admissions_cost_impute(spark, medium_dir).toPandas()
    holdout = imputed[imputed.kind == "holdout"]
    mae = (holdout.cost_eur - holdout.estimated_cost_eur).abs().mean()
    assert mae < (holdout.cost_eur - holdout.cost_eur.median()).abs().mean() / 2
    invalid_cost_count = scalar(
        "count(*)", "record_verdicts", "failed_rules = 'cost'", medium_dir
    )
    assert imputed.cost_eur.isna().sum() == invalid_cost_count


def test_readmission_model_auc_exceeds_threshold(spark, medium_dir):
    scored = stays.stays_readmission_model(spark, medium_dir).toPandas()
    ranks = scored.probability.rank()[scored.readmission]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert auc > 0.7


def test_models_predict_with_empty_training_data(spark):
    unseen_df = create_df(spark, TRIP_SPEC, {"pulocationid": None, "ratecodeid": None})
    records = create_df(spark, ADMISSION_RECORD_SPEC, {})
    predictions = {
        "expected_fare": trip_models.score_fares(
            unseen_df, trip_models.train_fare_model(unseen_df.limit(0))
        ),
        "estimated_minutes": trip_models.repair_durations(
            unseen_df, datetime(2000, 1, 1)
        ),
        "estimated_cost_eur": stay_models.impute_costs(
            current_stays(records), records, date.min
        ),
        "probability": stay_models.predict_readmissions(
            current_stays(records), date.min
        ),
    }
    for column, prediction_df in predictions.items():
        (value,) = values(prediction_df, column)
        assert 0 < value < math.inf


def test_estimated_warning_rates_are_within_sampling_error(spark, medium_dir):
    trips_df = load_table(spark, medium_dir, "trips")
    exact_sql = """
        UNPIVOT (
            SELECT source_file,
                   count_if(tpep_dropoff_datetime <= tpep_pickup_datetime) / count(*)
                       AS bad_duration,
                   count_if(fare_amount < 0) / count(*) AS negative_fare,
                   count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) / count(*) AS unknown_payment,
                   count_if(isnan(congestion_surcharge) IS NOT FALSE) / count(*)
                       AS missing_surcharge
            FROM trips GROUP BY ALL
        ) ON COLUMNS(* EXCLUDE source_file)"""
    exact_rates = {
        (row["source_file"], row["name"]): row["value"]
        for row in run_sql(exact_sql, medium_dir).to_pylist()
    }
    estimates = estimate_warning_rates(trips_df, sample_size=700).collect()
    assert len(estimates) == len(exact_rates)
    for row in estimates:
        rate = exact_rates[row.source_file, row.finding]
        sample_size = row.sample_rows
        error_bound = 5 * math.sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
        tolerance = 0 if row.file_rows <= 700 else error_bound
        assert sample_size == pytest.approx(min(row.file_rows, 700), rel=0.15)
        assert abs(row.estimated_share - rate) <= tolerance


def test_merged_sketches_estimate_distinct_patients_across_loads(
    spark, medium_dir, tmp_path
):
    for records in split_into_two_loads(load_table(spark, medium_dir, "admissions")):
        patients.add_patient_sketches(records, str(tmp_path))
    exact_sql = f"""
        SELECT ward, span, count(*), count(DISTINCT (site_id, patient_id))
        FROM ({load_sql_definition("judged_records")}),
             unnest([strftime(admission_date, '%Y-%m'), strftime(admission_date, '%Y'), 'ALL'])
                 AS spans(span)
        WHERE is_valid AND patient_id <> 'P0000'
        GROUP BY ALL"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, medium_dir).to_pylist()
    )
    estimates_df = patients.estimate_patients(spark, str(tmp_path))
    assert values(estimates_df, *estimates_df.columns) == [
        (*group, pytest.approx(count, rel=0.05, abs=2)) for *group, count in expected
    ]


def test_delivery_with_costs_in_cents_is_flagged_as_anomaly(spark, medium_dir):
    records = load_table(spark, medium_dir, "admissions")
    baseline_df = score_deliveries(records)
    normal_id = (
        baseline_df.where("NOT is_anomaly")
        .orderBy(desc("total_rows"))
        .first()
        .delivery_id
    )
    cents_expr = f"if(delivery_id = {normal_id}, string(try_cast(cost_eur AS double) * 100), cost_eur)"
    scored = score_deliveries(
        records.withColumn("cost_eur", expr(cents_expr))
    ).toPandas()
    assert len(scored) == records.select("delivery_id").distinct().count()
    assert scored.is_anomaly.mean() < 0.25
    anomalies = scored[scored.is_anomaly].set_index("delivery_id")
    assert anomalies.signal[normal_id] == "mean_log_cost"
