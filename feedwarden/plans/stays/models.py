"""Regression models for cost imputation and readmission prediction."""

import math
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedwarden.operators.regression import (
    fit_logistic,
    fit_robust_linear,
    with_features,
    add_prior_examples,
)
from feedwarden.plans.admissions.records import enrich, validate
from feedwarden.scratch import materialize

_CATEGORICAL_FEATURES = ("ward", "diagnosis", "gender", "insurance")
_NUMERIC_FEATURES = (
    "ln(greatest(length_of_stay_days, 1))",
    "ln(greatest(length_of_stay_days, 1) + 3)",
    "age / 10",
)
_MODEL_COLUMNS = (
    "record_id",
    "cost_eur",
    "length_of_stay_days",
    "age",
    *_CATEGORICAL_FEATURES,
)

# The cost model's default prediction when there is no training data, and its prediction cap.
_TYPICAL_COST, _HIGHEST_COST = 1_000.0, 1e12


def _split_by_cutoff(stays: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    stays = materialize(stays.select(*_MODEL_COLUMNS, "readmission", "admission_date"))
    is_before_cutoff = col("admission_date") < cutoff.isoformat()
    return stays.where(is_before_cutoff), stays.where(~is_before_cutoff)


def impute_costs(stays: DataFrame, records: DataFrame, cutoff: date) -> DataFrame:
    """Impute the cost of records that failed only the cost rule.

    Stays admitted on or after `cutoff` are held out from training and scored to measure model
    error. The estimates are suggestions for the sites and are never written to clean output.
    """
    training, holdout = _split_by_cutoff(stays, cutoff)
    examples = training.selectExpr("*", "log1p(cost_eur) AS label", "1D AS weight")
    examples = add_prior_examples(examples, math.log1p(_TYPICAL_COST))
    model = fit_robust_linear(
        with_features(examples, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES),
        0.5,
        shrinkage=2,
    )

    records_to_impute = enrich(validate(records).where("failed_rules = 'cost'"))
    records_to_impute = records_to_impute.withColumn(
        "cost_eur", lit(None).cast("double")
    )
    records_to_score = holdout.selectExpr(*_MODEL_COLUMNS, "'holdout' AS kind").union(
        records_to_impute.selectExpr(*_MODEL_COLUMNS, "'impute'")
    )
    return model.transform(
        with_features(records_to_score, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)
    ).selectExpr(
        "record_id",
        "kind",
        "cost_eur",
        f"least(greatest(expm1(prediction), 0), {_HIGHEST_COST}) AS estimated_cost_eur",
    )


def predict_readmissions(stays: DataFrame, cutoff: date) -> DataFrame:
    """Train on stays before `cutoff` and predict how likely the rest are to be readmissions."""
    training, holdout = _split_by_cutoff(stays, cutoff)
    numeric_features = (*_NUMERIC_FEATURES, "log1p(cost_eur)")
    examples = training.selectExpr("*", "double(readmission) AS label", "1D AS weight")
    model = fit_logistic(
        with_features(
            add_prior_examples(examples, 0.0, 1.0),
            numeric_features,
            _CATEGORICAL_FEATURES,
        )
    )
    return model.transform(
        with_features(holdout, numeric_features, _CATEGORICAL_FEATURES)
    ).select(
        "record_id",
        "readmission",
        vector_to_array("probability")[1].alias("probability"),
    )
