"""Regression models for trip fares and durations."""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    unix_date,
    zeroifnull,
)

from feedwarden.functions.times import time_literal
from feedwarden.operators.regression import (
    fit_robust_linear,
    with_features,
    add_prior_examples,
)
from feedwarden.plans.trips.checks import KNOWN_CODES
from feedwarden.plans.trips.enrich import duration_minutes
from feedwarden.plans.trips.layout import PICKUP, ZONE_COLUMNS

MAX_MILES = 100
MAX_MINUTES = 180
MAX_FARE = 10_000
TARIFF_HALF_LIFE_DAYS = 14

# Default predictions when there is no training data, and lower bounds on all predictions.
_TYPICAL_FARE, _LOWEST_FARE = 20.0, 0.5
_TYPICAL_MINUTES, _FEWEST_MINUTES = 15.0, 0.1

_PLAUSIBLE_DURATION = f"minutes > 0 AND minutes <= {MAX_MINUTES}"

# Distance and duration for the standard rate, plus indicator and interaction terms for other rates.
_TARIFF_FEATURES = (
    "trip_distance",
    "minutes",
    *(
        f"if(ratecodeid = {code}, {term}, 0)"
        for code in KNOWN_CODES[1:]
        for term in ("1", "trip_distance", "minutes")
    ),
)
_DISTANCE_FEATURES = ("ln(trip_distance + 0.1)", "ln(trip_distance + 2)")
_TRAFFIC_FEATURES = (f"hour({PICKUP})", f"dayofweek({PICKUP})", *ZONE_COLUMNS)


def split_by_cutoff(trips: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before `cutoff` and those picked up at or after it."""
    is_before_cutoff = col(PICKUP) < time_literal(cutoff)
    return trips.where(is_before_cutoff), trips.where(~is_before_cutoff)


def _prepare_model_input(trips: DataFrame) -> DataFrame:
    valid_trips = trips.where(f"trip_distance > 0 AND trip_distance <= {MAX_MILES}")
    return valid_trips.withColumn("minutes", duration_minutes())


def _prepare_fare_input(trips: DataFrame) -> DataFrame:
    return _prepare_model_input(trips).where(
        f"{_PLAUSIBLE_DURATION} AND fare_amount > 0 AND fare_amount <= {MAX_FARE}"
    )


def train_fare_model(trips: DataFrame) -> LinearRegressionModel:
    """Fit a model of the latest tariff, down-weighting older trips because tariffs change."""
    training_trips = _prepare_fare_input(trips).withColumn(
        "day", unix_date(col(PICKUP).cast("date"))
    )
    # Use a high percentile, because a single trip with a wrong date could shift the maximum.
    reference_day, median_fare = training_trips.agg(
        zeroifnull(percentile_approx("day", 0.95, 100)),
        coalesce(percentile_approx("fare_amount", 0.5, 100), lit(_TYPICAL_FARE)),
    ).first()
    recency_weight = (
        f"pow(0.5, greatest({reference_day} - day, 0) / {TARIFF_HALF_LIFE_DAYS})"
    )
    # Weight errors relative to the fare so that a few outliers cannot dominate the initial fit.
    fare_weight = f"pow({median_fare} / greatest(fare_amount, {median_fare}), 2)"
    examples = training_trips.selectExpr(
        "*", "fare_amount AS label", f"{recency_weight} * {fare_weight} AS weight"
    )
    training_data = with_features(
        add_prior_examples(examples, _TYPICAL_FARE), _TARIFF_FEATURES
    )
    return fit_robust_linear(training_data, tolerance=1.0, shrinkage=0.1)


def load_fare_model(spark: SparkSession, path: str) -> LinearRegressionModel:
    """Load a model trained by `train_fare_model` from `path`."""
    return LinearRegressionModel.read().session(spark).load(path)


def score_fares(trips: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Predict `expected_fare` for valid trips and flag fares over twice or under half of it."""
    return (
        model.transform(with_features(_prepare_fare_input(trips), _TARIFF_FEATURES))
        .withColumn("expected_fare", greatest("prediction", lit(_LOWEST_FARE)))
        .selectExpr(
            "trip_id",
            "fare_amount",
            "expected_fare",
            "fare_amount > 2 * expected_fare OR fare_amount < expected_fare / 2 AS implausible",
        )
    )


def repair_durations(trips: DataFrame, holdout_start: datetime) -> DataFrame:
    """Impute zero or negative trip durations, in minutes, from distance and traffic features.

    Valid trips from `holdout_start` onward are held out of training and scored to evaluate error.
    """
    model_input = _prepare_model_input(trips)
    training_trips, holdout_trips = split_by_cutoff(
        model_input.where(_PLAUSIBLE_DURATION), holdout_start
    )
    examples = training_trips.selectExpr("*", "ln(minutes) AS label", "1D AS weight")
    examples = add_prior_examples(examples, math.log(_TYPICAL_MINUTES))
    model = fit_robust_linear(
        with_features(examples, _DISTANCE_FEATURES, _TRAFFIC_FEATURES), 0.5
    )

    trips_to_score = model_input.where("minutes <= 0").unionByName(holdout_trips)
    return model.transform(
        with_features(trips_to_score, _DISTANCE_FEATURES, _TRAFFIC_FEATURES)
    ).selectExpr(
        "trip_id",
        "if(minutes <= 0, 'repair', 'holdout') AS kind",
        "minutes AS recorded_minutes",
        f"least(greatest(exp(prediction), {_FEWEST_MINUTES}), {MAX_MINUTES}) AS estimated_minutes",
    )
