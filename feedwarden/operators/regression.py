"""MLlib regression helpers for data with noisy labels and unseen categories."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

NUM_HASH_BUCKETS = 512

# Regularize each category's coefficient as if this many extra examples had shown no effect.
_SHRINKAGE = 10.0


def with_features(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
) -> DataFrame:
    """Add a `features` vector built from SQL expressions. Numeric nulls are imputed as 0.

    Categories are hashed, so there is no vocabulary to collect and unseen values do not fail.
    """
    numeric_cols = {
        f"_n{i}": F.expr(f"coalesce(double({expr}), 0)")
        for i, expr in enumerate(numeric)
    }
    categorical_cols = {
        f"_c{i}": F.expr(f"string({expr})") for i, expr in enumerate(categorical)
    }
    feature_cols = list(numeric_cols)
    df = df.withColumns(numeric_cols | categorical_cols)
    if categorical_cols:
        hasher = FeatureHasher(
            inputCols=[*categorical_cols],
            outputCol="_hashed",
            numFeatures=NUM_HASH_BUCKETS,
        )
        df = hasher.transform(df)
        feature_cols.append("_hashed")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(df).drop(*feature_cols, *categorical_cols)


def add_prior_examples(train_df: DataFrame, *labels: float) -> DataFrame:
    """Add featureless examples of negligible weight, which matter only if `train_df` is empty."""
    prior_df = train_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(labels))).alias("label"), lit(1e-9).alias("weight")
    )
    return train_df.unionByName(prior_df, allowMissingColumns=True)


def fit_robust_linear(
    train_df: DataFrame, tolerance: float, shrinkage: float = _SHRINKAGE
) -> LinearRegressionModel:
    """Fit a weighted linear regression, then refit, down-weighting residuals above `tolerance`.

    Expects `features`, `label` and `weight`. Each fit builds the normal equations in one pass.
    """
    train_df = train_df.select("features", "label", "weight").persist()
    try:
        estimator = LinearRegression(
            solver="normal",
            weightCol="weight",
            standardization=False,
            regParam=shrinkage / train_df.count(),
        )
        residual = (col("label") - col("prediction")) / tolerance
        predictions_df = estimator.fit(train_df).transform(train_df)
        reweighted_df = predictions_df.withColumn(
            "weight", col("weight") / (1 + residual * residual)
        )
        return estimator.fit(reweighted_df.drop("prediction"))
    finally:
        train_df.unpersist()


def fit_logistic(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of a 0/1 `label` on `features`, weighted by `weight`."""
    train_df = train_df.select("features", "label", "weight")
    # No need to persist: MLlib caches its own packed copy of the training data across iterations.
    return LogisticRegression(
        weightCol="weight", regParam=0.02, maxIter=20, tol=1e-4
    ).fit(train_df)
