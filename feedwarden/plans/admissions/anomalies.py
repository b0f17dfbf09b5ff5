"""Detect deliveries that deviate from their site's baseline, such as broken exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from feedwarden.operators.groups import join_groups, keep_last
from feedwarden.plans.admissions.records import RULES, UNIDENTIFIED_PATIENT, validate
from feedwarden.scratch import materialize

_DELIVERY_COLUMNS = ("delivery_id", "site_id", "source_file", "received_at")

# Conditions measured as a rate per delivery. Each rate excludes records where its condition is null.
_RATE_SIGNALS = {
    "rejected": "NOT is_valid",
    **{f"breaks_{rule}": f"find_in_set('{rule}', failed_rules) > 0" for rule in RULES},
    "female": "if(is_valid, gender = 'F', NULL)",
    "readmitted": "if(is_valid, readmission = 'true', NULL)",
    "unidentified": f"patient_id = '{UNIDENTIFIED_PATIENT}'",
    "with_time_of_day": "hour(admission_date) + minute(admission_date) > 0",
}
_MEAN_SIGNALS = {
    "age": "if(is_valid, age, NULL)",
    "log_cost": "if(is_valid, log1p(cost_eur), NULL)",
    "log_stay": "if(is_valid, log1p(datediff(discharge_date, admission_date)), NULL)",
}

# A site's baseline outweighs the global baseline once the site has more than this many deliveries.
_PRIOR_DELIVERIES = 5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _compute_signals(records: DataFrame) -> DataFrame:
    """Return one row per delivery and signal with its `value`, `variance` and sample size `n`."""
    signals = {f"{name}_share": expr for name, expr in _RATE_SIGNALS.items()}
    signals |= {f"mean_{name}": expr for name, expr in _MEAN_SIGNALS.items()}
    stat_exprs = [
        f"'{name}', avg({name}), var_pop({name}), count({name})" for name in signals
    ]
    stat_exprs.append("'log_rows', ln(count(*)), 0.04D, 1L")
    structs_sql = ", ".join(f"struct({expr})" for expr in stat_exprs)
    return (
        validate(records)
        .selectExpr(
            *_DELIVERY_COLUMNS,
            *(f"double({expr}) AS {name}" for name, expr in signals.items()),
        )
        .groupBy(*_DELIVERY_COLUMNS)
        .agg(count("*").alias("total_rows"), F.expr(f"array({structs_sql}) AS signals"))
        .selectExpr(
            *_DELIVERY_COLUMNS,
            "total_rows",
            "inline(signals) AS (signal, value, variance, n)",
        )
        .where("n > 0")
    )


def _compute_baselines(
    signals_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Compute baselines from medians and quartiles, so that anomalies do not distort them."""
    return (
        signals_df.groupBy(*keys)
        .agg(
            count("*").alias("deliveries"),
            percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
            percentile_approx("variance", 0.5).alias("variance"),
        )
        .selectExpr(
            *keys,
            f"""struct(deliveries, variance, quartiles[1] AS centre,
                       (quartiles[2] - quartiles[0]) / {_IQR_PER_STDDEV} AS spread)
                AS {output_col}""",
        )
    )


def score_deliveries(records: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute each delivery's `anomaly_score`: its largest absolute z-score against the baseline.

    `signal` names the most anomalous signal, with its `observed` and baseline (`usual`) values.
    The score allows for the sampling variance expected for a delivery of that size, so small files
    are not flagged for being noisy.
    """
    signals_df = materialize(_compute_signals(records))
    site_keys = ["site_id", "signal"]
    joined_df = join_groups(
        signals_df, _compute_baselines(signals_df, site_keys, "site"), site_keys
    )
    joined_df = join_groups(
        joined_df, _compute_baselines(signals_df, ["signal"], "overall"), ["signal"]
    )
    scored_df = joined_df.selectExpr(
        *_DELIVERY_COLUMNS,
        "total_rows",
        "signal",
        "value AS observed",
        f"site.deliveries / (site.deliveries + {_PRIOR_DELIVERIES}) AS trust",
        "trust * site.centre + (1 - trust) * overall.centre AS usual",
        "trust * site.spread + (1 - trust) * overall.spread AS spread",
        # A single outlier shifts a rate by 1 / n, even when the baseline variance is zero.
        "if(endswith(signal, '_share'), 1 / n, 0) + 0.01 AS step",
        """abs(value - usual) / sqrt(spread * spread + overall.variance / n + step * step)
           AS anomaly_score""",
    ).drop("trust", "spread", "step")
    top_signal_df = keep_last(scored_df, ["delivery_id"], ["anomaly_score", "signal"])
    return top_signal_df.withColumn("is_anomaly", col("anomaly_score") > threshold)
