"""Jobs that evaluate backtest predictions per fold and model run, and profile current predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.models.calibration import calibrate
from clickvalue.operators import distributions, metrics
from clickvalue.operators.ordering import (
    build_percentile_map,
    summarize_value_counts,
    value_counts,
)
from clickvalue.operators.reshape import melt, select_columns, get_top_k
from clickvalue.operators.segments import with_predicted_value
from clickvalue.plans import inputs
from clickvalue.reporting import log_summary
from clickvalue.sources.workspace import checkpoint

RUN_KEYS = ("fold", "model_run")
PREDICTED_VALUES = ("p_buy", "e_revenue", "final_score", "expected_revenue_usd")
RANKING_COLUMNS = (
    "fold",
    "visitor_id",
    "position",
    "p_buy",
    "e_revenue",
    "final_score",
    "percentile",
    "score_revenue",
    "target_revenue",
)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic probability calibration on the first fold and apply it to the other folds."""
    scores = inputs.read_backtest_scores(spark, data_dir)
    is_first_fold = F.col("fold") == F.lit(scores.agg(F.min("fold")).first()[0])
    calibrated = calibrate(scores.filter(~is_first_fold), scores.filter(is_first_fold))
    return select_columns(calibrated, "visitor_id", *RUN_KEYS, "p_buy", "p_calibrated")


def propensity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate purchase probabilities by average precision, Brier score and calibration."""
    return metrics.compute_propensity_metrics(
        inputs.read_backtest_scores(spark, data_dir), RUN_KEYS
    )


def f2_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes F2 and report its confusion matrix."""
    best_thresholds = metrics.find_best_fbeta_threshold(
        inputs.read_backtest_scores(spark, data_dir), RUN_KEYS, beta=2
    )
    return best_thresholds.withColumnRenamed("f_beta", "f2")


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and per-class metrics at the given probability threshold."""
    return metrics.build_classification_report(
        inputs.read_backtest_scores(spark, data_dir), threshold, RUN_KEYS
    )


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue error metrics on the log and original scales, for all visitors and buyers."""
    scoped_scores = metrics.expand_hurdle_scopes(
        inputs.read_backtest_scores(spark, data_dir)
    )
    return metrics.build_regression_report(scoped_scores, [*RUN_KEYS, "scope"])


def ensemble_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the averaged ensemble with individual model runs and report variation across runs."""
    return metrics.build_ensemble_report(
        inputs.read_backtest_scores(spark, data_dir), ["fold"]
    )


def lift_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer lift and revenue capture for a campaign targeting the top score decile."""
    return metrics.compute_lift_capture(
        inputs.read_backtest_scores(spark, data_dir), RUN_KEYS
    )


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every scored visitor by predicted value, with an exact position and percentile."""
    return metrics.rank_customers(inputs.visitor_scores(spark, data_dir))


def backtest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each backtest fold's visitors by ensemble predicted value, including actual revenue."""
    ranked = metrics.rank_customers(
        metrics.average_predictions(
            inputs.read_backtest_scores(spark, data_dir), ["fold"]
        ),
        keep=["p_buy", "e_revenue", "target_revenue"],
        by=["fold"],
        score="greatest(p_buy * e_revenue, 0)",
    )
    return ranked.selectExpr(
        *RANKING_COLUMNS, "if(target_revenue > 0, 1, 0) AS is_buyer"
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backtest prediction's log- and original-scale errors and log summary statistics."""
    key_columns = ["visitor_id", *RUN_KEYS]
    errors = checkpoint(
        metrics.build_error_table(
            inputs.read_backtest_scores(spark, data_dir), key_columns
        )
    )
    unpivoted = melt(errors, errors.drop(*key_columns).columns, RUN_KEYS)
    group_keys = [*RUN_KEYS, "measure"]
    quartiles = build_percentile_map([25, 50, 75])
    summary = summarize_value_counts(
        value_counts(unpivoted, group_keys), group_keys, quartiles
    ).orderBy(*group_keys)
    log_summary(
        "Errors",
        select_columns(
            summary, *group_keys, "n", "mean", "std", "minimum", *quartiles, "maximum"
        ),
    )
    return errors


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and percentiles of the current predictions as a sanity check."""
    return distributions.describe_numeric(
        _load_predictions(spark, data_dir), PREDICTED_VALUES
    )


def prediction_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each prediction column to show its skew."""
    return distributions.compute_histogram(
        _load_predictions(spark, data_dir), PREDICTED_VALUES
    )


def top_predicted_visitors(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` visitors by predicted value."""
    predictions = select_columns(
        _load_predictions(spark, data_dir), "visitor_id", *PREDICTED_VALUES
    )
    return get_top_k(predictions, "final_score", count, ["visitor_id"])


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_predicted_value(inputs.visitor_scores(spark, data_dir))
