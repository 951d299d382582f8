"""Metrics for evaluating predictions against actual visitor revenue.

Scored DataFrames have ``visitor_id``, ``p_buy`` (purchase probability), ``e_revenue`` (predicted
log revenue given a purchase) and the label ``target_revenue``. Rows missing the prediction that
a metric needs are skipped. Every metric is exact and is computed for all ``by`` groups at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import (
    case_when,
    aliased_columns,
    number_literal,
    quoted,
)
from clickvalue.operators.joins import join_lookup
from clickvalue.operators.ordering import (
    with_running_totals,
    summarize_value_counts,
    with_row_number,
)
from clickvalue.operators.reshape import with_expr_columns, melt, select_columns
from clickvalue.sources.workspace import checkpoint

# Allowed ratio of mean predicted probability to observed buyer rate for each calibration grade.
CALIBRATION_BANDS = {"good": (0.8, 1.2), "fair": (0.5, 2.0)}

# Candidate decision thresholds run from 0.001 to MAX_THRESHOLD_INDEX / 1000 in steps of 0.001.
MAX_THRESHOLD_INDEX = 499

# Aggregate expression; requires running totals of ``n`` and ``buyers`` in descending score order.
AVERAGE_PRECISION_EXPR = """try_divide(
    sum((buyers_before + buyers) / (n_before + n) * buyers), sum(buyers))"""

_TIE_BLOCK_ROWS = 1_000_000


def compute_propensity_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the average precision, Brier score and calibration of ``p_buy``.

    Tied scores form a single point on the precision-recall curve, which is not interpolated.
    """
    score_counts_df = (
        scored_df.filter("p_buy IS NOT NULL")
        .groupBy(*by, "p_buy")
        .agg(*aliased_columns(n="count(*)", buyers="count_if(target_revenue > 0)"))
    )
    cumulative_df = with_running_totals(
        score_counts_df, by, [F.desc("p_buy")], ["n", "buyers"]
    )
    metrics_df = cumulative_df.groupBy(*by).agg(
        *aliased_columns(
            n="sum(n)",
            buyers="sum(buyers)",
            buyer_rate="sum(buyers) / sum(n)",
            average_precision=AVERAGE_PRECISION_EXPR,
            brier="sum(buyers * pow(1 - p_buy, 2) + (n - buyers) * pow(p_buy, 2)) / sum(n)",
            calibration_ratio="try_divide(sum(n * p_buy), sum(buyers))",
        )
    )
    ratio = F.col("calibration_ratio")
    grade_cases = [
        (ratio.between(*band), grade) for grade, band in CALIBRATION_BANDS.items()
    ]
    return metrics_df.withColumn(
        "calibration", case_when([*grade_cases, (ratio.isNotNull(), "poor")])
    )


def _with_class_metrics(confusion_df: DataFrame) -> DataFrame:
    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0)"

    return with_expr_columns(
        confusion_df,
        buyer_precision=safe_divide("tp", "tp + fp"),
        buyer_recall=safe_divide("tp", "tp + fn"),
        buyer_f1=safe_divide("2 * tp", "2 * tp + fp + fn"),
        other_precision=safe_divide("tn", "tn + fn"),
        other_recall=safe_divide("tn", "tn + fp"),
        other_f1=safe_divide("2 * tn", "2 * tn + fp + fn"),
    )


def build_classification_report(
    scored_df: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix and per-class metrics, with ``p_buy >= threshold`` as positive."""
    classified_df = with_expr_columns(
        scored_df, predicted=F.col("p_buy") >= threshold, actual="target_revenue > 0"
    )
    confusion_df = classified_df.groupBy(*by).agg(
        *aliased_columns(
            tp="count_if(predicted AND actual)",
            fp="count_if(predicted AND NOT actual)",
            fn="count_if(NOT predicted AND actual)",
            tn="count_if(NOT predicted AND NOT actual)",
        )
    )
    return _with_class_metrics(confusion_df)


def find_best_fbeta_threshold(
    scored_df: DataFrame, by: Sequence[str] = (), beta: float = 2
) -> DataFrame:
    """Return the lowest threshold that maximizes F-beta, along with its classification report.

    Rows are bucketed once by the highest threshold they meet, so every candidate threshold is
    evaluated on a small table of pre-aggregated counts.
    """
    bucketed_df = with_expr_columns(
        scored_df.filter("p_buy IS NOT NULL"),
        nearest="rint(p_buy * 1000)",
        reached="if(p_buy >= nearest / 1000, nearest, nearest - 1)",
        level=f"CAST(greatest(least(reached, {MAX_THRESHOLD_INDEX}), 0) AS int)",
    )
    bucket_counts_df = bucketed_df.groupBy(*by, "level").agg(
        *aliased_columns(
            buyers="count_if(target_revenue > 0)",
            others="count_if(target_revenue <= 0)",
        )
    )
    predicted_positive = "level >= candidate"
    predicted_negative = "level < candidate"
    confusion_df = (
        with_expr_columns(
            bucket_counts_df, candidate=f"explode(sequence(1, {MAX_THRESHOLD_INDEX}))"
        )
        .groupBy(*by, "candidate")
        .agg(
            *aliased_columns(
                tp=f"sum(if({predicted_positive}, buyers, 0))",
                fp=f"sum(if({predicted_positive}, others, 0))",
                fn=f"sum(if({predicted_negative}, buyers, 0))",
                tn=f"sum(if({predicted_negative}, others, 0))",
            )
        )
    )
    beta_squared = number_literal(beta**2)
    fbeta_df = with_expr_columns(
        confusion_df,
        threshold="candidate / 1000",
        found=f"(1 + {beta_squared}) * tp",
        f_beta=f"coalesce(try_divide(found, found + {beta_squared} * fn + fp), 0)",
    )
    best_expr = (
        "max_by(struct(threshold, f_beta, tp, fp, fn, tn), struct(f_beta, -candidate))"
    )
    return _with_class_metrics(
        fbeta_df.groupBy(*by)
        .agg(*aliased_columns(best=best_expr))
        .select(*by, "best.*")
    )


def with_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Add ``actual`` (log revenue), ``residual`` (log scale) and ``money_error`` (revenue scale)."""
    return with_expr_columns(
        scored_df.filter("prediction IS NOT NULL"),
        actual="log1p(greatest(target_revenue, 0))",
        residual="actual - prediction",
        money_error="target_revenue - greatest(expm1(prediction), 0)",
    )


def build_error_table(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-row errors of ``p_buy * e_revenue``, on the log scale and in micro-units."""
    return with_prediction_errors(
        with_expr_columns(scored_df, prediction="p_buy * e_revenue")
    ).select(
        *keys,
        *aliased_columns(
            actual_log="actual",
            predicted_log="prediction",
            residual_log="residual",
            abs_error_log="abs(residual)",
            squared_error_log="residual * residual",
            target_revenue="target_revenue",
            predicted_revenue="greatest(expm1(prediction), 0)",
            residual_revenue="money_error",
            abs_error_revenue="abs(money_error)",
        ),
    )


def expand_hurdle_scopes(scored_df: DataFrame) -> DataFrame:
    """Explode each row into the ``all`` and ``buyers`` scopes, each with its own ``prediction``.

    Non-buyers have a null prediction in the ``buyers`` scope.
    """
    return scored_df.selectExpr(
        "*",
        """explode(map(
            'all', p_buy * e_revenue,
            'buyers', if(target_revenue > 0, e_revenue, NULL))) AS (scope, prediction)""",
    )


def compute_regression_errors(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics for a log revenue ``prediction`` on the log and revenue scales.

    ``baseline_rmse`` is the RMSE of always predicting zero.
    """
    unexplained_variance_ratio = "try_divide(avg(residual * residual), var_pop(actual))"
    return (
        with_prediction_errors(scored_df)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                n="count(*)",
                rmse="sqrt(avg(residual * residual))",
                mae="avg(abs(residual))",
                r2=f"if(min(actual) < max(actual), 1 - {unexplained_variance_ratio}, NULL)",
                baseline_rmse="sqrt(avg(actual * actual))",
                money_rmse="sqrt(avg(money_error * money_error))",
                money_mae="avg(abs(money_error))",
                residual_mean="avg(residual)",
                residual_std="stddev_pop(residual)",
                residual_min="min(residual)",
                residual_max="max(residual)",
            )
        )
    )


def build_regression_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend ``compute_regression_errors`` with the median absolute error and residual quartiles."""
    scored_df = checkpoint(
        select_columns(scored_df, *by, "target_revenue", "prediction").dropna(
            subset="prediction"
        )
    )
    residuals_df = (
        with_prediction_errors(scored_df)
        .groupBy(*by, "residual")
        .agg(*aliased_columns(n="count(*)"))
    )
    melted_df = melt(
        with_expr_columns(residuals_df, size="abs(residual)"),
        ["residual", "size"],
        [*by, "n"],
    )
    group_keys = [*by, "measure"]
    counts_df = melted_df.groupBy(*group_keys, "value").agg(
        *aliased_columns(n="sum(n)")
    )
    quartiles_df = (
        summarize_value_counts(
            counts_df, group_keys, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
        )
        .groupBy(*by)
        .agg(
            *aliased_columns(
                median_ae="max(p50) FILTER (WHERE measure = 'size')",
                residual_p25="max(p25) FILTER (WHERE measure = 'residual')",
                residual_p50="max(p50) FILTER (WHERE measure = 'residual')",
                residual_p75="max(p75) FILTER (WHERE measure = 'residual')",
            )
        )
    )
    metric_columns = (
        "n",
        "rmse",
        "mae",
        "median_ae",
        "r2",
        "baseline_rmse",
        "money_rmse",
        "money_mae",
        "residual_mean",
        "residual_std",
        "residual_min",
        "residual_p25",
        "residual_p50",
        "residual_p75",
        "residual_max",
    )
    combined_df = compute_regression_errors(scored_df, by).unionByName(
        quartiles_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*by).agg(
        *aliased_columns(**{name: f"max({name})" for name in metric_columns})
    )


def average_predictions(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average each visitor's predictions across model runs.

    Means are rounded so that they do not depend on floating-point summation order.
    """
    return scored_df.groupBy(*by, "visitor_id").agg(
        *aliased_columns(
            p_buy="round(avg(p_buy), 9)",
            e_revenue="round(avg(e_revenue), 9)",
            target_revenue="max(target_revenue)",
        )
    )


def build_ensemble_report(
    scored_df: DataFrame, by: Sequence[str] = (), run_column: str = "model_run"
) -> DataFrame:
    """Return each metric's mean and standard deviation across runs, and its ensemble value.

    The ensemble prediction is the mean of the individual runs' predictions.
    """
    columns = ("p_buy", "e_revenue", "target_revenue")
    averaged_df = average_predictions(scored_df, by)
    runs_df = with_expr_columns(
        select_columns(scored_df, *by, run_column, *columns), is_ensemble="false"
    )
    ensemble_df = with_expr_columns(
        select_columns(averaged_df, *by, *columns), is_ensemble="true"
    )
    combined_df = checkpoint(runs_df.unionByName(ensemble_df, allowMissingColumns=True))

    group_keys = [*by, run_column, "is_ensemble"]
    buyers_df = with_expr_columns(
        combined_df.filter("target_revenue > 0"), prediction="e_revenue"
    )
    metrics_df = (
        select_columns(combined_df, *group_keys)
        .distinct()
        .unionByName(
            compute_propensity_metrics(combined_df, group_keys),
            allowMissingColumns=True,
        )
        .unionByName(
            compute_regression_errors(buyers_df, group_keys), allowMissingColumns=True
        )
    )
    melted_df = melt(
        metrics_df, ["average_precision", "rmse", "r2"], group_keys, name="metric"
    )
    return melted_df.groupBy(*by, "metric").agg(
        *aliased_columns(
            runs="CAST(count(value) FILTER (WHERE NOT is_ensemble) AS int)",
            run_mean="avg(value) FILTER (WHERE NOT is_ensemble)",
            run_std="stddev_pop(value) FILTER (WHERE NOT is_ensemble)",
            ensemble="max(value) FILTER (WHERE is_ensemble)",
        )
    )


def with_score_rank(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``final_score`` and its descending rank as ``position``, breaking ties by visitor ID."""
    final_scores_df = with_expr_columns(
        scored_df, final_score="p_buy * e_revenue"
    ).filter("final_score IS NOT NULL")
    return with_row_number(final_scores_df, by, [F.desc("final_score"), "visitor_id"])


def compute_lift_capture(
    scored_df: DataFrame, by: Sequence[str] = (), top_pct: int = 10
) -> DataFrame:
    """Compute lift and revenue capture for the top ``top_pct`` percent of visitors by score."""
    predictions_df = select_columns(
        scored_df, *by, "visitor_id", "p_buy", "e_revenue", "target_revenue"
    )
    ranked_df = with_expr_columns(
        with_score_rank(predictions_df, by),
        top=f"position <= group_size * {top_pct:d} DIV 100",
        bought="if(target_revenue > 0, 1, 0)",
    )
    return ranked_df.groupBy(*by).agg(
        *aliased_columns(
            n="count(*)",
            top_n="count_if(top)",
            top_buyers="sum(if(top, bought, 0))",
            top_revenue="sum(if(top, target_revenue, 0))",
            revenue_capture="try_divide(sum(if(top, target_revenue, NULL)), sum(target_revenue))",
            lift="try_divide(avg(bought) FILTER (WHERE top), avg(bought))",
            p_buy_ratio="try_divide(avg(p_buy) FILTER (WHERE top), avg(p_buy))",
        )
    )


def rank_customers(
    scored_df: DataFrame,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
    block_rows: int = _TIE_BLOCK_ROWS,
    score: str = "p_buy * e_revenue",
) -> DataFrame:
    """Rank visitors by predicted value, giving tied visitors the same percentile.

    Scores can be heavily skewed toward one value, so tied ranks are averaged within blocks of
    ``block_rows`` positions. Only a block's highest and lowest scores can span other blocks, and
    those are resolved with a lookup join. ``keep`` lists passthrough columns, such as a label.
    """
    predictions_df = select_columns(
        scored_df, *dict.fromkeys([*by, "visitor_id", "p_buy", "e_revenue", *keep])
    )
    predictions_df = with_expr_columns(
        predictions_df.dropna(subset=["p_buy", "e_revenue"]), final_score=score
    )
    numbered_df = with_row_number(
        predictions_df, by, [F.desc("final_score"), "visitor_id"]
    )
    ranked_df = with_expr_columns(numbered_df, block=f"position DIV {block_rows:d}")

    boundary_exprs = [
        "max(struct(final_score, position))",
        "struct(max(final_score) AS final_score, min(position) AS position)",
        "min(struct(final_score, position))",
        "struct(min(final_score) AS final_score, max(position) AS position)",
    ]
    boundaries_df = ranked_df.groupBy(*by, "block").agg(
        *aliased_columns(ends=f"array({', '.join(boundary_exprs)})")
    )
    boundary_ties = boundaries_df.select(*by, F.inline("ends")).groupBy(
        *by, "final_score"
    )
    boundary_ties = boundary_ties.agg(
        *aliased_columns(middle="(min(position) + max(position)) / 2")
    )

    block_avg_rank = F.avg("position").over(
        Window.partitionBy(*by, "block", "final_score")
    )
    joined_df = join_lookup(ranked_df, boundary_ties, [*by, "final_score"])
    return joined_df.withColumn(
        "middle", F.coalesce("middle", block_avg_rank)
    ).selectExpr(
        *map(quoted, by),
        "visitor_id",
        "final_score",
        "position",
        "100 * (group_size + 1 - middle) / group_size AS percentile",
        "expm1(final_score) AS score_revenue",
        *map(quoted, keep),
    )
