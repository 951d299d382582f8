"""DuckDB reference queries for the evaluation jobs."""

from clickvalue.plans.quality_sql import (
    SUMMARY_STATS_AGGS,
    union_for_each,
    build_histogram_query,
    build_percentile_exprs,
)

_SCORES = "(SELECT DISTINCT *, (target_revenue > 0)::INT AS label FROM backtest_scores)"
_R2 = """CASE WHEN min(y) < max(y)
              THEN 1 - sum(residual * residual) / (count(*) * var_pop(y)) END"""


def _with_precision(scores: str) -> str:
    return f"""(
    SELECT *, avg(label) OVER (PARTITION BY fold, model_run ORDER BY p_buy DESC) AS precision_here
    FROM {scores} WHERE p_buy IS NOT NULL)"""


PROPENSITY_METRICS = f"""
SELECT fold, model_run, count(*) AS n, sum(label)::BIGINT AS buyers, avg(label) AS buyer_rate,
       avg(precision_here) FILTER (label = 1) AS average_precision,
       avg(pow(p_buy - label, 2)) AS brier,
       avg(p_buy) / nullif(buyer_rate, 0) AS calibration_ratio,
       CASE WHEN calibration_ratio BETWEEN 0.8 AND 1.2 THEN 'good'
            WHEN calibration_ratio BETWEEN 0.5 AND 2 THEN 'fair'
            WHEN buyers > 0 THEN 'poor' END AS calibration
FROM {_with_precision(_SCORES)}
GROUP BY 1, 2
"""

F2_THRESHOLD_REPORT = f"""
WITH confusion AS (
    SELECT fold, model_run, k / 1000 AS threshold,
           count(*) FILTER (p_buy >= k / 1000 AND label = 1) AS tp,
           count(*) FILTER (p_buy >= k / 1000 AND label = 0) AS fp,
           count(*) FILTER (p_buy < k / 1000 AND label = 1) AS fn,
           count(*) FILTER (p_buy < k / 1000 AND label = 0) AS tn
    FROM {_SCORES}, range(1, 500) AS thresholds (k)
    WHERE p_buy IS NOT NULL
    GROUP BY fold, model_run, k
)
SELECT fold, model_run, threshold, coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2,
       tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS buyer_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS buyer_recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS buyer_f1,
       coalesce(tn / nullif(tn + fn, 0), 0) AS other_precision,
       coalesce(tn / nullif(tn + fp, 0), 0) AS other_recall,
       coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS other_f1
FROM confusion
QUALIFY row_number() OVER (PARTITION BY fold, model_run ORDER BY f2 DESC, threshold) = 1
"""

REGRESSION_REPORT = f"""
WITH predictions AS (
    SELECT *, 'all' AS scope, p_buy * e_revenue AS prediction FROM {_SCORES}
    UNION ALL
    SELECT *, 'buyers', e_revenue FROM {_SCORES} WHERE label = 1
), errors AS (
    SELECT *, ln(1 + target_revenue) AS y, y - prediction AS residual,
           target_revenue - greatest(exp(prediction) - 1, 0) AS money_error
    FROM predictions WHERE prediction IS NOT NULL
)
SELECT fold, model_run, scope, count(*) AS n, sqrt(avg(residual * residual)) AS rmse,
       avg(abs(residual)) AS mae, quantile_cont(abs(residual), 0.5) AS median_ae, {_R2} AS r2,
       sqrt(avg(y * y)) AS baseline_rmse, sqrt(avg(money_error * money_error)) AS money_rmse,
       avg(abs(money_error)) AS money_mae, avg(residual) AS residual_mean,
       stddev_pop(residual) AS residual_std, min(residual) AS residual_min,
       {build_percentile_exprs("residual", [25, 50, 75], "residual_")}, max(residual) AS residual_max
FROM errors
GROUP BY 1, 2, 3
"""

ENSEMBLE_REPORT = f"""
WITH models AS (
    SELECT fold, model_run, p_buy, e_revenue, target_revenue, label FROM {_SCORES}
    UNION ALL
    SELECT fold, NULL, round(avg(p_buy), 9), round(avg(e_revenue), 9), max(target_revenue),
           max(label)
    FROM {_SCORES} GROUP BY fold, visitor_id
), measured AS (
    SELECT fold, model_run, 'average_precision' AS metric,
           avg(precision_here) FILTER (label = 1) AS value
    FROM {_with_precision("models")} GROUP BY 1, 2
    UNION ALL
    SELECT fold, model_run, unnest(['rmse', 'r2']), unnest([sqrt(avg(residual * residual)), {_R2}])
    FROM (SELECT *, ln(1 + target_revenue) AS y, y - e_revenue AS residual
          FROM models WHERE label = 1 AND e_revenue IS NOT NULL)
    GROUP BY 1, 2
)
SELECT fold, metric, (count(value) FILTER (model_run IS NOT NULL))::INT AS runs,
       avg(value) FILTER (model_run IS NOT NULL) AS run_mean,
       stddev_pop(value) FILTER (model_run IS NOT NULL) AS run_std,
       max(value) FILTER (model_run IS NULL) AS ensemble
FROM (SELECT fold, unnest(['average_precision', 'rmse', 'r2']) AS metric FROM models GROUP BY 1)
LEFT JOIN measured USING (fold, metric)
GROUP BY 1, 2
"""

LIFT_CAPTURE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (run ORDER BY p_buy * e_revenue DESC, visitor_id)
              <= count(*) OVER run // 10 AS top
    FROM {_SCORES} WHERE p_buy * e_revenue IS NOT NULL
    WINDOW run AS (PARTITION BY fold, model_run)
)
SELECT fold, model_run, count(*) AS n, count(*) FILTER (top) AS top_n,
       count(*) FILTER (top AND label = 1) AS top_buyers,
       coalesce(sum(target_revenue) FILTER (top), 0)::BIGINT AS top_revenue,
       sum(target_revenue) FILTER (top) / nullif(sum(target_revenue), 0) AS revenue_capture,
       avg(label) FILTER (top) / nullif(avg(label), 0) AS lift,
       avg(p_buy) FILTER (top) / nullif(avg(p_buy), 0) AS p_buy_ratio
FROM ranked
GROUP BY 1, 2
"""

RANK_CUSTOMERS = """
SELECT visitor_id, final_score,
       row_number() OVER (ORDER BY final_score DESC, visitor_id) AS position,
       100 * (rank() OVER (ORDER BY final_score) - 1
              + (count(*) OVER (PARTITION BY final_score) + 1) / 2)
              / count(*) OVER () AS percentile,
       exp(final_score) - 1 AS score_revenue
FROM (SELECT visitor_id, p_buy * e_revenue AS final_score FROM visitor_scores)
"""

BACKTEST_RANKING = f"""
WITH means AS (
    SELECT fold, visitor_id, round(avg(p_buy), 9) AS p_buy, round(avg(e_revenue), 9) AS e_revenue,
           max(target_revenue) AS target_revenue
    FROM {_SCORES} GROUP BY ALL
)
SELECT fold, visitor_id,
       row_number() OVER (PARTITION BY fold ORDER BY final_score DESC, visitor_id) AS position,
       p_buy, e_revenue, final_score,
       100 * (rank() OVER (PARTITION BY fold ORDER BY final_score) - 1
              + (count(*) OVER (PARTITION BY fold, final_score) + 1) / 2)
              / count(*) OVER (PARTITION BY fold) AS percentile,
       exp(final_score) - 1 AS score_revenue, target_revenue, (target_revenue > 0)::INT AS is_buyer
FROM (SELECT *, greatest(p_buy * e_revenue, 0) AS final_score FROM means)
WHERE p_buy * e_revenue IS NOT NULL
"""

PREDICTION_ERRORS = f"""
SELECT visitor_id, fold, model_run, ln(1 + target_revenue) AS actual_log,
       p_buy * e_revenue AS predicted_log, actual_log - predicted_log AS residual_log,
       abs(residual_log) AS abs_error_log, residual_log * residual_log AS squared_error_log,
       target_revenue, greatest(exp(predicted_log) - 1, 0) AS predicted_revenue,
       target_revenue - predicted_revenue AS residual_revenue,
       abs(residual_revenue) AS abs_error_revenue
FROM {_SCORES}
WHERE predicted_log IS NOT NULL
"""

_PREDICTIONS = """(
    SELECT visitor_id, p_buy, e_revenue, p_buy * e_revenue AS final_score,
           (exp(e_revenue) - 1) * p_buy / 1e6 AS expected_revenue_usd
    FROM visitor_scores)"""
_PREDICTED_VALUES = union_for_each(
    ["p_buy", "e_revenue", "final_score", "expected_revenue_usd"],
    f"SELECT '$' AS measure, $ AS v FROM {_PREDICTIONS}",
)

PREDICTION_SUMMARY = (
    f"SELECT measure, {SUMMARY_STATS_AGGS} FROM {_PREDICTED_VALUES} GROUP BY 1"
)

PREDICTION_HISTOGRAMS = build_histogram_query(_PREDICTED_VALUES)

TOP_PREDICTED_VISITORS = f"""
SELECT (row_number() OVER (ORDER BY final_score DESC, visitor_id))::INT AS position, *
FROM {_PREDICTIONS}
QUALIFY position <= 10
"""
