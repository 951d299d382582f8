"""DuckDB reference queries for the campaign jobs."""

SEGMENT_ORDER_VALUES = """
WITH unit AS (
    SELECT if(median(revenue_sum / transactions_sum) > 10000, 1e6, 1) AS per_dollar
    FROM audience WHERE transactions_sum > 0
), segments AS (
    SELECT segment_name, count(*) AS n, avg(predicted_probability) AS cr,
           bool_or(buyer_flag = 1) AS has_buyers,
           sum(revenue_sum / per_dollar) / nullif(sum(transactions_sum), 0) AS own
    FROM audience, unit WHERE segment_name IS NOT NULL GROUP BY 1
)
SELECT segment_name, n, cr,
       if(own > 0, own, (SELECT avg(own) FROM segments WHERE has_buyers) * CASE
           WHEN segment_name LIKE '%Hot%' THEN 0.95 WHEN segment_name LIKE '%Warm%' THEN 0.80
           WHEN segment_name LIKE '%Dormant%' THEN 0.75 ELSE 0.55 END) AS aov_usd
FROM segments
"""

BREAKEVEN_PIVOT = f"""
SELECT segment_name, margin_pct, aov_usd, 5 / nullif(aov_usd * margin_pct / 100, 0) AS cac_5,
       2 * cac_5 AS cac_10, 3 * cac_5 AS cac_15, 4 * cac_5 AS cac_20
FROM ({SEGMENT_ORDER_VALUES}), unnest([20, 30, 40, 50]) AS margins (margin_pct)
"""

SEGMENT_TEST_DESIGN = """
WITH rates AS (
    SELECT segment_name, count(*) AS n,
           CASE WHEN segment_name LIKE '%Hot%' THEN 0.15 WHEN segment_name LIKE '%Warm%' THEN 0.10
                WHEN segment_name LIKE '%Dormant%' THEN 0.06 END::DOUBLE AS uplift,
           avg(predicted_probability) AS p1, p1 * (1 + uplift) AS p2, (p1 + p2) / 2 AS p
    FROM audience GROUP BY 1 HAVING max(buyer_flag) = 0 AND uplift IS NOT NULL
)
SELECT segment_name, n, uplift, p1 AS baseline_cr, p2 AS treatment_cr,
       CASE WHEN p1 > 0 AND p2 <= 1 THEN ceil(
           pow(1.96 * sqrt(2 * p * (1 - p)) + 0.84 * sqrt(p1 * (1 - p1) + p2 * (1 - p2)), 2)
           / pow(p2 - p1, 2)) END::BIGINT AS sample_per_group,
       2 * sample_per_group AS total_sample, ceil(30 * total_sample / n)::BIGINT AS duration_days
FROM rates
"""

TIER_SCENARIOS = """
WITH tiers AS (
    SELECT tier, count(*) AS n, sum((exp(e_revenue) - 1) * p_buy / 1e6) AS worth
    FROM visitor_scores WHERE tier IN ('Stars', 'Low Priority') GROUP BY 1
), grid AS (
    SELECT *, n * cac_cents / 100 AS cost,
           worth * response_pct / 100 * margin_pct / 100 - cost AS profit
    FROM tiers, unnest([1, 5, 20, 50]) AS costs (cac_cents),
         unnest([2, 5, 10, 20]) AS responses (response_pct),
         unnest([20, 30, 40, 50]) AS margins (margin_pct)
)
SELECT tier, cac_cents, response_pct, margin_pct, n, round(worth, 2) AS total_revenue_usd,
       round(profit, 2) AS profit_usd, round(100 * profit / cost, 1) AS roi_pct,
       round(least(100 * cost / nullif(worth * margin_pct / 100, 0), 9999), 2) AS breakeven_pct,
       profit > 0 AS is_profitable
FROM grid
"""

BEST_SCENARIOS = f"""
SELECT tier, (row_number() OVER (
           PARTITION BY tier ORDER BY roi_pct DESC, cac_cents, response_pct, margin_pct
       ))::INT AS position,
       cac_cents, response_pct, margin_pct, profit_usd, roi_pct, breakeven_pct, profitable_share
FROM (SELECT *,
             sum(is_profitable::INT) OVER (PARTITION BY tier, margin_pct) / 16 AS profitable_share
      FROM ({TIER_SCENARIOS}))
WHERE is_profitable
QUALIFY position <= 5
"""

EXPERIMENT_FEASIBILITY = f"""
WITH cases AS (
    SELECT DISTINCT tier, cac_cents, margin_pct, n, if(tier = 'Stars', 5, 2) AS baseline_pct,
           breakeven_pct,
           CASE WHEN breakeven_pct <= baseline_pct THEN 'Profitable at baseline'
                WHEN breakeven_pct >= 100 THEN 'Infeasible'
                WHEN breakeven_pct > 20 THEN 'Unrealistic' END AS untested,
           baseline_pct / 100 AS p1, if(untested IS NULL, breakeven_pct / 100, NULL) AS p2
    FROM ({TIER_SCENARIOS})
)
SELECT * EXCLUDE (untested, p1, p2), (p2 - p1) / p1 AS relative_uplift,
       ceil(pow(1.96 + 0.84, 2) * (p1 * (1 - p1) + p2 * (1 - p2)) / pow(p2 - p1, 2))::BIGINT
           AS sample_per_group,
       2 * sample_per_group AS total_sample,
       ceil(total_sample / if(tier = 'Stars', 100, 2000))::BIGINT AS run_days,
       (run_days + 6) // 7 * 7 AS whole_week_days,
       coalesce(untested, CASE WHEN total_sample > n THEN 'Insufficient sample'
                               WHEN run_days <= 30 THEN 'Feasible'
                               WHEN run_days <= 90 THEN 'Long duration'
                               ELSE 'Infeasible' END) AS feasibility
FROM cases
"""
