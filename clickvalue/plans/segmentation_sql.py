"""DuckDB SQL equivalents of the segmentation jobs that do not fit a clustering model."""

from clickvalue.plans.features_sql import (
    DATED_SESSIONS,
    DIVERSITY_ATTRIBUTES,
    VISITOR_ACTIVITY_FEATURES,
    build_recency_velocity_query,
)
from clickvalue.plans.quality_sql import union_for_each

LRFM_TABLE = f"""
WITH habits AS (
    SELECT visitor_id,
           ({" + ".join(f"count(DISTINCT {name})" for name in DIVERSITY_ATTRIBUTES)})::INT AS diversity,
           count(DISTINCT visit_id) FILTER (revenue > 0) AS purchase_frequency,
           list_sort(list(DISTINCT visit_date) FILTER (revenue > 0)) AS purchase_days
    FROM {DATED_SESSIONS} GROUP BY 1
)
SELECT visitor_id, recency_days AS recency, sessions AS frequency, revenue_sum AS monetary,
       lifetime_days AS lifetime,
       ln(1 + pageviews_sum) + ln(1 + hits_sum) + ln(1 + time_on_site_sum) AS engagement,
       diversity, has_purchased AS buyer_flag, purchase_frequency,
       coalesce(purchase_days[-1] - purchase_days[-2], 0)::INT AS purchase_gap,
       purchase_days[1] AS first_purchase_date, purchase_days[-1] AS last_purchase_date,
       bounces_mean, quality_mean, quality_max, funnel_depth, pct_weekend, pct_evening,
       if(recency_days > if(max(sessions) OVER () > 1, threshold,
                            quantile_cont(recency_days, 0.9) OVER ()), 1, 0) AS hibernation_flag,
       vel_pageviews, vel_hits, vel_sessions
FROM ({VISITOR_ACTIVITY_FEATURES})
JOIN {build_recency_velocity_query(1)} USING (visitor_id)
JOIN habits USING (visitor_id)
"""

BUYER_SUMMARY = f"""
SELECT if(monetary > 0, 'Buyer', 'Non-Buyer') AS main_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER () AS customer_share, sum(monetary)::BIGINT AS revenue_sum,
       avg(monetary) AS revenue_mean, quantile_cont(monetary, 0.5) AS revenue_median,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(engagement) AS mean_engagement
FROM ({LRFM_TABLE})
GROUP BY 1
"""


def _quantile_bin_sql(feature: str, num_bins: int, baseline: int | None = None) -> str:
    value_expr = f"round({feature}, 9)"
    partition_by = "PARTITION BY buyer_flag" + (
        "" if baseline is None else f", {value_expr} > {baseline}"
    )
    return f"({num_bins} * (rank() OVER ({partition_by} ORDER BY {value_expr}) - 1) // count(*) OVER ({partition_by}))"


def _score_above_baseline_sql(feature: str, baseline: int) -> str:
    return f"if(round({feature}, 9) <= {baseline}, 1, 2 + {_quantile_bin_sql(feature, 4, baseline)})"


def _buyers_only_sql(score_expr: str) -> str:
    return f"CASE WHEN buyer_flag = 1 THEN {score_expr} END"


_SCORE_EXPRESSIONS = {
    "recency_score": f"5 - {_quantile_bin_sql('recency', 5)}",
    "frequency_score": _score_above_baseline_sql("frequency", 1),
    "purchase_frequency_score": _buyers_only_sql(
        _score_above_baseline_sql("purchase_frequency", 1)
    ),
    "monetary_score": _buyers_only_sql(f"1 + {_quantile_bin_sql('monetary', 5)}"),
    "lifetime_score": _score_above_baseline_sql("lifetime", 0),
    "purchase_gap_score": _buyers_only_sql(
        f"if(purchase_gap = 0, 1, 5 - {_quantile_bin_sql('purchase_gap', 4, 0)})"
    ),
    "engagement_score": f"1 + {_quantile_bin_sql('engagement', 5)}",
    "bounces_mean_score": f"5 - {_quantile_bin_sql('bounces_mean', 5)}",
    "quality_mean_score": _score_above_baseline_sql("quality_mean", 0),
    "quality_max_score": _score_above_baseline_sql("quality_max", 1),
    "funnel_depth_score": _score_above_baseline_sql("funnel_depth", 1),
    "pct_weekend_score": _score_above_baseline_sql("pct_weekend", 0),
    "pct_evening_score": _score_above_baseline_sql("pct_evening", 0),
    "hibernation_flag_score": "if(hibernation_flag = 1, 1, 5)",
    "vel_pageviews_score": _score_above_baseline_sql("vel_pageviews", 1),
    "vel_hits_score": _score_above_baseline_sql("vel_hits", 1),
    "vel_sessions_score": _score_above_baseline_sql("vel_sessions", 1),
}

BEHAVIOUR_SCORES = f"""
SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm_code,
       recency_score + frequency_score + coalesce(monetary_score, 0) AS rfm_total,
       rfm_total + lifetime_score AS lrfm_total,
       list_sum([{", ".join(_SCORE_EXPRESSIONS)}])::INT AS total_score
FROM (SELECT visitor_id, buyer_flag,
             {", ".join(f"({score_expr})::INT AS {name}" for name, score_expr in _SCORE_EXPRESSIONS.items())}
      FROM ({LRFM_TABLE}))
"""

SCREEN_SCORES = f"""
WITH scores AS MATERIALIZED ({BEHAVIOUR_SCORES})
SELECT buyer_flag, score_name, count(DISTINCT score)::INT AS distinct_values,
       list_max(map_values(histogram(score))) / count(*) AS top_share, stddev_samp(score) AS std,
       distinct_values > 1 AND top_share < 0.95 AS usable
FROM {union_for_each(_SCORE_EXPRESSIONS, "SELECT buyer_flag, '$' AS score_name, $ AS score FROM scores")}
WHERE score IS NOT NULL
GROUP BY 1, 2
"""

COMPARE_SEGMENTS = """
WITH matched AS (
    SELECT a.visitor_id IS NOT NULL AS known, s.visitor_id IS NOT NULL AS scored,
           if(known, coalesce(a.segment_name, 'unassigned'), 'absent') AS segment_name,
           if(scored, coalesce(s.tier, 'unassigned'), 'absent') AS tier
    FROM audience a FULL JOIN visitor_scores s ON a.visitor_id = s.visitor_id
)
SELECT coalesce(segment_name, 'ALL') AS segment_name, coalesce(tier, 'ALL') AS tier,
       count(*) AS visitors, count(*) FILTER (known AND scored) AS in_both,
       count(*) FILTER (NOT scored) AS only_audience, count(*) FILTER (NOT known) AS only_scores
FROM matched
GROUP BY CUBE (segment_name, tier)
HAVING count(*) > 0
"""

VISITOR_SEGMENT_PAIRS = """
SELECT visitor_id, buyer_flag AS hist_buyer_flag, final_cluster AS hist_final_cluster,
       segment_name AS hist_segment_name, tier AS pred_tier
FROM audience JOIN visitor_scores USING (visitor_id)
"""

VALUE_BY_TIER = """
SELECT tier, count(*) AS visitors, avg(p_buy) AS mean_p_buy, sum(usd) AS total_usd,
       avg(usd) AS mean_usd, quantile_cont(usd, 0.5) AS median_usd,
       sum(usd) / nullif(sum(sum(usd)) OVER (), 0) AS revenue_share,
       avg((visitor_id NOT IN (SELECT visitor_id FROM audience))::INT) AS share_new,
       avg(has_purchased) AS share_purchased, avg(hibernation_flag) AS share_hibernating
FROM (SELECT *, (exp(e_revenue) - 1) * p_buy / 1e6 AS usd FROM visitor_scores)
WHERE tier IS NOT NULL
GROUP BY 1
"""
