"""DuckDB SQL for the results of the feature jobs."""

from clickvalue.plans.labels_sql import FOLD_TARGETS, build_folds_query
from clickvalue.plans.quality_sql import union_for_each
from clickvalue.plans.reports_sql import to_utc_timestamp_sql

DATED_SESSIONS = "(FROM flat_sessions WHERE visit_date IS NOT NULL)"

_GROUPED_ATTRIBUTES = (
    "country",
    "geo_region",
    "city",
    "metro",
    "sub_continent",
    "source_name",
    "campaign",
    "browser",
    "operating_system",
)
_ENCODED_ATTRIBUTES = (*_GROUPED_ATTRIBUTES, "channel", "medium", "device_category")
_CATEGORY_ROWS_TEMPLATE = """SELECT '$' AS attribute, $ AS category, visitor_id, visit_id, start_time,
                         visit_date, revenue FROM flat_sessions"""

CATEGORY_ELBOW = f"""
WITH counts AS (
    SELECT attribute, category, count(*) AS sessions
    FROM {union_for_each(_GROUPED_ATTRIBUTES, _CATEGORY_ROWS_TEMPLATE)} GROUP BY 1, 2
), shares AS (
    SELECT attribute, sessions / sum(sessions) OVER (PARTITION BY attribute) AS share,
           row_number() OVER (PARTITION BY attribute ORDER BY sessions DESC) AS n
    FROM counts WHERE category IS NOT NULL
), impurity AS (
    SELECT attribute, n, 1 - sum(share * share) OVER top - pow(1 - sum(share) OVER top, 2) AS gini
    FROM shares WHERE n <= 50 WINDOW top AS (PARTITION BY attribute ORDER BY n)
), changes AS (
    SELECT attribute, n, abs(gini - lag(gini) OVER (whole ORDER BY n)) AS change,
           0.01 * (max(gini) OVER whole - min(gini) OVER whole) AS tolerance
    FROM impurity WINDOW whole AS (PARTITION BY attribute)
), elbows AS (
    SELECT attribute, coalesce(min(n) FILTER (n >= 2 AND settled), max(n))::INT AS elbow
    FROM (SELECT *, max(change) OVER (PARTITION BY attribute ORDER BY n DESC) < tolerance AS settled
          FROM changes)
    GROUP BY 1
), kept AS (
    SELECT attribute, (row_number() OVER (
               PARTITION BY attribute ORDER BY sessions DESC, category NULLS LAST
               ))::INT AS position,
           category, sessions, elbow
    FROM counts JOIN elbows USING (attribute)
    QUALIFY position <= elbow
)
SELECT *, 1 - sum(sessions) OVER (PARTITION BY attribute) / (SELECT count(*) FROM flat_sessions)
           AS other_share
FROM kept
"""

TARGET_ENCODINGS = f"""
SELECT attribute, category, count(*) AS sessions, avg(revenue) AS encoding,
       (SELECT avg(revenue) FROM flat_sessions) AS global_mean
FROM {union_for_each(_ENCODED_ATTRIBUTES, _CATEGORY_ROWS_TEMPLATE)}
WHERE category IS NOT NULL
GROUP BY 1, 2
"""

VISITOR_ACTIVITY_FEATURES = f"""
SELECT visitor_id, count(*) AS sessions, max(visit_number) AS visit_number_max,
       sum(hits)::BIGINT AS hits_sum, avg(hits) AS funnel_depth,
       sum(pageviews)::BIGINT AS pageviews_sum, avg(pageviews) AS pageviews_mean,
       sum(time_on_site)::BIGINT AS time_on_site_sum, avg(time_on_site) AS time_on_site_mean,
       avg(bounces) AS bounces_mean, avg(quality) AS quality_mean, max(quality) AS quality_max,
       sum(revenue)::BIGINT AS revenue_sum, avg(revenue) AS revenue_mean,
       max(revenue) AS revenue_max, sum(transaction_count)::BIGINT AS transaction_count_sum,
       avg(is_mobile::INT) AS is_mobile_mean,
       avg((isodow(visit_date) >= 6)::INT) AS pct_weekend,
       avg((hour({to_utc_timestamp_sql("start_time")}) >= 20)::INT) AS pct_evening,
       (revenue_sum > 0)::INT AS has_purchased,
       ln(1 + hits_sum * visit_number_max) AS interaction_hits_visits,
       ln(1 + time_on_site_mean * sessions) AS interaction_time_visits,
       pageviews_sum / sessions AS pageviews_per_session,
       revenue_sum / (hits_sum + 1) AS ratio_revenue_hits,
       (visit_number_max > 1)::INT AS is_returning_visitor
FROM {DATED_SESSIONS}
GROUP BY 1
"""

_ENCODING_COLUMNS = """
    device_category_enc_mean device_category_enc_last city_enc_mean city_enc_max country_enc_mean
    country_enc_max geo_region_enc_mean metro_enc_mean sub_continent_enc_mean channel_enc_mean
    channel_enc_max channel_enc_last medium_enc_mean medium_enc_max medium_enc_last
    source_name_enc_mean source_name_enc_max source_name_enc_last campaign_enc_mean
    campaign_enc_max browser_enc_mean browser_enc_last operating_system_enc_mean
    operating_system_enc_last
""".split()
_ENCODING_AGGS = {
    "mean": "avg(code)",
    "max": "max(code)",
    "last": "last(code ORDER BY start_time, visit_id, code)",
}
DIVERSITY_ATTRIBUTES = (
    "city",
    "country",
    "source_name",
    "medium",
    "channel",
    "browser",
    "operating_system",
)


def _encoding_summary_expr(column: str) -> str:
    attribute, agg_name = column.split("_enc_")
    return f"{_ENCODING_AGGS[agg_name]} FILTER (attribute = '{attribute}') AS {column}"


def _distinct_count_expr(name: str) -> str:
    return f"(count(DISTINCT category) FILTER (attribute = '{name}'))::INT AS {name}_nunique"


VISITOR_ENCODED_FEATURES = f"""
WITH grouped AS (
    SELECT s.* REPLACE (
        if(s.attribute IN {_GROUPED_ATTRIBUTES} AND kept.position IS NULL, 'Other', s.category) AS category)
    FROM {union_for_each(_ENCODED_ATTRIBUTES, _CATEGORY_ROWS_TEMPLATE)} s
    LEFT JOIN ({CATEGORY_ELBOW}) kept
        ON s.attribute = kept.attribute AND s.category IS NOT DISTINCT FROM kept.category
    WHERE visit_date IS NOT NULL
), coded AS (
    SELECT *, coalesce(encoding, (SELECT avg(revenue) FROM flat_sessions)) AS code
    FROM grouped LEFT JOIN ({TARGET_ENCODINGS}) USING (attribute, category)
)
SELECT visitor_id, {", ".join(map(_encoding_summary_expr, _ENCODING_COLUMNS))},
       {", ".join(map(_distinct_count_expr, DIVERSITY_ATTRIBUTES))},
       {" + ".join(f"{name}_nunique" for name in DIVERSITY_ATTRIBUTES)} AS diversity_score
FROM coded
GROUP BY 1
"""


def build_recency_velocity_query(offset_days: int) -> str:
    """Build a subquery for visitor recency, velocity and the hibernation threshold.

    The as-of date is ``offset_days`` after the latest ``visit_date`` in ``flat_sessions``.
    """
    velocity_exprs = ", ".join(
        f"""(coalesce({agg_expr} FILTER (visit_date >= today - 30), 0) + 1)
            / (coalesce({agg_expr} FILTER (visit_date BETWEEN today - 90 AND today - 31), 0) + 1)
            AS vel_{name}"""
        for name, agg_expr in (
            ("pageviews", "avg(pageviews)"),
            ("hits", "avg(hits)"),
            ("sessions", "count(*)"),
        )
    )
    return f"""(
    SELECT *, avg(pace) OVER () + 2 * stddev_samp(pace) OVER () AS threshold
    FROM (SELECT visitor_id, (today - max(visit_date))::INT AS recency_days,
                 (max(visit_date) - min(visit_date))::INT AS lifetime_days,
                 coalesce(today - max(visit_date) FILTER (revenue > 0), today - first_day + 1)::INT
                     AS days_since_purchase,
                 lifetime_days / nullif(count(*) - 1, 0) AS pace, {velocity_exprs}
          FROM {DATED_SESSIONS}, (SELECT min(visit_date) AS first_day,
                                max(visit_date) + {offset_days} AS today FROM flat_sessions)
          GROUP BY visitor_id, first_day, today))"""


VISITOR_RECENCY_VELOCITY = f"""
SELECT visitor_id, recency_days, lifetime_days, days_since_purchase,
       if(recency_days > threshold, 1, 0) AS hibernation_flag, vel_pageviews, vel_hits, vel_sessions
FROM {build_recency_velocity_query(0)}
"""

PURCHASE_SUMMARY = f"""
WITH purchase_days AS (
    SELECT visitor_id, visit_date, sum(revenue) AS spent,
           row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date) AS place
    FROM {DATED_SESSIONS} WHERE revenue > 0 GROUP BY 1, 2
)
SELECT visitor_id, (count(*) - 1)::INT AS repeat_days,
       (max(visit_date) - min(visit_date))::INT AS span_days,
       ((SELECT max(visit_date) FROM flat_sessions) - min(visit_date))::INT AS age_days,
       coalesce(avg(spent) FILTER (place > 1), 0) AS mean_repeat_value
FROM purchase_days
GROUP BY 1
"""

BUYER_LIFETIME_VALUE = f"""
WITH buyers AS (
    SELECT visitor_id, repeat_days AS x, mean_repeat_value AS m, 92 / (4.414 + age_days + 92) AS z,
           if(x = 0, 1, 1 / (1 + 0.793 / (2.426 + x - 1)
               * pow((4.414 + age_days) / (4.414 + span_days), 0.243 + x))) AS p_alive
    FROM ({PURCHASE_SUMMARY})
), terms AS (
    SELECT x, z, (0.243 + x) * ln(1 - z) + sum(if(k = 0, 0, ln(
               z * (0.243 + x + k - 1) * (2.426 + x + k - 1) / ((0.793 + 2.426 + x + k - 2) * k)
           ))) OVER (PARTITION BY x, z ORDER BY k) AS log_term
    FROM (SELECT DISTINCT x, z FROM buyers), range(3000) AS series (k)
)
SELECT visitor_id, p_alive,
       p_alive * (0.793 + 2.426 + x - 1) / (0.793 - 1) * (1 - series) AS expected_purchases_92d,
       if(x = 0, 0, 6 * (15000000 + m * x) / (6 * x + 4 - 1)) AS expected_monetary
FROM buyers JOIN (SELECT x, z, sum(exp(log_term)) AS series FROM terms GROUP BY 1, 2) USING (x, z)
"""

_AGGREGATES = {
    "sum": "sum($)::BIGINT",
    "mean": "avg($)",
    "min": "min($)",
    "max": "max($)",
    "median": "quantile_cont($, 0.5)",
    "std": "coalesce(stddev_samp($), 0)",
}
STATISTICS = {
    f"{metric}_{name}": agg_template.replace("$", metric)
    for metric in (
        "visit_number",
        "visits",
        "hits",
        "pageviews",
        "bounces",
        "new_visits",
        "quality",
        "time_on_site",
        "transaction_count",
        "revenue",
    )
    for name, agg_template in _AGGREGATES.items()
}
_LAST_TOUCH_AGGS = ", ".join(
    f"last({name} ORDER BY start_time, visit_id, {name} NULLS FIRST) AS {name}"
    for name in """
        channel browser operating_system is_mobile device_category continent sub_continent country
        geo_region metro city network_domain campaign source_name medium keyword referral_path
        is_true_direct ad_content ad_page ad_slot ad_click_id ad_network_type is_video_ad
        dimension_value
    """.split()
)

BASELINE_FOLD_TABLE = f"""
WITH features AS (
    SELECT fold, visitor_id, count(DISTINCT visit_id) AS session_count,
           count(DISTINCT start_time) AS distinct_times,
           {", ".join(f"{agg_expr} AS {name}" for name, agg_expr in STATISTICS.items())},
           min(visit_date - feature_start)::INT AS days_from_window_start,
           min(feature_end - visit_date)::INT AS days_to_window_end,
           (max(visit_date) - min(visit_date))::INT AS active_span_days,
           {_LAST_TOUCH_AGGS}
    FROM flat_sessions
    JOIN {build_folds_query("flat_sessions")} ON visit_date >= feature_start AND visit_date < feature_end
    GROUP BY 1, 2
)
SELECT * FROM ({FOLD_TARGETS}) JOIN features USING (fold, visitor_id)
"""
