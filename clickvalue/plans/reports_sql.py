"""DuckDB SQL equivalents of the reporting jobs."""

from clickvalue.plans.ingestion_sql import PREPROCESS_EXPORT, network_type
from clickvalue.plans.labels_sql import BUYER_CHURN_EXPORT, days
from clickvalue.plans.quality_sql import union_for_each

_UNPIVOT_DIMENSION_TEMPLATE = (
    "SELECT '$' AS attribute, $ AS category, revenue FROM flat_sessions"
)


def to_utc_timestamp_sql(timestamp_expr: str) -> str:
    """Return SQL that converts to a naive UTC timestamp, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


CHANNEL_CONVERSION_FROM_EXPORT = f"""
SELECT channel, count(*) AS sessions, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (revenue > 0) AS purchases, purchases / sessions AS conversion_rate,
       sum(revenue) / 1e6 AS revenue_usd, revenue_usd / sessions AS revenue_per_session_usd,
       count(*) / sum(count(*)) OVER () AS session_share,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM ({PREPROCESS_EXPORT})
GROUP BY 1
QUALIFY channel IS NOT NULL
"""

CLASSIFY_NETWORKS = f"""
SELECT network_domain, {network_type("network_domain")} AS network_type, count(*) AS sessions,
       count(*) FILTER (revenue > 0) AS purchases, sum(revenue)::BIGINT AS revenue
FROM (SELECT coalesce(lower(network_domain), 'unknown') AS network_domain, revenue
      FROM flat_sessions)
GROUP BY 1
"""

DAILY_TRAFFIC = """
SELECT visit_date, count(*) AS sessions, count(*) FILTER (revenue > 0) AS purchases,
       sum(revenue)::BIGINT AS revenue,
       CASE WHEN sum(revenue) > 0 THEN ln(sum(revenue)) END AS log_revenue
FROM flat_sessions
WHERE visit_date IS NOT NULL
GROUP BY 1
"""

_DIMENSIONS = (
    "channel",
    "medium",
    "continent",
    "sub_continent",
    "country",
    "device_category",
    "browser",
    "operating_system",
)

DIMENSION_PERFORMANCE = f"""
SELECT attribute, category, count(*) AS sessions, count(*) FILTER (revenue > 0) AS purchases,
       purchases / sessions AS conversion_rate, sum(revenue)::BIGINT AS revenue_sum,
       avg(revenue) AS revenue_mean,
       sessions / (SELECT count(*) FROM flat_sessions) AS session_share,
       revenue_sum / (SELECT nullif(sum(revenue), 0) FROM flat_sessions) AS revenue_share
FROM {union_for_each(_DIMENSIONS, _UNPIVOT_DIMENSION_TEMPLATE)}
WHERE category IS NOT NULL
GROUP BY 1, 2
"""

TOP_DIMENSION_VALUES = f"""
WITH amounts AS (
    SELECT attribute, category, unnest(['sessions', 'revenue']) AS metric,
           unnest([count(*), sum(revenue)::BIGINT]) AS amount
    FROM {union_for_each(["country", "source_name"], _UNPIVOT_DIMENSION_TEMPLATE)}
    WHERE category IS NOT NULL
    GROUP BY 1, 2
)
SELECT attribute, metric,
       (row_number() OVER (PARTITION BY attribute, metric ORDER BY amount DESC, category))::INT
           AS position,
       category, amount
FROM amounts
QUALIFY position <= if(attribute = 'country', 15, 10)
"""

TOP_REVENUE_SESSIONS = """
SELECT (row_number() OVER (
           ORDER BY revenue DESC, visitor_id, start_time, visit_id, pageviews, time_on_site
       ))::INT AS position,
       visitor_id, visit_id, start_time, pageviews, time_on_site, revenue,
       revenue / 1e6 AS revenue_usd
FROM flat_sessions
QUALIFY position <= 20
"""

REVENUE_CONCENTRATION = """
WITH ranked AS (
    SELECT spent, row_number() OVER (ORDER BY spent DESC) AS place, count(*) OVER () AS buyers,
           sum(spent) OVER () AS total
    FROM (SELECT sum(revenue) AS spent FROM flat_sessions GROUP BY visitor_id) WHERE spent > 0
)
SELECT top_pct, buyers, count(*) AS top_buyers, sum(spent)::BIGINT AS top_revenue,
       min(spent)::BIGINT AS cutoff_revenue, sum(spent) / max(total) AS revenue_share
FROM ranked JOIN unnest([1, 5, 10, 20]) AS shares (top_pct) ON place <= buyers * top_pct // 100 + 1
GROUP BY 1, 2
"""

VISITOR_ENGAGEMENT_BINS = """
WITH bins AS (
    SELECT unnest(['sessions', 'hits', 'bounces', 'pageviews', 'new_visits']) AS measure,
           unnest([
               if(count(*) > 5, '5+', count(*)::VARCHAR),
               CASE WHEN sum(hits) < 5 THEN '1-5' WHEN sum(hits) < 10 THEN '5-10'
                    WHEN sum(hits) < 30 THEN '10-30' WHEN sum(hits) < 50 THEN '30-50'
                    WHEN sum(hits) < 100 THEN '50-100' ELSE '100+' END,
               if(sum(bounces) > 5, '5+', sum(bounces)::VARCHAR),
               if(sum(pageviews) > 50, '50+', sum(pageviews)::VARCHAR),
               sum(new_visits)::VARCHAR]) AS bin
    FROM flat_sessions GROUP BY visitor_id
)
SELECT measure, bin, count(*) AS visitors FROM bins GROUP BY 1, 2
"""

VISITOR_COHORT_TABLE = f"""
SELECT visitor_id, min(start_time) AS first_time, max(start_time) AS last_time,
       strftime({to_utc_timestamp_sql("first_time")}, '%Y-%m') AS cohort_month,
       strftime({to_utc_timestamp_sql("last_time")}, '%Y-%m') AS last_active_month,
       count(DISTINCT visit_id) AS frequency, sum(revenue)::BIGINT AS monetary,
       count(*) FILTER (revenue > 0) AS purchase_sessions,
       {days("first_time", "last_time")} AS lifetime_days,
       {days("last_time", "max(final_time)")} AS recency_days,
       (lifetime_days >= 7)::INT AS retained_7d, (lifetime_days >= 30)::INT AS retained_30d,
       (frequency > 1)::INT AS is_returning, (monetary > 0)::INT AS is_buyer,
       CASE WHEN monetary >= 0 THEN ln(1 + monetary) END AS log_revenue,
       purchase_sessions / frequency AS conversion_rate,
       if(purchase_sessions = 0, 0, monetary / purchase_sessions) AS avg_order_value
FROM flat_sessions, (SELECT max(start_time) AS final_time FROM flat_sessions)
GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH visitors AS (
    SELECT visitor_id, first_time, cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ({VISITOR_COHORT_TABLE})
)
SELECT cohort_month,
       date_diff('month', {to_utc_timestamp_sql("first_time")}, {to_utc_timestamp_sql("start_time")})::INT AS months_since,
       cohort_size, count(DISTINCT visitor_id) AS active_visitors,
       active_visitors / cohort_size AS retention, sum(revenue)::BIGINT AS revenue
FROM flat_sessions JOIN visitors USING (visitor_id)
GROUP BY 1, 2, 3
"""

_FIRST_TOUCH_SQL = union_for_each(
    ["channel", "continent"],
    """SELECT visitor_id, '$' AS attribute, coalesce($, 'unknown') AS category FROM flat_sessions
       QUALIFY row_number() OVER (
           PARTITION BY visitor_id ORDER BY start_time, visit_id, category) = 1""",
)

RETENTION_BY_ACQUISITION = f"""
SELECT attribute, category, count(*) AS visitors, avg(is_returning) AS returning_rate,
       avg(retained_30d) AS retention_30d, avg(lifetime_days) AS mean_lifetime_days
FROM {_FIRST_TOUCH_SQL} JOIN ({VISITOR_COHORT_TABLE}) USING (visitor_id)
GROUP BY 1, 2
"""

KPI_OVERVIEW = f"""
WITH labelled AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           coalesce(strftime(visit_date, '%Y-%m'), 'unknown') AS visit_month,
           visitor_id, transaction_count, revenue, is_returning, churned
    FROM flat_sessions JOIN ({VISITOR_COHORT_TABLE}) USING (visitor_id)
    LEFT JOIN ({BUYER_CHURN_EXPORT}) USING (visitor_id)
)
SELECT coalesce(channel, 'ALL') AS channel, coalesce(visit_month, 'ALL') AS visit_month,
       count(*) AS sessions, sum(transaction_count)::BIGINT AS transaction_count,
       sum(revenue) / 1e6 AS revenue_usd, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (revenue > 0) AS buyers,
       count(DISTINCT visitor_id) FILTER (is_returning = 1) / visitors AS returning_share,
       1 - returning_share AS new_share,
       count(DISTINCT visitor_id) FILTER (revenue > 0 AND churned = 1) / nullif(buyers, 0)
           AS churn_rate
FROM labelled
GROUP BY CUBE (channel, visit_month)
HAVING count(*) > 0
"""

SESSION_QUALITY = """
WITH labelled AS (
    SELECT * REPLACE (coalesce(device_category, 'unknown') AS device_category),
           CASE WHEN hits > 50 THEN '51+' WHEN hits > 20 THEN '21-50' WHEN hits > 10 THEN '11-20'
                WHEN hits > 5 THEN '6-10' WHEN hits > 1 THEN '2-5' ELSE '0-1' END AS hit_band
    FROM flat_sessions
)
SELECT coalesce(device_category, 'ALL') AS device_category, coalesce(hit_band, 'ALL') AS hit_band,
       count(*) AS sessions, count(*) / (SELECT count(*) FROM flat_sessions) AS session_share,
       sum(transaction_count)::BIGINT AS transaction_count, avg(bounces) AS bounce_rate,
       avg(pageviews) AS mean_pageviews, avg(hits) AS mean_hits,
       avg(time_on_site) AS mean_time_on_site
FROM labelled
GROUP BY CUBE (device_category, hit_band)
HAVING count(*) > 0
"""
