"""DuckDB reference queries for the published dashboard extracts."""

from clickvalue.plans.ingestion_sql import FLAT_EXPORT
from clickvalue.plans.labels_sql import BUYER_CHURN_EXPORT
from clickvalue.plans.reports_sql import DAILY_TRAFFIC, VISITOR_COHORT_TABLE

_EXTRACT_METRICS = f"""
SELECT 'cohorts' AS extract_name, visitor_id AS row_id, monetary::BIGINT AS revenue,
       purchase_sessions::BIGINT AS purchases, recency_days::INT AS recency_days,
       is_returning::INT AS flag
FROM ({VISITOR_COHORT_TABLE})
UNION ALL
SELECT 'churn', visitor_id, purchase_revenue, purchases, recency_days, churned
FROM ({BUYER_CHURN_EXPORT})
UNION ALL
SELECT 'traffic', visit_date::VARCHAR, revenue, purchases, NULL, NULL FROM ({DAILY_TRAFFIC})
"""

REFRESH_DASHBOARD_EXTRACTS = f"""
WITH all_sessions AS (FROM flat_sessions UNION ALL BY NAME FROM ({FLAT_EXPORT}))
SELECT 1 AS refresh_number, * FROM ({_EXTRACT_METRICS})
UNION ALL
SELECT 2, * FROM ({_EXTRACT_METRICS.replace("flat_sessions", "all_sessions")})
"""
