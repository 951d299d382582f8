"""DuckDB reference SQL for the fold and churn jobs."""

from clickvalue.plans.quality_sql import build_percentile_exprs


def days(start: str, end: str) -> str:
    """Return a SQL expression for the number of full 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)::INT"


def build_folds_query(sessions_table: str) -> str:
    """Build a subquery that defines the time-based folds for a session table."""
    return f"""(
    SELECT fold::INT AS fold, first_day + (60 * (fold - 1))::INT AS feature_start,
           feature_start + 168 AS feature_end, feature_start + 260 AS target_end,
           CASE count(*) OVER () - fold WHEN 0 THEN 'TEST' WHEN 1 THEN 'VAL' ELSE 'TRAIN' END
               AS split_type
    FROM (SELECT min(visit_date) AS first_day, max(visit_date) AS final_day FROM {sessions_table}),
         range(1, final_day - first_day) AS numbers (fold)
    WHERE target_end < final_day)"""


def build_targets_query(sessions_table: str) -> str:
    """Build a query that computes the target labels per fold and visitor."""
    return f"""
SELECT fold, visitor_id, split_type,
       coalesce(sum(revenue) FILTER (visit_date >= feature_end), 0)::BIGINT AS target_revenue,
       ln(1 + greatest(target_revenue, 0)) AS target_log_revenue,
       (target_revenue > 0)::INT AS bought
FROM {sessions_table} JOIN {build_folds_query(sessions_table)} ON visit_date >= feature_start AND visit_date < target_end
GROUP BY 1, 2, 3
HAVING bool_or(visit_date < feature_end)
"""


FOLD_CALENDAR = f"""
SELECT *,
       CASE WHEN split_type = 'TRAIN' THEN
           if(fold <= floor(0.8 * (count(*) OVER () - 2)), 'fit', 'calibrate')
       END AS calibration_role,
       (SELECT count(*) FROM flat_sessions
        WHERE visit_date >= feature_start AND visit_date < feature_end) AS feature_sessions,
       (SELECT count(*) FROM flat_sessions
        WHERE visit_date >= feature_end AND visit_date < target_end) AS target_sessions
FROM {build_folds_query("flat_sessions")}
"""

FOLD_TARGETS = build_targets_query("flat_sessions")

FOLD_SUMMARY = f"""
WITH targets AS ({FOLD_TARGETS})
SELECT fold, split_type, count(*) AS visitors, sum(bought)::BIGINT AS buyers,
       buyers / visitors AS buyer_rate, avg(target_log_revenue) AS mean_target,
       max(target_log_revenue) AS max_target, buyers < 50 AS few_buyers,
       CASE WHEN split_type = 'TRAIN' THEN (
           SELECT sqrt(sum(1 - bought) / nullif(sum(bought), 0))
           FROM targets WHERE split_type = 'TRAIN') END AS positive_weight
FROM targets
GROUP BY 1, 2
"""

SPLIT_OVERLAP = f"""
WITH members AS (
    SELECT population, split_a, split_b, visitor_id,
           bool_or(split_type = split_a AND bought >= least_bought) AS a,
           bool_or(split_type = split_b AND bought >= least_bought) AS b
    FROM ({FOLD_TARGETS}),
         (VALUES ('visitors', 0), ('buyers', 1)) AS populations (population, least_bought),
         (VALUES ('TRAIN', 'VAL'), ('TRAIN', 'TEST'), ('VAL', 'TEST')) AS pairs (split_a, split_b)
    GROUP BY 1, 2, 3, 4
)
SELECT population, split_a, split_b, count(*) FILTER (a) AS in_a, count(*) FILTER (b) AS in_b,
       count(*) FILTER (a AND b) AS in_both, in_a - in_both AS only_a, in_b - in_both AS only_b
FROM members
GROUP BY 1, 2, 3
"""

EXPORT_VISITOR_OVERLAP = """
SELECT count(a.visitor_id) AS in_archive, count(b.visitor_id) AS in_export,
       in_archive + in_export - count(*) AS in_both,
       in_archive - in_both AS only_archive, in_export - in_both AS only_export
FROM (SELECT DISTINCT visitor_id FROM flat_sessions) a
FULL JOIN (SELECT DISTINCT visitor_id FROM raw_sessions) b ON a.visitor_id = b.visitor_id
"""

INTER_PURCHASE_GAPS = f"""
SELECT *, {days("previous_time", "purchase_time")} AS gap_days
FROM (SELECT visitor_id, start_time AS purchase_time,
             lag(start_time) OVER (PARTITION BY visitor_id ORDER BY start_time) AS previous_time
      FROM (SELECT DISTINCT visitor_id, start_time FROM flat_sessions WHERE revenue > 0))
WHERE previous_time IS NOT NULL
"""

LAPSE_POINT = f"""
SELECT count(*) AS gaps, count(DISTINCT visitor_id) AS repeat_buyers, avg(gap_days) AS mean_days,
       stddev_samp(gap_days) AS std_days, mean_days + 2 * std_days AS lapse_days,
       {build_percentile_exprs("gap_days", [50, 75, 90, 95, 99])}
FROM ({INTER_PURCHASE_GAPS})
"""

CHURN_LABELS = f"""
WITH folds AS (
    SELECT fold::INT AS fold, first_time + to_hours(24 * 60 * (fold - 1)) AS feature_start,
           feature_start + to_hours(24 * 168) AS feature_end,
           feature_start + to_hours(24 * 260) AS target_end
    FROM (SELECT min(start_time) AS first_time, max(start_time) AS final_time FROM flat_sessions),
         range(1, {days("first_time", "final_time")}) AS numbers (fold)
    WHERE target_end <= final_time
), buyers AS (
    SELECT fold, visitor_id, feature_start, feature_end, target_end,
           max(start_time) FILTER (start_time < feature_end) AS last_purchase_in_feature,
           max(start_time) FILTER (start_time >= feature_end) AS last_purchase_in_target
    FROM flat_sessions JOIN folds ON start_time >= feature_start AND start_time < target_end
    WHERE revenue > 0
    GROUP BY 1, 2, 3, 4, 5
    HAVING last_purchase_in_feature IS NOT NULL
)
SELECT buyers.*,
       {days("last_purchase_in_feature", "feature_end")} AS recency_past,
       if(recency_past > lapse_days, 1, 0) AS is_churn_past,
       (last_purchase_in_target IS NOT NULL)::INT AS purchased_in_target,
       {days("greatest(last_purchase_in_feature, last_purchase_in_target)", "target_end")}
           AS recency_days,
       if(recency_days > lapse_days, 1, 0) AS churn
FROM buyers, ({LAPSE_POINT})
"""

CHURN_SUMMARY = f"""
SELECT fold, feature_start, target_end, count(*) AS buyers, sum(churn)::BIGINT AS churners,
       sum(purchased_in_target)::BIGINT AS repurchasers, churners / buyers AS churn_rate,
       avg(recency_days) AS mean_recency_days
FROM ({CHURN_LABELS})
GROUP BY 1, 2, 3
"""

BUYER_CHURN_EXPORT = f"""
SELECT visitor_id, min(start_time) AS first_purchase, max(start_time) AS last_purchase,
       count(DISTINCT start_time) AS purchases, sum(revenue)::BIGINT AS purchase_revenue,
       {days("last_purchase", "max(final_time)")} AS recency_days,
       {days("first_purchase", "last_purchase")} AS lifetime_days,
       lifetime_days / nullif(purchases - 1, 0) AS mean_gap_days,
       if(lifetime_days = 0, 0, purchases / (lifetime_days / 30)) AS monthly_frequency,
       if(recency_days > max(lapse_days), 1, 0) AS churned
FROM flat_sessions, (SELECT max(start_time) AS final_time FROM flat_sessions), ({LAPSE_POINT})
WHERE revenue > 0
GROUP BY 1
"""
