"""DuckDB reference SQL for the data quality jobs."""

from collections.abc import Iterable

from clickvalue.plans.ingestion_sql import IS_INVALID_TRAFFIC, INVALID_TRAFFIC_RULES
from clickvalue.schemas import FLAT_SESSIONS_SCHEMA, SESSION_MEASURES


def union_for_each(names: Iterable[str], query_template: str) -> str:
    """Substitute each name for ``$`` in ``query_template`` and UNION ALL the resulting queries."""
    return (
        "("
        + " UNION ALL ".join(query_template.replace("$", name) for name in names)
        + ")"
    )


def build_percentile_exprs(
    column: str, percentiles: Iterable[int], prefix: str = ""
) -> str:
    """Build interpolated percentile expressions, aliased as ``<prefix>p01`` and so on."""
    return ", ".join(
        f"quantile_cont({column}, {p / 100}) AS {prefix}p{p:02d}" for p in percentiles
    )


def build_histogram_query(values_table: str) -> str:
    """Build a query for a 50-bin histogram of column ``v`` for each ``measure``."""
    return f"""
WITH scales AS (
    SELECT measure, if(min(v) = max(v), 0.5, 0) AS padding, min(v) - padding AS low,
           (max(v) + padding - low) / 50 AS width, count(*) AS total
    FROM {values_table} GROUP BY 1
), bins AS (
    SELECT measure, bin::INT AS bin, low + (bin - 1) * width AS lower_edge,
           low + bin * width AS upper_edge, total * width AS area
    FROM scales, range(1, 51) AS numbers (bin)
)
SELECT bins.measure, bin, lower_edge, upper_edge, count(v) AS n, count(v) / area AS density
FROM bins LEFT JOIN {values_table} AS counted
    ON bins.measure = counted.measure AND v >= lower_edge AND (v < upper_edge OR bin = 50)
GROUP BY bins.measure, bin, lower_edge, upper_edge, area
"""


SUMMARY_STATS_AGGS = f"""count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    {build_percentile_exprs("v", [1, 5, 10, 25, 50, 75, 90, 95, 99])}, max(v) AS maximum"""

_COLUMN_VALUES = "SELECT '$' AS column_name, $ AS v FROM flat_sessions"
_TEXT_COLUMNS = [
    name for name, dtype in FLAT_SESSIONS_SCHEMA.items() if dtype == "string"
][1:]
_ALL_VALUES = union_for_each(
    FLAT_SESSIONS_SCHEMA,
    "SELECT '$' AS column_name, $::VARCHAR AS v FROM flat_sessions",
)

COLUMN_PROFILE = f"""
SELECT column_name, count(*) - count(v) AS null_count, null_count / count(*) AS null_share,
       count(v) = 0 AS is_all_null, null_count = 0 AND count(DISTINCT v) = 1 AS is_constant,
       (is_all_null OR is_constant) AND column_name NOT IN ('bounces', 'new_visits', 'revenue')
           AS droppable,
       count(*) FILTER (v[1] IN ('{{', '[')) AS json_like_count
FROM {_ALL_VALUES}
GROUP BY 1
"""

_MEASURE_VALUES = union_for_each(
    ["visit_number", "hits", "pageviews", "quality", "time_on_site", "revenue"],
    """SELECT unnest(['all', if(revenue > 0, 'purchase', 'no_purchase')]) AS scope,
              '$' AS measure, $::DOUBLE AS v FROM flat_sessions""",
)

DESCRIBE_MEASURES = (
    f"SELECT scope, measure, {SUMMARY_STATS_AGGS} FROM {_MEASURE_VALUES} GROUP BY 1, 2"
)

REVENUE_QUALITY = f"""
SELECT column_name, count(*) AS n, count(*) - count(v) AS n_missing,
       count(*) FILTER (coalesce(v, 0) = 0) AS n_zero,
       count(*) FILTER (v > 0) AS n_positive, count(*) FILTER (v < 0) AS n_negative,
       n_zero / n AS zero_rate, n_positive / n AS positive_rate, n_negative / n AS negative_rate,
       min(v) AS minimum, max(v) AS maximum, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS std, count(DISTINCT v) AS distinct_values,
       CASE WHEN count(DISTINCT v) FILTER (v > 0) > 1
            THEN skewness(v) FILTER (v > 0) END AS skew_positive,
       CASE WHEN count(DISTINCT v) FILTER (v > 0) > 1
            THEN skewness(CASE WHEN v > 0 THEN ln(1 + v) END) END AS skew_log_positive
FROM {union_for_each(["revenue", "total_revenue"], _COLUMN_VALUES)}
GROUP BY 1
"""

REVENUE_CONSISTENCY = f"""
SELECT count(*) AS n, count(*) FILTER (revenue != total_revenue) AS differing,
       max(abs(revenue - total_revenue)) AS max_abs_difference,
       count(*) FILTER (revenue > 0 AND total_revenue <= 0) AS only_revenue_positive,
       count(*) FILTER (revenue <= 0 AND total_revenue > 0) AS only_total_positive,
       count(ratio) AS both_positive, avg(ratio) AS ratio_mean, stddev_samp(ratio) AS ratio_std,
       min(ratio) AS ratio_min, {build_percentile_exprs("ratio", [1, 5, 50, 95, 99], "ratio_")},
       max(ratio) AS ratio_max
FROM (SELECT *, if(least(revenue, total_revenue) > 0, revenue / total_revenue, NULL) AS ratio
      FROM flat_sessions)
"""

CARDINALITY_PROFILE = f"""
WITH ranked AS (
    SELECT column_name, v, count(v) AS n, sum(n) OVER (PARTITION BY column_name) AS filled,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS place
    FROM {union_for_each(_TEXT_COLUMNS, _COLUMN_VALUES)}
    GROUP BY 1, 2
)
SELECT column_name, count(v) AS categories,
       count(v) FILTER (100 * n >= filled) AS major_categories,
       count(v) FILTER (100 * n < filled) AS minor_categories,
       count(v) FILTER (n > 1700) AS over_1700, max(v) FILTER (place = 1) AS top_value,
       sum(n / nullif(filled, 0)) FILTER (place <= 1) AS top1_share,
       sum(n / nullif(filled, 0)) FILTER (place <= 5) AS top5_share,
       sum(n / nullif(filled, 0)) FILTER (place <= 10) AS top10_share
FROM ranked
GROUP BY 1
"""

JUNK_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS junk_class, count(*) AS sessions,
               count(*) / (SELECT nullif(count(*), 0) FROM flat_sessions) AS session_share,
               coalesce(sum(revenue), 0)::BIGINT AS revenue_sum, avg(revenue) AS revenue_mean,
               max(revenue) AS revenue_max
        FROM flat_sessions WHERE {condition}"""
    for name, condition in (
        INVALID_TRAFFIC_RULES
        | {"any": IS_INVALID_TRAFFIC, "clean": f"NOT {IS_INVALID_TRAFFIC}"}
    ).items()
)

CLASS_BALANCE = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{grain}' AS grain, count({count_expr}) AS total,
               count({count_expr}) FILTER (revenue > 0) AS positives, total - positives AS negatives,
               positives / nullif(total, 0) AS positive_rate,
               negatives / nullif(positives, 0) AS imbalance
        FROM flat_sessions WHERE {condition}"""
    for stage, condition in {
        "raw": "true",
        "clean": f"NOT {IS_INVALID_TRAFFIC}",
    }.items()
    for grain, count_expr in {"session": "*", "visitor": "DISTINCT visitor_id"}.items()
)

_BUYER_LOG_REVENUE_SQL = """(
    SELECT '' AS measure, log10(sum(revenue)) AS v
    FROM flat_sessions WHERE revenue > 0 GROUP BY visitor_id)"""

BUYER_REVENUE_HISTOGRAM = f"""
SELECT bin, lower_edge, upper_edge, n AS buyers, density FROM ({build_histogram_query(_BUYER_LOG_REVENUE_SQL)})
"""

PURCHASE_VALUE_HISTOGRAMS = build_histogram_query(
    """(SELECT unnest(['revenue_usd', 'log_revenue']) AS measure,
               unnest([revenue / 1e6, ln(1 + revenue)]) AS v
        FROM flat_sessions WHERE revenue > 0)"""
)

_ENGAGEMENT_MEASURES_SQL = union_for_each(
    ["hits", "pageviews"],
    "SELECT '$' AS measure, (revenue > 0)::INT AS has_revenue, $ AS v FROM flat_sessions",
)

ENGAGEMENT_DENSITY = f"""
WITH curves AS (
    SELECT measure, has_revenue, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
           min(v) - 3 * bandwidth AS low, max(v) + 3 * bandwidth AS high
    FROM {_ENGAGEMENT_MEASURES_SQL} GROUP BY 1, 2 HAVING min(v) < max(v)
), estimates AS (
    SELECT measure, has_revenue, point::INT AS grid_point, low + (high - low) * point / 199 AS x,
           bandwidth,
           avg(exp(-pow((low + (high - low) * point / 199 - v) / bandwidth, 2) / 2)
               / (bandwidth * sqrt(2 * pi()))) AS density
    FROM curves JOIN {_ENGAGEMENT_MEASURES_SQL} USING (measure, has_revenue), range(200) AS grid (point)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM estimates
"""

_CORRELATION_INPUT_SQL = union_for_each(
    ["visit_number", *SESSION_MEASURES, "has_revenue"],
    "SELECT id, '$' AS measure, $::DOUBLE AS v FROM numbered",
)

MEASURE_CORRELATIONS = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, (revenue > 0)::INT AS has_revenue FROM flat_sessions
), pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END
               AS correlation
    FROM {_CORRELATION_INPUT_SQL} a JOIN {_CORRELATION_INPUT_SQL} b ON a.id = b.id AND a.measure != b.measure
    GROUP BY 1, 2
)
SELECT *, CASE WHEN correlation IS NOT NULL THEN row_number() OVER (
           PARTITION BY measure_a ORDER BY round(correlation, 9) DESC NULLS LAST, measure_b)
       END::INT AS position
FROM pairs
"""
