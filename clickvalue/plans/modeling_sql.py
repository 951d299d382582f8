"""DuckDB reference SQL for the modeling jobs that do not train tree models."""

from clickvalue.plans.features_sql import BASELINE_FOLD_TABLE, STATISTICS
from clickvalue.plans.quality_sql import union_for_each

_STATISTIC_NAMES = list(STATISTICS)
_TRAIN_ROWS = f"""
SELECT [{", ".join(_STATISTIC_NAMES)}]::DOUBLE[] AS numbers, target_log_revenue
FROM ({BASELINE_FOLD_TABLE}) WHERE split_type = 'TRAIN'
"""

VARIANCE_CORRELATION_FILTER = f"""
WITH train AS MATERIALIZED ({_TRAIN_ROWS}), variances AS MATERIALIZED (
    SELECT {_STATISTIC_NAMES}[place] AS feature, place::INT AS position, var_pop(numbers[place]) AS variance
    FROM train, range(1, {len(_STATISTIC_NAMES) + 1}) AS places (place) GROUP BY place
), passing AS (
    SELECT position FROM variances WHERE variance > 0.995 * 0.005
), twins AS (
    SELECT a.position, b.position AS earlier,
           corr(numbers[a.position], numbers[b.position]) AS correlation
    FROM passing a JOIN passing b ON b.position < a.position, train
    GROUP BY 1, 2
    HAVING abs(correlation) > 0.95
    QUALIFY row_number() OVER (PARTITION BY a.position ORDER BY b.position) = 1
)
SELECT feature, position, variance,
       CASE WHEN variance <= 0.995 * 0.005 THEN 'low_variance'
            WHEN earlier IS NOT NULL THEN 'correlated' ELSE 'kept' END AS status,
       {_STATISTIC_NAMES}[earlier] AS correlated_with, correlation
FROM variances LEFT JOIN twins USING (position)
"""

MUTUAL_INFORMATION_FILTER = f"""
WITH targets AS (
    SELECT numbers,
           10 * (rank() OVER (ORDER BY round(target_log_revenue, 6)) - 1) // count(*) OVER () AS y
    FROM ({_TRAIN_ROWS})
), binned AS (
    SELECT feature, y,
           10 * (rank() OVER (whole ORDER BY round(coalesce(v, -1), 6)) - 1) // count(*) OVER whole
               AS x
    FROM (SELECT unnest({_STATISTIC_NAMES}) AS feature, unnest(numbers) AS v, y FROM targets)
    WINDOW whole AS (PARTITION BY feature)
), cells AS (
    SELECT feature, count(*) AS n, sum(n) OVER (PARTITION BY feature) AS total,
           sum(n) OVER (PARTITION BY feature, x) AS nx, sum(n) OVER (PARTITION BY feature, y) AS ny
    FROM binned GROUP BY feature, x, y
)
SELECT feature, information,
       (row_number() OVER (ORDER BY round(information, 9) DESC, feature))::INT AS position,
       position <= 95 * count(*) OVER () // 100 AS kept
FROM (SELECT feature, sum(n / total * ln(n * total / (nx * ny))) AS information
      FROM cells GROUP BY 1)
"""

_CATEGORICAL_COLUMNS = (
    "channel",
    "browser",
    "is_mobile",
    "country",
    "city",
    "network_domain",
    "keyword",
    "referral_path",
    "ad_click_id",
)
_CATEGORY_VALUES = union_for_each(
    _CATEGORICAL_COLUMNS,
    """SELECT fold, visitor_id, split_type, '$' AS attribute,
              coalesce($::VARCHAR, 'missing') AS text FROM baseline""",
)
_CODE_COLUMNS = ", ".join(
    f"coalesce(max(code) FILTER (attribute = '{name}'), -1) AS {name}_code"
    for name in _CATEGORICAL_COLUMNS
)

ORDINAL_CODES = f"""
WITH baseline AS MATERIALIZED ({BASELINE_FOLD_TABLE}), texts AS (FROM {_CATEGORY_VALUES}), codes AS (
    SELECT attribute, text, row_number() OVER (PARTITION BY attribute ORDER BY text) - 1 AS code
    FROM texts WHERE split_type = 'TRAIN' GROUP BY 1, 2
)
SELECT fold, visitor_id, split_type, {_CODE_COLUMNS}
FROM texts LEFT JOIN codes USING (attribute, text)
GROUP BY 1, 2, 3
"""
