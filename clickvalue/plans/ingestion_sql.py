"""DuckDB SQL for the results of the ingestion jobs."""

_TOKEN_PATTERN = r"""'(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^''"]+|.'"""
_PLACEHOLDERS = """('unknown.unknown', '(not set)', 'not available in demo dataset',
    '(not provided)', '(none)', '<NA>', '')"""


def to_json_expr(column: str, opening_bracket: str) -> str:
    """Return SQL that parses a JSON or Python-literal string column as JSON.

    Python literals are converted token by token. The result is null if the value is malformed or
    does not start with ``opening_bracket``.
    """
    unescaped = (
        r"""replace(replace(replace(t[2:-2], '\\', '\x5c'), '\''', ''''), '\"', '"')"""
    )
    return rf"""CASE WHEN starts_with(ltrim({column}), '{opening_bracket}') THEN coalesce(
        try_cast({column} AS JSON),
        try_cast(array_to_string(list_transform(regexp_extract_all({column}, {_TOKEN_PATTERN}), lambda t:
            CASE WHEN t[1] IN ('''', '"') AND length(t) > 1
                 THEN '"' || replace(replace({unescaped}, '"', '\"'), '\x', '\u00') || '"'
                 ELSE replace(replace(replace(t, 'True', 'true'), 'False', 'false'), 'None', 'null')
            END), '') AS JSON)) END"""


def nullify_placeholder(expr: str) -> str:
    """Return SQL that replaces placeholder strings with null."""
    return f"CASE WHEN ({expr}) NOT IN {_PLACEHOLDERS} THEN ({expr}) END"


def parse_int_or_zero(expr: str) -> str:
    """Return SQL that truncates a numeric string to an integer, defaulting to 0."""
    return f"coalesce(try_cast(trunc(try_cast(({expr}) AS DOUBLE)) AS BIGINT), 0)"


def network_type(domain: str) -> str:
    """Return SQL that classifies a lowercase, non-null domain by network type."""
    return rf"""CASE
        WHEN regexp_matches({domain}, 'business|corp|office|tech|static|fixed|consulting|edu|gov|'
            || 'global|firm|studio|agency') THEN 'Corporate'
        WHEN regexp_matches({domain}, 'comcast|verizon|att\.net|rr\.com|cox\.net|btcentral|virgin|'
            || 'bell|rogers|shaw|telecom|mobile|dsl|cable|broadband|fallback') THEN 'Home_ISP'
        WHEN {domain} IN ('(not set)', 'unknown.unknown', 'nan', 'unknown') THEN 'Unknown'
        ELSE 'Other_International' END"""


INVALID_TRAFFIC_RULES = {
    "internal": "contains(network_domain, 'google') OR city = 'Mountain View'",
    "bot": """(hits > 500 AND time_on_site = 0) OR (pageviews > 500 AND bounces = 1)
              OR regexp_matches(browser, 'CT_JOB_ID|ecgiwap')""",
    "tracking_error": "revenue > 0 AND bounces = 1",
    "fake_whale": "revenue > 0 AND pageviews <= 1 AND time_on_site = 0",
}
IS_INVALID_TRAFFIC = f"coalesce({' OR '.join(f'({rule})' for rule in INVALID_TRAFFIC_RULES.values())}, false)"

PARSED_EXPORT = f"""
SELECT visitor_id, visit_id, visit_number, visit_start_time,
       to_timestamp(visit_start_time) AS start_time,
       CASE WHEN regexp_full_match(visit_date, '[0-9]{{8}}') THEN
           try_cast(visit_date[1:4] || '-' || visit_date[5:6] || '-' || visit_date[7:8] AS DATE)
       END AS visit_date,
       channel,
       {to_json_expr("device", "{")} AS device,
       {to_json_expr("geo_network", "{")} AS geo,
       {to_json_expr("totals", "{")} AS totals,
       {to_json_expr("traffic_source", "{")} AS traffic,
       {to_json_expr("custom_dimensions", "[")} AS tags,
       {to_json_expr("hit_list", "[")} AS hit_list
FROM raw_sessions
"""

_FLAT_WITH_HITS = f"""
SELECT visitor_id, visit_id, visit_number, start_time, visit_date,
       {nullify_placeholder("channel")} AS channel,
       {nullify_placeholder("device->>'browser'")} AS browser,
       {nullify_placeholder("device->>'operatingSystem'")} AS operating_system,
       try_cast(device->>'isMobile' AS BOOLEAN) AS is_mobile,
       {nullify_placeholder("device->>'deviceCategory'")} AS device_category,
       {nullify_placeholder("geo->>'continent'")} AS continent,
       {nullify_placeholder("geo->>'subContinent'")} AS sub_continent,
       {nullify_placeholder("geo->>'country'")} AS country,
       {nullify_placeholder("geo->>'region'")} AS geo_region,
       {nullify_placeholder("geo->>'metro'")} AS metro,
       {nullify_placeholder("geo->>'city'")} AS city,
       {nullify_placeholder("geo->>'networkDomain'")} AS network_domain,
       {parse_int_or_zero("totals->>'visits'")} AS visits,
       {parse_int_or_zero("totals->>'hits'")} AS hits,
       {parse_int_or_zero("totals->>'pageviews'")} AS pageviews,
       {parse_int_or_zero("totals->>'bounces'")} AS bounces,
       {parse_int_or_zero("totals->>'newVisits'")} AS new_visits,
       {parse_int_or_zero("totals->>'sessionQualityDim'")} AS quality,
       {parse_int_or_zero("totals->>'timeOnSite'")} AS time_on_site,
       {parse_int_or_zero("totals->>'transactions'")} AS transaction_count,
       {parse_int_or_zero("totals->>'transactionRevenue'")} AS revenue,
       {parse_int_or_zero("totals->>'totalTransactionRevenue'")} AS total_revenue,
       {nullify_placeholder("traffic->>'campaign'")} AS campaign,
       {nullify_placeholder("traffic->>'source'")} AS source_name,
       {nullify_placeholder("traffic->>'medium'")} AS medium,
       coalesce({nullify_placeholder("traffic->>'keyword'")}, 'NA') AS keyword,
       coalesce({nullify_placeholder("traffic->>'referralPath'")}, 'NA') AS referral_path,
       coalesce(try_cast(traffic->>'isTrueDirect' AS BOOLEAN), false) AS is_true_direct,
       coalesce({nullify_placeholder("traffic->>'adContent'")}, 'NA') AS ad_content,
       {parse_int_or_zero("traffic->>'$.adwordsClickInfo.page'")} AS ad_page,
       coalesce({nullify_placeholder("traffic->>'$.adwordsClickInfo.slot'")}, 'NA') AS ad_slot,
       coalesce({nullify_placeholder("traffic->>'$.adwordsClickInfo.gclId'")}, 'NA') AS ad_click_id,
       coalesce({nullify_placeholder("traffic->>'$.adwordsClickInfo.adNetworkType'")}, 'NA') AS ad_network_type,
       coalesce(try_cast(traffic->>'$.adwordsClickInfo.isVideoAd' AS BOOLEAN), true) AS is_video_ad,
       coalesce(json_array_length(tags), 0)::BIGINT AS dimension_count,
       {parse_int_or_zero("tags->>'$[0].index'")} AS dimension_index,
       coalesce({nullify_placeholder("tags->>'$[0].value'")}, 'NA') AS dimension_value,
       revenue / 1e6 AS revenue_usd,
       CASE WHEN revenue >= 0 THEN ln(1 + revenue) END AS log_revenue,
       coalesce(json_array_length(hit_list), 0)::INT AS listed_hits
FROM ({PARSED_EXPORT})
"""

FLAT_EXPORT = f"SELECT * EXCLUDE (listed_hits) FROM ({_FLAT_WITH_HITS})"


def _build_clean_sessions_query(source_table: str, extra_columns: str = "") -> str:
    return rf"""
SELECT visitor_id, visit_id, visit_number, start_time, visit_date, channel,
       coalesce(browser, 'unknown') AS browser,
       coalesce(operating_system, 'unknown') AS operating_system,
       is_mobile, device_category,
       coalesce(continent, 'unknown') AS continent,
       coalesce(sub_continent, 'unknown') AS sub_continent,
       coalesce(country, 'unknown') AS country,
       coalesce(geo_region, 'unknown') AS geo_region,
       coalesce(metro, 'unknown') AS metro,
       coalesce(city, 'unknown') AS city,
       visits, hits, pageviews, bounces, new_visits, quality, time_on_site, transaction_count,
       revenue, total_revenue,
       coalesce(campaign, 'no_campaign') AS campaign,
       CASE WHEN source_name ILIKE '%google%' THEN 'google'
            WHEN regexp_matches(lower(source_name), 'youtube|yt\.be') THEN 'youtube'
            WHEN source_name ILIKE '%yahoo%' THEN 'yahoo'
            WHEN regexp_matches(lower(source_name), 'facebook|fb\.com') THEN 'facebook'
            WHEN source_name ILIKE '%bing%' THEN 'bing'
            WHEN source_name ILIKE '%reddit%' THEN 'reddit'
            WHEN source_name ILIKE '%pinterest%' THEN 'pinterest'
            WHEN source_name ILIKE '%baidu%' THEN 'baidu'
            WHEN lower(source_name) = '(direct)' THEN 'direct'
            ELSE coalesce(lower(source_name), 'unknown') END AS source_name,
       coalesce(medium, 'none') AS medium,
       is_true_direct, ad_page, is_video_ad, dimension_count, dimension_index, dimension_value,
       {network_type("coalesce(lower(network_domain), 'unknown')")} AS network_type
       {extra_columns}
FROM {source_table}
WHERE NOT {IS_INVALID_TRAFFIC}
"""


CLEAN_ARCHIVE = _build_clean_sessions_query("flat_sessions")

PREPROCESS_EXPORT = _build_clean_sessions_query(
    f"({_FLAT_WITH_HITS})",
    """, listed_hits, year(visit_date)::INT AS visit_year, month(visit_date)::INT AS visit_month,
       (isodow(visit_date) - 1)::INT AS visit_weekday,
       hour(make_timestamp(epoch_us(start_time)))::INT AS visit_hour, log_revenue""",
)

MERGE_SESSION_STORES = f"""
SELECT coalesce(strftime(visit_date, '%Y-%m'), 'undated') AS visit_month, count(*) AS sessions,
       count(DISTINCT visitor_id) AS visitors, sum(revenue)::BIGINT AS revenue,
       count(*) - count(revenue_usd) AS rows_without_usd, sum(revenue_usd) AS revenue_usd
FROM (FROM flat_sessions UNION ALL BY NAME FROM ({FLAT_EXPORT}))
GROUP BY 1
"""

_OPENING_BRACKETS = {
    "device": "{",
    "geo_network": "{",
    "totals": "{",
    "traffic_source": "{",
    "custom_dimensions": "[",
    "hit_list": "[",
}
_NESTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS text, {to_json_expr(name, bracket)} AS parsed
        FROM raw_sessions"""
    for name, bracket in _OPENING_BRACKETS.items()
)

EXPORT_PARSE_AUDIT = f"""
SELECT column_name,
       count(*) FILTER (coalesce(text, '') = '') AS missing,
       count(*) FILTER (json(parsed)::VARCHAR IN ('[]', '{{}}')) AS empty,
       count(*) FILTER (json(parsed)::VARCHAR NOT IN ('[]', '{{}}')) AS readable,
       count(*) FILTER (text != '' AND parsed IS NULL) AS unreadable,
       unreadable / count(*) AS unreadable_share
FROM ({_NESTED_VALUES})
GROUP BY 1
"""

EXPORT_KEY_INVENTORY = f"""
WITH RECURSIVE members AS (
    SELECT column_name, NULL::VARCHAR AS key_path, parsed AS member
    FROM ({_NESTED_VALUES}) WHERE json_type(parsed) = 'OBJECT'
    UNION ALL
    SELECT column_name, concat_ws('.', key_path, entry.key), entry.value
    FROM (SELECT column_name, key_path, unnest(map_entries(member::MAP(VARCHAR, JSON))) AS entry
          FROM members WHERE json_type(member) = 'OBJECT')
)
SELECT column_name, key_path, count(*) AS present, count({nullify_placeholder("member->>'$'")}) AS informative,
       count(DISTINCT {nullify_placeholder("member->>'$'")}) AS distinct_values, informative = 0 AS is_useless
FROM members
WHERE json_type(member) NOT IN ('OBJECT', 'NULL')
GROUP BY 1, 2
"""

_OBJECT_COLUMNS = [
    name for name, bracket in _OPENING_BRACKETS.items() if bracket == "{"
]

EXPORT_FIELD_VALUES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM raw_sessions
), members AS (
    SELECT line, unnest({_OBJECT_COLUMNS}) AS field, '_' AS joint,
           unnest([{", ".join(to_json_expr(name, "{") for name in _OBJECT_COLUMNS)}]) AS member
    FROM numbered
    UNION ALL
    SELECT line, field || joint || entry.key, '.', entry.value
    FROM (SELECT line, field, joint, unnest(map_entries(member::MAP(VARCHAR, JSON))) AS entry
          FROM members WHERE json_type(member) = 'OBJECT')
), informative AS (
    SELECT line, field, {nullify_placeholder("member->>'$'")} AS value
    FROM members WHERE json_type(member) NOT IN ('OBJECT', 'NULL') AND value IS NOT NULL
)
SELECT visitor_id, visit_id, visit_start_time, field, value
FROM numbered LEFT JOIN informative USING (line)
"""

CALENDAR_FEATURES = """
SELECT visitor_id, visit_id, start_time, visit_date,
       year(visit_date)::INT AS visit_year, month(visit_date)::INT AS visit_month,
       day(visit_date)::INT AS visit_day, (isodow(visit_date) - 1)::INT AS visit_weekday,
       dayofyear(visit_date)::INT AS day_of_year, weekofyear(visit_date)::INT AS iso_week,
       if(visit_day = 1, 1, 0) AS is_month_start,
       if(visit_date = last_day(visit_date), 1, 0) AS is_month_end,
       if(visit_month IN (1, 4, 7, 10), is_month_start, 0) AS is_quarter_start,
       if(visit_month IN (3, 6, 9, 12), is_month_end, 0) AS is_quarter_end,
       if(visit_month = 1, is_month_start, 0) AS is_year_start,
       if(visit_month = 12, is_month_end, 0) AS is_year_end,
       hour(make_timestamp(epoch_us(start_time)))::INT AS visit_hour
FROM flat_sessions
"""

NORMALIZE_REVENUE_UNIT = """
SELECT visitor_id, visit_id, start_time, was_micros,
       revenue / if(was_micros, 1e6, 1) AS revenue_usd,
       CASE WHEN revenue >= 0 THEN ln(1 + revenue_usd) END AS log_revenue_usd
FROM (SELECT *, max(revenue) OVER () > 1000000 AS was_micros FROM flat_sessions)
"""
