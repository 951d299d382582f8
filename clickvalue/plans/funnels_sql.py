"""DuckDB SQL for the results of the funnel jobs."""

from clickvalue.plans.ingestion_sql import (
    PARSED_EXPORT,
    nullify_placeholder,
    parse_int_or_zero,
)


def _hit_values_expr(json_path: str) -> str:
    return f"list_filter(coalesce(hit_list->>'$[*].{json_path}', []), lambda x: x IS NOT NULL)"


_RECORDS_WITH_DEVICE = f"""
WITH sequences AS (
    SELECT visitor_id, visit_id, visit_number, start_time, visit_date, channel,
           {nullify_placeholder("device->>'deviceCategory'")} AS device_category,
           {parse_int_or_zero("totals->>'transactionRevenue'")} AS revenue,
           revenue / 1e6 AS revenue_usd,
           CASE WHEN revenue >= 0 THEN ln(1 + revenue) END AS log_revenue,
           {_hit_values_expr("page.pagePath")} AS page_paths,
           list_transform(
               list_filter(coalesce(hit_list->'$[*]', []), lambda h: json_type(h) = 'OBJECT'),
               lambda h: coalesce(try_cast(
                   regexp_extract(h->>'$.eCommerceAction.action_type', '^-?[0-9]+$') AS INT), 0)
           ) AS actions,
           {_hit_values_expr("type")} AS hit_types,
           {_hit_values_expr("product[*].v2ProductName")} AS product_names,
           {_hit_values_expr("product[*].v2ProductCategory")} AS product_categories,
           coalesce(json_array_length(hit_list), 0)::INT AS n_hits
    FROM ({PARSED_EXPORT})
)
SELECT *,
       len(page_paths)::INT AS n_page_paths, list_unique(page_paths)::INT AS n_unique_page_paths,
       len(product_names)::INT AS n_product_names,
       list_unique(product_names)::INT AS n_unique_product_names,
       (1 IN actions)::INT AS has_click, (2 IN actions)::INT AS has_product_view,
       (3 IN actions)::INT AS has_add_to_cart, (4 IN actions)::INT AS has_remove_from_cart,
       (5 IN actions)::INT AS has_checkout, (6 IN actions)::INT AS has_purchase,
       (7 IN actions)::INT AS has_refund, (8 IN actions)::INT AS has_checkout_option,
       if(regexp_matches(lower(array_to_string(page_paths, ' ')), 'basket|cart'), 1, 0)
           AS has_cart_page,
       if(contains(lower(array_to_string(page_paths, ' ')), 'checkout'), 1, 0) AS has_checkout_page,
       (3 IN actions AND 6 NOT IN actions)::INT AS cart_abandonment,
       (5 IN actions AND 6 NOT IN actions)::INT AS checkout_abandonment
FROM sequences
"""

FUNNEL_RECORDS = f"SELECT * EXCLUDE (device_category) FROM ({_RECORDS_WITH_DEVICE})"

HIT_SUMMARY = f"""
WITH lists AS (
    SELECT *, {_hit_values_expr("type")} AS types, {_hit_values_expr("transaction")} AS orders,
           list_filter({_hit_values_expr("time")}, lambda t: t SIMILAR TO '[0-9]+')::BIGINT[] AS times
    FROM ({PARSED_EXPORT})
)
SELECT visitor_id, visit_id, visit_start_time,
       coalesce(json_array_length(hit_list), 0)::INT AS hit_count,
       hit_list->>'$[0].type' AS first_type,
       ('EVENT' IN types)::INT AS has_event, ('PAGE' IN types)::INT AS has_page,
       (len(list_filter(orders, lambda o: o NOT IN ('', '{{}}'))) > 0)::INT AS has_transaction,
       coalesce(list_sum(times), 0)::BIGINT AS total_time, coalesce(list_max(times), 0) AS max_time
FROM lists
"""

FUNNEL_DROPOFF = f"""
WITH labelled AS (
    SELECT * REPLACE (coalesce({nullify_placeholder("channel")}, 'unknown') AS channel,
                      coalesce(device_category, 'unknown') AS device_category)
    FROM ({_RECORDS_WITH_DEVICE})
), steps AS (
    SELECT channel, device_category, unnest([1, 2, 3, 4, 5]) AS step,
           unnest(['click', 'product_view', 'add_to_cart', 'checkout', 'purchase']) AS step_name,
           unnest([has_click, has_product_view, has_add_to_cart, has_checkout, has_purchase]) AS hit
    FROM labelled
), counts AS (
    SELECT coalesce(channel, 'ALL') AS channel, coalesce(device_category, 'ALL') AS device_category,
           step, step_name, sum(hit)::BIGINT AS sessions, count(*) AS group_sessions
    FROM steps GROUP BY step, step_name, CUBE (channel, device_category)
)
SELECT *, sessions / group_sessions AS reach,
       1 - lead(sessions) OVER (PARTITION BY channel, device_category ORDER BY step)
           / nullif(sessions, 0) AS dropoff
FROM counts
"""

FUNNEL_BASELINE = f"""
SELECT count(*) AS view_sessions,
       count(*) FILTER (has_add_to_cart = 1) AS view_cart_sessions,
       count(*) FILTER (has_purchase = 1) AS view_purchase_sessions,
       count(*) FILTER (has_add_to_cart = 1 AND has_purchase = 1) AS view_cart_purchase_sessions,
       view_cart_sessions / nullif(view_sessions, 0) AS view_to_cart_rate,
       view_cart_purchase_sessions / nullif(view_cart_sessions, 0) AS cart_to_purchase_rate,
       coalesce(sum(revenue * has_purchase), 0) / 1e6 AS revenue_usd,
       sum(revenue * has_purchase) / 1e6 / nullif(view_purchase_sessions, 0) AS aov_usd
FROM ({FUNNEL_RECORDS})
WHERE has_product_view = 1
"""

DETECTABLE_UPLIFT = f"""
WITH tests AS (
    SELECT duration_days, view_to_cart_rate AS p1,
           view_sessions / span * duration_days / 2 AS available_per_group
    FROM ({FUNNEL_BASELINE}),
         (SELECT max(visit_date) - min(visit_date) + 1 AS span FROM ({PARSED_EXPORT})),
         unnest([14, 28, 42, 56, 84]) AS lengths (duration_days)
), fitting AS (
    SELECT duration_days, tenths / 10 AS uplift, p1 + uplift / 100 AS p2,
           ceil(pow(1.96 + 0.84, 2) * (p1 * (1 - p1) + p2 * (1 - p2)) / pow(p2 - p1, 2)) AS needed
    FROM tests, range(1, 1001) AS uplifts (tenths)
    WHERE p2 <= 1 AND needed <= available_per_group
)
SELECT duration_days, available_per_group, min(uplift) AS uplift_points,
       arg_min(needed, uplift)::BIGINT AS needed_per_group, min(p2) AS target_rate
FROM tests LEFT JOIN fitting USING (duration_days)
GROUP BY 1, 2
"""

FUNNEL_PROFIT = f"""
SELECT uplift_bp, decline_pct, cost_usd, margin_pct,
       view_sessions * uplift_bp / 10000 * cart_to_purchase_rate * (1 - decline_pct / 100)
           AS extra_purchases,
       extra_purchases * aov_usd * margin_pct / 100 - cost_usd AS profit_usd,
       profit_usd / cost_usd AS romi, profit_usd > 0 AS is_profitable
FROM ({FUNNEL_BASELINE}),
     unnest([25, 260]) AS uplifts (uplift_bp),
     unnest([0, 50]) AS declines (decline_pct),
     unnest([100, 250, 500, 1000, 2500, 5000, 10000]) AS costs (cost_usd),
     unnest([10, 20, 30, 40, 50, 60]) AS margins (margin_pct)
"""

PRODUCT_PAGE_METRICS = f"""
WITH lists AS MATERIALIZED (
    SELECT row_number() OVER () AS line, hit_list->'$[*]' AS hits FROM ({PARSED_EXPORT})
), hits AS (
    SELECT line, place, (hit->>'type') = 'PAGE' AS is_page,
           try_cast(regexp_extract(hit->>'time', '^[0-9]+$') AS HUGEINT) AS time,
           try_cast(regexp_extract(hit->>'$.eCommerceAction.action_type', '^-?[0-9]+$') AS INT)
               AS action,
           list_distinct(hit->>'$.product[*].v2ProductName') AS names
    FROM (SELECT line, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM lists)
), steps AS (
    SELECT hits.line, hits.action, unnest(hits.names) AS product_name,
           if(hits.action = 2 AND page.time >= hits.time, page.time - hits.time, NULL) AS length
    FROM hits ASOF LEFT JOIN (FROM hits WHERE is_page) page
        ON hits.line = page.line AND hits.place < page.place
), visits AS (
    SELECT product_name, list(action) AS actions, count(length) AS timed, sum(length) AS length
    FROM steps GROUP BY line, product_name
)
SELECT product_name,
       count(*) FILTER (2 IN actions) AS view_sessions,
       count(*) FILTER (2 IN actions AND 3 IN actions) AS view_cart_sessions,
       view_cart_sessions / view_sessions AS add_to_cart_rate,
       count(*) FILTER (5 IN actions) AS checkout_sessions,
       count(*) FILTER (5 IN actions AND 6 IN actions) AS checkout_purchase_sessions,
       checkout_purchase_sessions / nullif(checkout_sessions, 0) AS checkout_success_rate,
       sum(timed)::BIGINT AS timed_views, sum(length) / 1000 / sum(timed) AS mean_view_seconds
FROM visits GROUP BY 1 HAVING view_sessions > 0
"""
