"""Extract session-level features from the hit list.

Hits are processed as an array within each session row, so no explode or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickvalue.operators.flatten import (
    EXPORT_FIELDS,
    Parser,
    coerce_numeric,
    parse_nested_columns,
    flatten_json,
    array_length_expr,
    parse_inline,
    parse_times,
    revenue_features,
)
from clickvalue.operators.reshape import with_expr_columns, select_columns
from clickvalue.schemas import require_columns

# E-commerce action code -> flag column.
ACTION_FLAGS = {
    1: "has_click",
    2: "has_product_view",
    3: "has_add_to_cart",
    4: "has_remove_from_cart",
    5: "has_checkout",
    6: "has_purchase",
    7: "has_refund",
    8: "has_checkout_option",
}

FUNNEL_INPUT_COLUMNS = (
    "visitor_id",
    "visit_id",
    "visit_number",
    "visit_start_time",
    "visit_date",
    "channel",
    "totals",
    "hit_list",
)
FUNNEL_FLAGS = (
    *ACTION_FLAGS.values(),
    "has_cart_page",
    "has_checkout_page",
    "cart_abandonment",
    "checkout_abandonment",
)
FUNNEL_COLUMNS = (
    "visitor_id",
    "visit_id",
    "visit_number",
    "start_time",
    "visit_date",
    "channel",
    "revenue",
    "revenue_usd",
    "log_revenue",
    "page_paths",
    "actions",
    "hit_types",
    "product_names",
    "product_categories",
    "n_hits",
    "n_page_paths",
    "n_unique_page_paths",
    "n_product_names",
    "n_unique_product_names",
    *FUNNEL_FLAGS,
)

# True if a hit's time is all digits. The type is checked too, since the number 5.0 casts to "5".
_HAS_VALID_TIME_EXPR = r"""schema_of_variant(hit.time) IN ('STRING', 'BIGINT')
    AND CAST(hit.time AS string) RLIKE r'\A[0-9]+\z'"""


def _hits(fields_ddl: str) -> str:
    """Return SQL that casts the parsed hits to structs of these fields; non-objects become null."""
    return f"coalesce(try_cast(hit_list AS array<struct<{fields_ddl}>>), array())"


def hit_summary(raw: DataFrame) -> DataFrame:
    """Replace the hit list with its length, first type, three flags and total and max hit time."""
    require_columns(raw, ["hit_list"])
    timed_hits_expr = f"filter({_hits('time variant')}, hit -> {_HAS_VALID_TIME_EXPR})"
    arrays_df = with_expr_columns(
        parse_nested_columns(raw, ["hit_list"]),
        _types=f"{_hits('type string')}.type",
        _times=f"array_compact(transform({timed_hits_expr}, hit -> try_cast(hit.time AS bigint)))",
        _orders=f"transform({_hits('transaction variant')}, hit -> to_json(hit.transaction))",
    )
    return with_expr_columns(
        arrays_df,
        hit_count="size(_types)",
        first_type="get(_types, 0)",
        has_event="if(array_contains(_types, 'EVENT'), 1, 0)",
        has_page="if(array_contains(_types, 'PAGE'), 1, 0)",
        has_transaction="""if(exists(_orders, text -> text NOT IN ('null', '{}', '""')), 1, 0)""",
        total_time="aggregate(_times, 0L, (total, time) -> try_add(total, time))",
        max_time="coalesce(array_max(_times), 0)",
    ).drop("hit_list", "_types", "_times", "_orders")


def hit_sequences(raw: DataFrame) -> DataFrame:
    """Replace the hit list with ordered arrays of pages, actions, types and products, plus counts."""
    require_columns(raw, ["hit_list"])
    products_expr = _hits(
        "product array<struct<v2ProductName string, v2ProductCategory string>>"
    )
    sequences = with_expr_columns(
        parse_nested_columns(raw, ["hit_list"]),
        page_paths=f"array_compact({_hits('page struct<pagePath string>')}.page.pagePath)",
        actions=f"""transform(
            array_compact({_hits("eCommerceAction struct<action_type string>")}),
            hit -> coalesce(try_cast(hit.eCommerceAction.action_type AS int), 0))""",
        hit_types=f"array_compact({_hits('type string')}.type)",
        _products=f"flatten(array_compact({products_expr}.product))",
        product_names="array_compact(_products.v2ProductName)",
        product_categories="array_compact(_products.v2ProductCategory)",
        n_hits=array_length_expr("hit_list"),
        n_page_paths="size(page_paths)",
        n_unique_page_paths="size(array_distinct(page_paths))",
        n_product_names="size(product_names)",
        n_unique_product_names="size(array_distinct(product_names))",
    )
    return sequences.drop("hit_list", "_products")


def added_products(raw: DataFrame) -> DataFrame:
    """Add ``added_products``, the product names from add-to-cart hits."""
    require_columns(raw, ["hit_list"])
    hits_expr = _hits(
        "eCommerceAction struct<action_type string>, product array<struct<v2ProductName string>>"
    )
    cart_hits_expr = f"filter({hits_expr}, hit -> try_cast(hit.eCommerceAction.action_type AS int) = 3)"
    return with_expr_columns(
        parse_nested_columns(raw, ["hit_list"]),
        added_products=f"array_compact(flatten(array_compact({cart_hits_expr}.product)).v2ProductName)",
    )


def product_visits(raw: DataFrame) -> DataFrame:
    """Add ``products``, an array with the ``actions`` and ``view_times`` of each product.

    A view time is the number of milliseconds until the next PAGE hit. It is omitted if there is no
    such hit, if either time is not all digits, or if that hit has an earlier time.
    """
    require_columns(raw, ["hit_list"])
    hits_expr = _hits(
        """type string, time variant, eCommerceAction struct<action_type string>,
           product array<struct<v2ProductName string>>"""
    )
    next_page_expr = "get(_hits, locate('P', _pages, place + 2) - 1)"
    arrays_df = with_expr_columns(
        parse_nested_columns(raw, ["hit_list"]),
        _hits=f"""transform({hits_expr}, hit -> struct(
            if(hit.type = 'PAGE', 'P', '-') AS mark,
            if({_HAS_VALID_TIME_EXPR}, try_cast(hit.time AS decimal(37, 0)), NULL) AS time,
            try_cast(hit.eCommerceAction.action_type AS int) AS action,
            array_compact(hit.product.v2ProductName) AS names))""",
        _pages="array_join(_hits.mark, '')",
        _steps=f"""filter(
            transform(_hits, (hit, place) -> struct(
                hit.names AS names,
                hit.action AS action,
                if(hit.action = 2, double({next_page_expr}.time - hit.time), NULL) AS length)),
            step -> size(step.names) > 0 AND step.action > 0)""",
        products="""transform(array_distinct(flatten(_steps.names)), name -> struct(
            name AS product_name,
            array_distinct(filter(_steps, step -> array_contains(step.names, name)).action)
                AS actions,
            filter(_steps, step -> step.length >= 0 AND array_contains(step.names, name)).length
                AS view_times))""",
    )
    return arrays_df.drop("_hits", "_pages", "_steps")


def funnel_flags(sequences: DataFrame) -> DataFrame:
    """Add 0/1 flags for each funnel step, regardless of order, and for abandonment."""
    return with_expr_columns(
        sequences,
        **{
            name: f"if(array_contains(actions, {code}), 1, 0)"
            for code, name in ACTION_FLAGS.items()
        },
        has_cart_page="if(exists(page_paths, path -> lower(path) RLIKE 'basket|cart'), 1, 0)",
        has_checkout_page="if(exists(page_paths, path -> contains(lower(path), 'checkout')), 1, 0)",
        cart_abandonment="has_add_to_cart * (1 - has_purchase)",
        checkout_abandonment="has_checkout * (1 - has_purchase)",
    )


def funnel_sessions(
    raw: DataFrame,
    parse: Parser = parse_inline,
    columns: Sequence[str] = FUNNEL_COLUMNS,
) -> DataFrame:
    """Return one funnel record per raw row: ids, times, channel, revenue, sequences and flags."""
    require_columns(raw, FUNNEL_INPUT_COLUMNS)
    revenue_fields = {"totals": {"revenue": EXPORT_FIELDS["totals"]["revenue"]}}

    def extract_funnel_features(parsed_df: DataFrame) -> DataFrame:
        return (
            flatten_json(parsed_df, revenue_fields)
            .transform(coerce_numeric)
            .transform(revenue_features)
            .transform(parse_times)
            .transform(hit_sequences)
            .transform(funnel_flags)
        )

    return parse(
        select_columns(raw, *FUNNEL_INPUT_COLUMNS),
        ["totals", "hit_list"],
        extract_funnel_features,
        columns,
    )
