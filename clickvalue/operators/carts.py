"""Abandoned cart detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.dates import elapsed_days
from clickvalue.functions.expressions import aliased_columns
from clickvalue.operators.joins import join_lookup
from clickvalue.operators.reshape import select_columns
from clickvalue.sources.workspace import materialize_as_parquet

CART_RECORD_COLUMNS = (
    "visitor_id",
    "visit_id",
    "start_time",
    "cart_abandonment",
    "has_checkout",
    "has_purchase",
    "added_products",
)


def find_abandoned_carts(records: DataFrame) -> DataFrame:
    """Return one row per visitor who abandoned a cart after their last purchase, if any.

    Each row has the number of such visits, whether any reached checkout and the products added.
    ``recency_days`` is measured from the last such visit to the latest start time in ``records``.
    """
    sessions = materialize_as_parquet(select_columns(records, *CART_RECORD_COLUMNS))
    purchases = sessions.filter("has_purchase = 1").groupBy("visitor_id")
    abandoned = join_lookup(
        sessions.filter("cart_abandonment = 1"),
        purchases.agg(*aliased_columns(last_purchase="max(start_time)")),
        ["visitor_id"],
    )
    open_carts = abandoned.filter("coalesce(start_time > last_purchase, true)")
    # collect_set is bounded by the catalogue size, regardless of a visitor's number of visits.
    visitors = (
        open_carts.withColumn("product", F.explode_outer("added_products"))
        .groupBy("visitor_id")
        .agg(
            *aliased_columns(
                open_visits="count(DISTINCT visit_id)",
                last_cart_time="max(start_time)",
                reached_checkout="max(has_checkout)",
                cart_products="sort_array(collect_set(product))",
            )
        )
    )
    recency = elapsed_days("last_cart_time", sessions.agg(F.max("start_time")).scalar())
    return visitors.select(
        "visitor_id",
        "open_visits",
        "last_cart_time",
        recency.alias("recency_days"),
        "reached_checkout",
        "cart_products",
    )
