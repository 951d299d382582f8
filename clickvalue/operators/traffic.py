"""Traffic and revenue reports over sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.dates import format_month
from clickvalue.functions.expressions import case_when, aliased_columns
from clickvalue.functions.traffic import network_type
from clickvalue.operators.reshape import (
    with_expr_columns,
    melt,
    select_columns,
    get_top_k_per_group,
    expand_cube_totals,
    with_shares,
)
from clickvalue.sources.workspace import checkpoint

# Inclusive upper bound on hits for each session depth band.
HIT_BAND_EDGES = (1, 5, 10, 20, 50)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14

_TRAFFIC_AGGS = {
    "sessions": "count(*)",
    "purchases": "count_if(revenue > 0)",
    "revenue": "sum(revenue)",
}


def filter_dated_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions with a non-null ``visit_date``."""
    return sessions.filter("visit_date IS NOT NULL")


def with_channel_and_month(sessions: DataFrame) -> DataFrame:
    """Set the ``channel`` and ``visit_month`` columns, filling nulls with ``unknown``."""
    return with_expr_columns(
        sessions,
        channel="coalesce(channel, 'unknown')",
        visit_month=F.coalesce(format_month("visit_date"), F.lit("unknown")),
    )


def daily_traffic(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, purchases, revenue and log revenue by the store's ``visit_date``."""
    daily_totals = (
        filter_dated_sessions(sessions)
        .groupBy("visit_date")
        .agg(*aliased_columns(**_TRAFFIC_AGGS))
    )
    return with_expr_columns(daily_totals, log_revenue="ln(revenue)")


def compute_channel_conversion(sessions: DataFrame) -> DataFrame:
    """Compute visitors, conversion rate and revenue per channel.

    Share denominators include sessions with a null channel.
    """
    channel_totals = sessions.groupBy("channel").agg(
        *aliased_columns(visitors="count(DISTINCT visitor_id)", **_TRAFFIC_AGGS)
    )
    channel_shares = with_shares(
        channel_totals, session_share="sessions", revenue_share="revenue"
    )
    return channel_shares.filter("channel IS NOT NULL").selectExpr(
        "channel",
        "sessions",
        "visitors",
        "purchases",
        "purchases / sessions AS conversion_rate",
        "revenue / 1e6 AS revenue_usd",
        "revenue / 1e6 / sessions AS revenue_per_session_usd",
        "session_share",
        "revenue_share",
    )


def aggregate_category_traffic(
    sessions: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Aggregate sessions, purchases and revenue by ``attribute`` and ``category``, keeping nulls."""
    unpivoted = melt(
        sessions, attributes, keep=["revenue"], name="attribute", value="category"
    )
    return unpivoted.groupBy("attribute", "category").agg(
        *aliased_columns(**_TRAFFIC_AGGS)
    )


def compute_grand_total(
    category_traffic: DataFrame, attribute: str, agg_expr: str
) -> Column:
    """Return a grand total as a scalar subquery.

    ``agg_expr`` is evaluated over one attribute's rows of ``aggregate_category_traffic``.
    """
    return (
        category_traffic.filter(F.col("attribute") == attribute)
        .agg(F.expr(agg_expr))
        .scalar()
    )


def compute_dimension_performance(
    sessions: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute traffic, conversion rate and revenue per category.

    Share denominators include sessions with a null category.
    """
    category_traffic = checkpoint(aggregate_category_traffic(sessions, attributes))
    total_sessions = compute_grand_total(
        category_traffic, attributes[0], "sum(sessions)"
    )
    total_revenue = compute_grand_total(category_traffic, attributes[0], "sum(revenue)")
    return category_traffic.filter("category IS NOT NULL").select(
        "attribute",
        "category",
        "sessions",
        "purchases",
        *aliased_columns(
            conversion_rate="purchases / sessions",
            revenue_sum="revenue",
            revenue_mean="revenue / sessions",
            session_share=F.try_divide("sessions", total_sessions),
            revenue_share=F.try_divide("revenue", total_revenue),
        ),
    )


def top_dimension_values(
    sessions: DataFrame,
    limits: Mapping[str, int],
    metrics: Sequence[str] = (
        "sessions",
        "revenue",
    ),
) -> DataFrame:
    """Return the top k categories by each metric; ``limits`` maps each attribute to its k."""
    category_traffic = aggregate_category_traffic(sessions, list(limits)).filter(
        "category IS NOT NULL"
    )
    unpivoted = melt(
        category_traffic,
        metrics,
        ["attribute", "category"],
        name="metric",
        value="amount",
    )
    ranked = get_top_k_per_group(
        unpivoted,
        ["attribute", "metric"],
        [F.desc("amount"), "category"],
        max(limits.values()),
    )
    attribute_limit = case_when(
        (F.col("attribute") == name, k) for name, k in limits.items()
    )
    top_categories = ranked.filter(F.col("position") <= attribute_limit)
    return select_columns(
        top_categories, "attribute", "metric", "position", "category", "amount"
    )


def aggregate_network_traffic(sessions: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue by lowercased network domain and add the network type."""
    raw_totals = sessions.groupBy("network_domain").agg(
        *aliased_columns(**_TRAFFIC_AGGS)
    )
    normalized = with_expr_columns(
        raw_totals, network_domain="coalesce(lower(network_domain), 'unknown')"
    )
    domain_totals = normalized.groupBy("network_domain").agg(
        *aliased_columns(**{name: f"sum({name})" for name in _TRAFFIC_AGGS})
    )
    classified = domain_totals.withColumn(
        "network_type", network_type("network_domain")
    )
    return select_columns(classified, "network_domain", "network_type", *_TRAFFIC_AGGS)


def compute_session_quality(
    sessions: DataFrame, hit_edges: Sequence[int] = HIT_BAND_EDGES
) -> DataFrame:
    """Compute bounce rate, session depth, time on site and transactions by device and hit band.

    The result includes subtotals and a grand total.
    """
    lower_bounds = [0, *(edge + 1 for edge in hit_edges)]
    band_cases = [
        (f"hits <= {upper:d}", f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, hit_edges)
    ]
    binned = with_expr_columns(
        sessions,
        device_category="coalesce(device_category, 'unknown')",
        hit_band=case_when(band_cases, f"{lower_bounds[-1]}+"),
    )
    dimensions = ["device_category", "hit_band"]
    measures = ("transaction_count", "bounces", "pageviews", "hits", "time_on_site")
    base_aggregates = checkpoint(
        binned.groupBy(*dimensions).agg(
            *aliased_columns(
                sessions="count(*)", **{name: f"sum({name})" for name in measures}
            )
        )
    )
    grouped = expand_cube_totals(base_aggregates, dimensions).groupBy(*dimensions)
    totals = grouped.agg(
        *aliased_columns(**{name: f"sum({name})" for name in ("sessions", *measures)})
    )
    return totals.select(
        *dimensions,
        *aliased_columns(
            sessions="sessions",
            session_share=F.col("sessions")
            / base_aggregates.agg(F.sum("sessions")).scalar(),
            transaction_count="transaction_count",
            bounce_rate="bounces / sessions",
            mean_pageviews="pageviews / sessions",
            mean_hits="hits / sessions",
            mean_time_on_site="time_on_site / sessions",
        ),
    )


def estimate_reach(sessions: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Estimate distinct visitors and buyers by channel and month, with subtotals and a grand total.

    Only per-group HyperLogLog sketches are shuffled, never visitor IDs. Totals merge the sketches
    of their groups, so each visitor is counted once.
    """
    dimensions = ["channel", "visit_month"]
    sketch_expr = f"hll_sketch_agg(xxhash64(visitor_id), {precision:d})"
    group_sketches = (
        with_channel_and_month(sessions)
        .groupBy(*dimensions)
        .agg(
            *aliased_columns(
                n="count(*)",
                seen=sketch_expr,
                bought=f"{sketch_expr} FILTER (WHERE revenue > 0)",
            )
        )
    )
    merged_sketches = (
        expand_cube_totals(group_sketches, dimensions)
        .groupBy(*dimensions)
        .agg(
            *aliased_columns(
                sessions="sum(n)",
                seen="hll_union_agg(seen)",
                bought="hll_union_agg(bought)",
            )
        )
    )
    # The estimate of an unmerged sketch depends on insertion order. Union each sketch with itself
    # so that the estimate depends only on the set of IDs.
    return with_expr_columns(
        merged_sketches,
        visitors="hll_sketch_estimate(hll_union(seen, seen))",
        buyers="hll_sketch_estimate(hll_union(bought, bought))",
    ).drop("seen", "bought")
