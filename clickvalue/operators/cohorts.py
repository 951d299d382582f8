"""Visitor reports: cohorts, retention, engagement and revenue concentration.

Sessions are always partially aggregated before being partitioned by visitor. This avoids skew:
a visitor with a large share of all sessions contributes only a few summary rows to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.dates import elapsed_days, format_month, utc_date, utc_month
from clickvalue.functions.expressions import case_when, aliased_columns, quoted
from clickvalue.functions.money import log_revenue
from clickvalue.operators.churn import has_lapsed, latest_session_time
from clickvalue.operators.flatten import with_canonical_columns
from clickvalue.operators.gathering import task_count
from clickvalue.operators.ordering import with_running_totals, value_counts
from clickvalue.operators.reshape import (
    with_expr_columns,
    melt,
    expand_cube_totals,
    with_scenarios,
)
from clickvalue.operators.traffic import with_channel_and_month

# Exclusive upper bounds of the bins for total hits per visitor.
HIT_BIN_EDGES = (5, 10, 30, 50, 100)


def aggregate_visitor_totals(sessions: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count sessions and sum each measure per visitor."""
    sum_exprs = {name: f"sum({quoted(name)})" for name in measures}
    return sessions.groupBy("visitor_id").agg(
        *aliased_columns(sessions="count(*)", **sum_exprs)
    )


def user_cohort_rfm(sessions: DataFrame) -> DataFrame:
    """Compute cohort, lifetime, retention and RFM (recency, frequency, monetary) per visitor."""
    sessions = with_canonical_columns(sessions)
    visitors = sessions.groupBy("visitor_id").agg(
        *aliased_columns(
            first_time="min(start_time)",
            last_time="max(start_time)",
            cohort_month=utc_month(F.min("start_time")),
            last_active_month=utc_month(F.max("start_time")),
            frequency=(
                "count(DISTINCT visit_id)"
                if "visit_id" in sessions.columns
                else "count(*)"
            ),
            monetary="sum(revenue)",
            purchase_sessions="count_if(revenue > 0)",
        )
    )
    return with_expr_columns(
        visitors,
        lifetime_days=elapsed_days("first_time", "last_time"),
        recency_days=elapsed_days("last_time", latest_session_time(sessions)),
        retained_7d="if(lifetime_days >= 7, 1, 0)",
        retained_30d="if(lifetime_days >= 30, 1, 0)",
        is_returning="if(frequency > 1, 1, 0)",
        is_buyer="if(monetary > 0, 1, 0)",
        log_revenue=log_revenue("monetary"),
        conversion_rate="try_divide(purchase_sessions, frequency)",
        avg_order_value="coalesce(try_divide(monetary, purchase_sessions), 0)",
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by UTC month of first visit."""
    monthly_activity = sessions.groupBy(
        "visitor_id", F.trunc(utc_date("start_time"), "month").alias("month")
    ).agg(*aliased_columns(revenue="sum(revenue)"))
    cohort_activity = (
        with_expr_columns(
            monthly_activity, cohort="min(month) OVER (PARTITION BY visitor_id)"
        )
        .groupBy("cohort", "month")
        .agg(*aliased_columns(active_visitors="count(*)", revenue="sum(revenue)"))
    )
    cohorts = with_expr_columns(
        cohort_activity, cohort_size="max(active_visitors) OVER (PARTITION BY cohort)"
    )
    return cohorts.select(
        *aliased_columns(
            cohort_month=format_month("cohort"),
            months_since="12 * (year(month) - year(cohort)) + month(month) - month(cohort)",
            cohort_size="cohort_size",
            active_visitors="active_visitors",
            retention="active_visitors / cohort_size",
            revenue="revenue",
        )
    )


def compute_retention_by_attribute(
    sessions: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute retention metrics grouped by each attribute's value in the visitor's first session."""
    first_touch_exprs = {
        name: f"min(struct(start_time, visit_id, coalesce({quoted(name)}, 'unknown') AS v)).v"
        for name in attributes
    }
    visitors = sessions.groupBy("visitor_id").agg(
        *aliased_columns(
            returned="min(visit_id) != max(visit_id)",
            lifetime=elapsed_days(F.min("start_time"), F.max("start_time")),
            **first_touch_exprs,
        )
    )
    first_touches = melt(
        visitors, attributes, ["returned", "lifetime"], "attribute", "category"
    )
    return first_touches.groupBy("attribute", "category").agg(
        *aliased_columns(
            visitors="count(*)",
            returning_rate="count_if(returned) / count(*)",
            retention_30d="count_if(lifetime >= 30) / count(*)",
            mean_lifetime_days="avg(lifetime)",
        )
    )


def compute_kpi_overview(
    sessions: DataFrame, churn_threshold_days: float | None
) -> DataFrame:
    """Compute revenue, visitor and churn KPIs by channel and month, with subtotals and a total.

    Each visitor's returning and churn status is determined from the whole table.
    """
    dimensions = ["channel", "visit_month"]
    sum_exprs = {
        name: f"sum({name})" for name in ("sessions", "transaction_count", "revenue")
    }
    visitor_activity = (
        with_expr_columns(with_channel_and_month(sessions), sessions="1")
        .groupBy("visitor_id", *dimensions)
        .agg(
            *aliased_columns(
                **sum_exprs,
                lowest_visit="min(visit_id)",
                highest_visit="max(visit_id)",
                bought_at="max(start_time) FILTER (WHERE revenue > 0)",
            )
        )
    )
    visitor_window = "OVER (PARTITION BY visitor_id)"
    # Set the partition count explicitly, or Spark would size tasks before the cube multiplies rows.
    labeled_activity = with_expr_columns(
        visitor_activity.repartition(task_count(sessions), "visitor_id"),
        returned=f"min(lowest_visit) {visitor_window} != max(highest_visit) {visitor_window}",
        last_purchase=f"max(bought_at) {visitor_window}",
    ).withColumn(
        "churned",
        has_lapsed(
            elapsed_days("last_purchase", latest_session_time(sessions)),
            churn_threshold_days,
        ),
    )
    visitor_cube = (
        expand_cube_totals(labeled_activity, dimensions)
        .groupBy("visitor_id", "returned", "churned", *dimensions)
        .agg(*aliased_columns(**sum_exprs, bought="count(bought_at) > 0"))
    )
    return visitor_cube.groupBy(*dimensions).agg(
        *aliased_columns(
            sessions="sum(sessions)",
            transaction_count="sum(transaction_count)",
            revenue_usd="sum(revenue) / 1e6",
            visitors="count(*)",
            buyers="count_if(bought)",
            returning_share="count_if(returned) / count(*)",
            new_share="count_if(NOT returned) / count(*)",
            churn_rate="try_divide(count_if(bought AND churned = 1), count_if(bought))",
        )
    )


def revenue_concentration(
    sessions: DataFrame, percents: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute the revenue share of the top ``floor(buyers * percent / 100) + 1`` buyers."""
    buyers = aggregate_visitor_totals(sessions, ["revenue"]).filter("revenue > 0")
    cumulative_counts = with_running_totals(
        value_counts(buyers, value="revenue"), [], [F.desc("value")], ["n"]
    )
    top_buyer_counts = with_expr_columns(
        with_scenarios(cumulative_counts, {"top_pct": percents}),
        taken="greatest(least(n_total * top_pct DIV 100 + 1 - n_before, n), 0)",
    )
    return top_buyer_counts.groupBy("top_pct").agg(
        *aliased_columns(
            buyers="sum(n)",
            top_buyers="sum(taken)",
            top_revenue="sum(taken * value)",
            cutoff_revenue="min(value) FILTER (WHERE taken > 0)",
            revenue_share="sum(taken * value) / sum(n * value)",
        )
    )


def _capped_label_expr(measure: str, cap: int) -> str:
    return f"if({measure} > {cap:d}, '{cap}+', CAST({measure} AS string))"


def bin_visitors_by_session_count(sessions: DataFrame, cap: int = 5) -> DataFrame:
    """Count visitors by number of sessions, with one overflow bin for counts above ``cap``."""
    bins = aggregate_visitor_totals(sessions, []).groupBy(
        *aliased_columns(bin=_capped_label_expr("sessions", cap))
    )
    return bins.agg(*aliased_columns(visitors="count(*)"))


def bin_visitors_by_engagement(
    sessions: DataFrame, hit_edges: Sequence[int] = HIT_BIN_EDGES
) -> DataFrame:
    """Count visitors per bin of total sessions, hits, bounces, pageviews and new visits."""
    hit_bins = [
        (f"hits < {end:d}", f"{start}-{end}")
        for start, end in zip([1, *hit_edges], hit_edges)
    ]
    bin_exprs = {
        "sessions": _capped_label_expr("sessions", 5),
        "hits": case_when(hit_bins, f"{hit_edges[-1]}+"),
        "bounces": _capped_label_expr("bounces", 5),
        "pageviews": _capped_label_expr("pageviews", 50),
        "new_visits": "CAST(new_visits AS string)",
    }
    visitors = aggregate_visitor_totals(
        sessions, ["hits", "bounces", "pageviews", "new_visits"]
    )
    binned_df = melt(
        visitors.select(*aliased_columns(**bin_exprs)), list(bin_exprs), value="bin"
    )
    return binned_df.groupBy("measure", "bin").agg(
        *aliased_columns(visitors="count(*)")
    )
