"""Purchase funnel drop-off metrics and profit estimates for conversion uplifts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.experiments import unpooled_sample_size
from clickvalue.functions.expressions import aliased_columns, quoted
from clickvalue.operators.reshape import (
    with_expr_columns,
    select_columns,
    expand_cube_totals,
    with_scenarios,
)

FUNNEL_STEPS = ("click", "product_view", "add_to_cart", "checkout", "purchase")
TEST_DURATION_DAYS = (14, 28, 42, 56, 84)

# Assumptions for a project that raises the view-to-cart rate: the uplift in basis points, the
# relative decline in conversion for the extra carts, the project cost and the gross margin.
PROFIT_SCENARIOS = {
    "uplift_bp": (25, 260),
    "decline_pct": (0, 50),
    "cost_usd": (100, 250, 500, 1000, 2500, 5000, 10000),
    "margin_pct": (10, 20, 30, 40, 50, 60),
}


def compute_funnel_dropoff(
    funnel_df: DataFrame,
    group_columns: Sequence[str] = (),
    steps: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Compute sessions, reach and drop-off per step, by ``group_columns`` and with cube totals.

    Steps are counted independently, so drop-off can be negative when sessions skip a step.
    """
    step_aggs = {f"has_{step}": f"sum({quoted(f'has_{step}')})" for step in steps}
    filled_df = with_expr_columns(
        funnel_df,
        **{name: f"coalesce({quoted(name)}, 'unknown')" for name in group_columns},
    )
    group_counts_df = filled_df.groupBy(*group_columns).agg(
        *aliased_columns(group_sessions="count(*)", **step_aggs)
    )
    cube_groups = expand_cube_totals(group_counts_df, group_columns).groupBy(
        *group_columns
    )
    totals_df = cube_groups.agg(
        *aliased_columns(group_sessions="sum(group_sessions)", **step_aggs)
    )
    steps_df = totals_df.select(
        *group_columns,
        "group_sessions",
        F.array(*step_aggs).alias("reached"),
        F.posexplode(F.lit(list(steps))).alias("index", "step_name"),
    )
    rates_df = with_expr_columns(
        steps_df,
        step="index + 1",
        sessions="reached[index]",
        reach="try_divide(sessions, group_sessions)",
        dropoff="1 - try_divide(get(reached, step), sessions)",
    )
    return select_columns(
        rates_df,
        *group_columns,
        "step",
        "step_name",
        "sessions",
        "group_sessions",
        "reach",
        "dropoff",
    )


def compute_funnel_baseline(funnel_df: DataFrame) -> DataFrame:
    """Return one row of conversion rates and average order value for product view sessions.

    ``calendar_days`` is the length of the period that the sessions cover.
    """
    viewed = "has_product_view = 1"
    counts_df = funnel_df.agg(
        *aliased_columns(
            view_sessions=f"count_if({viewed})",
            view_cart_sessions=f"count_if({viewed} AND has_add_to_cart = 1)",
            view_purchase_sessions=f"count_if({viewed} AND has_purchase = 1)",
            view_cart_purchase_sessions=(
                f"count_if({viewed} AND has_add_to_cart = 1 AND has_purchase = 1)"
            ),
            _revenue=f"sum(revenue) FILTER (WHERE {viewed} AND has_purchase = 1)",
            calendar_days="datediff(max(visit_date), min(visit_date)) + 1",
        )
    )
    return with_expr_columns(
        counts_df,
        view_to_cart_rate="try_divide(view_cart_sessions, view_sessions)",
        cart_to_purchase_rate="try_divide(view_cart_purchase_sessions, view_cart_sessions)",
        revenue_usd="coalesce(_revenue, 0) / 1e6",
        aov_usd="try_divide(revenue_usd, view_purchase_sessions)",
    ).drop("_revenue")


def compute_min_detectable_uplift(
    funnel_df: DataFrame, durations: Sequence[int] = TEST_DURATION_DAYS
) -> DataFrame:
    """Compute the minimum detectable view-to-cart uplift per test duration, given the traffic.

    Candidate uplifts are evaluated in steps of 0.1 percentage points.
    """
    candidates_df = with_expr_columns(
        with_scenarios(
            compute_funnel_baseline(funnel_df), {"duration_days": durations}
        ),
        tenths="explode(sequence(1, 1000))",
    )
    sample_sizes_df = with_expr_columns(
        candidates_df,
        available_per_group="view_sessions / calendar_days * duration_days / 2",
        uplift_points="tenths / 10",
        target_rate="view_to_cart_rate + tenths / 1000",
        needed_per_group=unpooled_sample_size("view_to_cart_rate", "target_rate"),
    )
    min_expr = """min(struct(uplift_points, needed_per_group, target_rate))
                  FILTER (WHERE needed_per_group <= available_per_group)"""
    min_uplift_df = sample_sizes_df.groupBy("duration_days", "available_per_group").agg(
        *aliased_columns(smallest=min_expr)
    )
    return min_uplift_df.select("duration_days", "available_per_group", "smallest.*")


def estimate_funnel_profit(
    funnel_df: DataFrame, scenarios: Mapping[str, Sequence[float]] = PROFIT_SCENARIOS
) -> DataFrame:
    """Estimate the profit and ROMI of a view-to-cart uplift for every combination of assumptions."""
    outcome_exprs = {
        "extra_purchases": (
            "view_sessions * uplift_bp / 10000 * cart_to_purchase_rate * (1 - decline_pct / 100)"
        ),
        "profit_usd": "extra_purchases * aov_usd * margin_pct / 100 - cost_usd",
        "romi": "try_divide(profit_usd, cost_usd)",
        "is_profitable": "profit_usd > 0",
    }
    scenarios_df = with_scenarios(compute_funnel_baseline(funnel_df), scenarios)
    return select_columns(
        with_expr_columns(scenarios_df, **outcome_exprs), *scenarios, *outcome_exprs
    )


def compute_product_page_metrics(visits_df: DataFrame) -> DataFrame:
    """Compute add-to-cart rate, checkout success rate and view time for each viewed product.

    Takes the output of ``hits.product_visits``. Sessions are counted regardless of step order.
    """
    products_df = visits_df.selectExpr("inline(products)")
    viewed, added, checked_out, purchased = (
        f"array_contains(actions, {code})" for code in (2, 3, 5, 6)
    )
    cart_count = f"count_if({viewed} AND {added})"
    purchase_count = f"count_if({checked_out} AND {purchased})"
    total_view_seconds = (
        "sum(aggregate(view_times, 0D, (total, time) -> total + time)) / 1000"
    )
    metrics = aliased_columns(
        view_sessions=f"count_if({viewed})",
        view_cart_sessions=cart_count,
        add_to_cart_rate=f"try_divide({cart_count}, count_if({viewed}))",
        checkout_sessions=f"count_if({checked_out})",
        checkout_purchase_sessions=purchase_count,
        checkout_success_rate=f"try_divide({purchase_count}, count_if({checked_out}))",
        timed_views="sum(size(view_times))",
        mean_view_seconds=f"try_divide({total_view_seconds}, sum(size(view_times)))",
    )
    return products_df.groupBy("product_name").agg(*metrics).filter("view_sessions > 0")
