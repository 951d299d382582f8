"""Per-visitor features over an observation window.

``keys`` are the grouping columns: the visitor id, or fold and visitor id to compute all folds in
one plan. Sessions must have a ``visit_date``. Each feature family is a set of aggregates, so any
number of families can share a single ``groupBy``, where map-side partial aggregation limits skew
from very active visitors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.dates import utc_hour
from clickvalue.functions.expressions import aliased_columns
from clickvalue.functions.lifetime import (
    RepeatModel,
    SpendModel,
    expected_monetary,
    expected_purchases,
    p_alive,
)
from clickvalue.operators.baseline import MAX_LEVELS, latest, latest_level
from clickvalue.operators.churn import LAPSE_DEVIATIONS, has_lapsed
from clickvalue.operators.diversity import (
    DIVERSITY_ATTRIBUTES,
    DIVERSITY_FEATURES,
    build_common_count_exprs,
    get_common_values,
    with_diversity_features,
)
from clickvalue.operators.encoding import CategoryEncoder
from clickvalue.operators.reshape import with_expr_columns, select_columns
from clickvalue.sources.workspace import checkpoint

VISITOR_KEYS = ("visitor_id",)

# Velocity features compare activity in the last 30 days with the preceding 60 days.
RECENT_DAYS = 30
PRIOR_DAYS = 90

PURCHASE_HORIZON_DAYS = 92

ACTIVITY_AGGS = {
    "sessions": "count(*)",
    "visit_number_max": "max(visit_number)",
    "hits_sum": "sum(hits)",
    "funnel_depth": "sum(hits) / count(*)",
    "pageviews_sum": "sum(pageviews)",
    "pageviews_mean": "sum(pageviews) / count(*)",
    "time_on_site_sum": "sum(time_on_site)",
    "time_on_site_mean": "sum(time_on_site) / count(*)",
    "bounces_mean": "sum(bounces) / count(*)",
    "quality_mean": "sum(quality) / count(*)",
    "quality_max": "max(quality)",
    "revenue_sum": "sum(revenue)",
    "revenue_mean": "sum(revenue) / count(*)",
    "revenue_max": "max(revenue)",
    "transaction_count_sum": "sum(transaction_count)",
    "is_mobile_mean": "avg(CAST(is_mobile AS int))",
}

TIME_SHARE_AGGS = {
    "pct_weekend": "count_if(weekday(visit_date) >= 5) / count(*)",
    "pct_evening": "count_if(visit_hour >= 20) / count(*)",
}

INTERACTION_AGGS = {
    "has_purchased": "if(sum(revenue) > 0, 1, 0)",
    "interaction_hits_visits": "log1p(CAST(sum(hits) AS double) * max(visit_number))",
    "interaction_time_visits": "log1p(sum(time_on_site))",
    "pageviews_per_session": "sum(pageviews) / count(*)",
    "ratio_revenue_hits": "sum(revenue) / (sum(hits) + 1)",
    "is_returning_visitor": "if(max(visit_number) > 1, 1, 0)",
}

RECENCY_AGGS = {
    "recency_days": "min(days_ago)",
    "lifetime_days": "max(days_ago) - min(days_ago)",
    "days_since_purchase": "min(if(revenue > 0, days_ago, window_days + 1))",
}

VELOCITY_AGGS = {
    name: f"""(coalesce({agg_expr} FILTER (WHERE days_ago <= {RECENT_DAYS}), 0) + 1) / (coalesce(
        {agg_expr} FILTER (WHERE days_ago > {RECENT_DAYS} AND days_ago <= {PRIOR_DAYS}), 0) + 1)"""
    for name, agg_expr in {
        "vel_pageviews": "avg(pageviews)",
        "vel_hits": "avg(hits)",
        "vel_sessions": "count(*)",
    }.items()
}

# Aggregations applied to each attribute's target encodings across a visitor's sessions.
ENCODING_SUMMARIES = {
    "device_category": ("mean", "last"),
    "city": ("mean", "max"),
    "country": ("mean", "max"),
    "geo_region": ("mean",),
    "metro": ("mean",),
    "sub_continent": ("mean",),
    "channel": ("mean", "max", "last"),
    "medium": ("mean", "max", "last"),
    "source_name": ("mean", "max", "last"),
    "campaign": ("mean", "max"),
    "browser": ("mean", "last"),
    "operating_system": ("mean", "last"),
}
ENCODING_AGGS = {
    f"{name}_enc_{agg_func}": (
        latest(f"{name}_enc") if agg_func == "last" else f"{agg_func}({name}_enc)"
    )
    for name, agg_funcs in ENCODING_SUMMARIES.items()
    for agg_func in agg_funcs
}

LIFETIME_FEATURES = ("p_alive", "expected_purchases_92d", "expected_monetary")


class FeatureWindow(NamedTuple):
    """A lookback window for features, defined by its end date and length in days.

    ``end`` may depend on the grouping keys, as it does for folds.
    """

    end: Column
    days: int


def get_full_history_window(sessions: DataFrame, offset_days: int = 0) -> FeatureWindow:
    """Return the window spanning all visit dates, with its end moved ``offset_days`` later."""
    first_date, last_date = sessions.selectExpr(
        "min(visit_date)", "max(visit_date)"
    ).first()
    end_date = F.date_add(F.lit(last_date).cast("date"), offset_days)
    return FeatureWindow(end_date, (last_date - first_date).days if last_date else 0)


def aggregate_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    feature_aggs: Mapping[str, str],
    window: FeatureWindow | None = None,
) -> DataFrame:
    """Aggregate features per key. ``RECENCY_AGGS`` and ``VELOCITY_AGGS`` require a ``window``."""
    sessions = sessions.withColumn("visit_hour", utc_hour("start_time"))
    if window is not None:
        sessions = with_expr_columns(
            sessions,
            days_ago=F.datediff(window.end, "visit_date"),
            window_days=F.lit(window.days),
        )
    return sessions.groupBy(*keys).agg(*aliased_columns(**feature_aggs))


def build_activity_features(
    sessions: DataFrame, keys: Sequence[str] = VISITOR_KEYS
) -> DataFrame:
    """Build volume, engagement, spend, timing and interaction features."""
    return aggregate_sessions(
        sessions, keys, ACTIVITY_AGGS | TIME_SHARE_AGGS | INTERACTION_AGGS
    )


def build_encoded_features(
    sessions: DataFrame,
    encoder: CategoryEncoder,
    keys: Sequence[str] = VISITOR_KEYS,
    extra_aggs: Mapping[str, str] | None = None,
    window: FeatureWindow | None = None,
    prepartitioned: bool = False,
) -> DataFrame:
    """Build per-visitor target encoding aggregates and diversity features of grouped categories.

    A single hash aggregation computes these, the last-touch encodings and ``extra_aggs``. It falls
    back to sorting only if a last-touch attribute has hundreds of distinct encodings.
    ``prepartitioned`` is passed to ``left_join``.
    """
    extra_aggs = extra_aggs or {}
    common_values = get_common_values(encoder.encodings) | encoder.groups()
    last_touch_attributes = [
        name for name, agg_funcs in ENCODING_SUMMARIES.items() if "last" in agg_funcs
    ]
    last_touch_aggs = {
        f"{name}_enc_last": latest_level(f"{name}_enc", levels)
        for name, levels in encoder.levels(last_touch_attributes, MAX_LEVELS).items()
    }
    feature_aggs = {
        **ENCODING_AGGS,
        **last_touch_aggs,
        **build_common_count_exprs(common_values),
        **extra_aggs,
    }
    visitors = aggregate_sessions(
        encoder.target_encode(sessions), keys, feature_aggs, window
    )
    ungrouped_attributes = [
        name for name in DIVERSITY_ATTRIBUTES if name not in encoder.kept
    ]
    features = with_diversity_features(
        visitors, sessions, keys, common_values, ungrouped_attributes, prepartitioned
    )
    return select_columns(
        features, *keys, *ENCODING_AGGS, *DIVERSITY_FEATURES, *extra_aggs
    )


def compute_inactivity_threshold(
    visitors: DataFrame,
    lifetime_col: str = "lifetime_days",
    sessions_col: str = "sessions",
) -> float | None:
    """Compute the inactivity threshold in days from repeat visitors' mean gaps between sessions.

    Return ``None`` if there are fewer than two repeat visitors.
    """
    mean_gaps = visitors.filter(f"{sessions_col} > 1").selectExpr(
        f"{lifetime_col} / ({sessions_col} - 1) AS pace"
    )
    return mean_gaps.selectExpr(
        f"avg(pace) + {LAPSE_DEVIATIONS} * stddev_samp(pace)"
    ).first()[0]


def build_recency_velocity_features(sessions: DataFrame) -> DataFrame:
    """Build recency features, an inactivity flag and activity velocity features per visitor."""
    feature_aggs = (
        {"sessions": ACTIVITY_AGGS["sessions"]} | RECENCY_AGGS | VELOCITY_AGGS
    )
    visitors = checkpoint(
        aggregate_sessions(
            sessions, VISITOR_KEYS, feature_aggs, get_full_history_window(sessions)
        )
    )
    is_inactive = has_lapsed("recency_days", compute_inactivity_threshold(visitors))
    return visitors.select(
        *VISITOR_KEYS,
        *RECENCY_AGGS,
        is_inactive.alias("hibernation_flag"),
        *VELOCITY_AGGS,
    )


def summarize_purchases(
    sessions: DataFrame, end_date: Column, keys: Sequence[str] = VISITOR_KEYS
) -> DataFrame:
    """Compute each buyer's inputs to the lifetime value models, counting same-day purchases as one.

    The inputs are the number of repeat purchase days, the days from the first purchase to the last
    and to ``end_date``, and the mean spend per repeat purchase day.
    """
    purchases = sessions.filter("revenue > 0")
    daily_spend = purchases.groupBy(*keys, "visit_date").agg(
        *aliased_columns(spent="sum(revenue)")
    )
    return daily_spend.groupBy(*keys).agg(
        *aliased_columns(
            repeat_days="CAST(count(*) - 1 AS int)",
            span_days="datediff(max(visit_date), min(visit_date))",
            age_days=F.datediff(end_date, F.min("visit_date")),
            mean_repeat_value=(
                "coalesce(try_divide(sum(spent) - min_by(spent, visit_date), count(*) - 1), 0)"
            ),
        )
    )


def predict_lifetime_value(
    purchase_summary: DataFrame,
    repeat_model: RepeatModel | None,
    spend_model: SpendModel | None,
    keys: Sequence[str] = VISITOR_KEYS,
) -> DataFrame:
    """Score each buyer with the lifetime value models, using 0 where a model could not be fitted."""
    zero = F.lit(0.0)
    predictions = with_expr_columns(
        purchase_summary,
        p_alive=p_alive(repeat_model) if repeat_model else zero,
        expected_purchases_92d=(
            expected_purchases(repeat_model, PURCHASE_HORIZON_DAYS)
            if repeat_model
            else zero
        ),
        expected_monetary=expected_monetary(spend_model) if spend_model else zero,
    )
    return select_columns(predictions, *keys, *LIFETIME_FEATURES)
