"""Inter-purchase times and churn labels.

A purchase is a distinct session start time at which a visitor had revenue. A buyer has churned
once the time since their last purchase exceeds the churn threshold (``lapse``). Days are whole
elapsed 24-hour periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.dates import elapsed_days, utc_date
from clickvalue.functions.expressions import (
    ColumnOrName,
    as_column,
    flag,
    aliased_columns,
)
from clickvalue.operators.folds import FOLD_KEYS, Folds
from clickvalue.operators.ordering import (
    build_percentile_map,
    summarize_value_counts,
    value_counts,
)
from clickvalue.operators.reshape import with_expr_columns
from clickvalue.sources.workspace import checkpoint

# The churn threshold is this many standard deviations above the mean inter-purchase gap.
LAPSE_DEVIATIONS = 2


def latest_session_time(sessions: DataFrame) -> Column:
    """Return the latest session start time, used as the reference time for recency."""
    return sessions.agg(F.max("start_time")).scalar()


def has_lapsed(inactive_days: ColumnOrName, lapse: float | None) -> Column:
    """Return 1 if ``inactive_days`` exceeds ``lapse``, else 0; always 0 if ``lapse`` is ``None``."""
    return flag(as_column(inactive_days) > F.lit(lapse))


def inter_purchase_times(sessions: DataFrame) -> DataFrame:
    """Return each repeat purchase with the days since the visitor's previous purchase.

    To avoid a window over all of a visitor's purchases, gaps are first computed within each day.
    Each day's first purchase is then paired with the last purchase of the previous purchase day.
    """
    purchases = (
        sessions.filter("revenue > 0")
        .select(
            "visitor_id",
            *aliased_columns(purchase_time="start_time", day=utc_date("start_time")),
        )
        .distinct()
    )
    day_partition = "PARTITION BY visitor_id, day"
    lagged_purchases = with_expr_columns(
        purchases,
        previous_time=f"lag(purchase_time) OVER ({day_partition} ORDER BY purchase_time)",
        closing_time=f"max(purchase_time) OVER ({day_partition})",
    )
    first_daily_purchases = with_expr_columns(
        lagged_purchases.filter("previous_time IS NULL"),
        previous_time="lag(closing_time) OVER (PARTITION BY visitor_id ORDER BY day)",
    )
    gaps = lagged_purchases.unionByName(first_daily_purchases).filter(
        "previous_time IS NOT NULL"
    )
    gap_days = elapsed_days("previous_time", "purchase_time")
    return gaps.select(
        "visitor_id", "purchase_time", "previous_time", gap_days.alias("gap_days")
    )


def lapse_days(sessions: DataFrame) -> float | None:
    """Return the churn threshold in days, or ``None`` if there are fewer than two purchase gaps."""
    threshold_expr = f"avg(gap_days) + {LAPSE_DEVIATIONS} * stddev_samp(gap_days)"
    return inter_purchase_times(sessions).selectExpr(threshold_expr).first()[0]


def compute_churn_threshold(gaps: DataFrame) -> DataFrame:
    """Return one row with the churn threshold and summary statistics of ``inter_purchase_times``."""
    gaps = checkpoint(gaps.select("visitor_id", "gap_days"))
    percentiles = build_percentile_map([50, 75, 90, 95, 99])
    return summarize_value_counts(
        value_counts(gaps, value="gap_days"), percentiles=percentiles
    ).select(
        *aliased_columns(
            gaps="n",
            repeat_buyers=gaps.agg(F.count_distinct("visitor_id")).scalar(),
            mean_days="mean",
            std_days="std",
            lapse_days=f"mean + {LAPSE_DEVIATIONS} * std",
        ),
        *percentiles,
    )


def churn_labels(sessions: DataFrame, folds: Folds, lapse: float | None) -> DataFrame:
    """Label each feature-window buyer's churn status at the end of the feature and target windows."""
    buyers = (
        folds.all_sessions(sessions.filter("revenue > 0"))
        .groupBy(*FOLD_KEYS)
        .agg(
            *aliased_columns(
                **folds.bounds(),
                last_purchase_in_feature="max(start_time) FILTER (WHERE NOT in_target)",
                last_purchase_in_target="max(start_time) FILTER (WHERE in_target)",
            )
        )
        .filter("last_purchase_in_feature IS NOT NULL")
    )
    last_purchase = F.coalesce("last_purchase_in_target", "last_purchase_in_feature")
    return with_expr_columns(
        buyers,
        recency_past=elapsed_days("last_purchase_in_feature", "feature_end"),
        is_churn_past=has_lapsed("recency_past", lapse),
        purchased_in_target="if(last_purchase_in_target IS NULL, 0, 1)",
        recency_days=elapsed_days(last_purchase, "target_end"),
        churn=has_lapsed("recency_days", lapse),
    )


def summarize_churn(labels: DataFrame) -> DataFrame:
    """Aggregate buyer counts, churn rate and mean recency per fold."""
    return labels.groupBy("fold", "feature_start", "target_end").agg(
        *aliased_columns(
            buyers="count(*)",
            churners="sum(churn)",
            repurchasers="sum(purchased_in_target)",
            churn_rate="avg(churn)",
            mean_recency_days="avg(recency_days)",
        )
    )


def compute_buyer_churn(sessions: DataFrame, lapse: float | None) -> DataFrame:
    """Compute each buyer's purchase frequency and churn status as of the latest session."""
    buyers = (
        sessions.filter("revenue > 0")
        .groupBy("visitor_id")
        .agg(
            *aliased_columns(
                first_purchase="min(start_time)",
                last_purchase="max(start_time)",
                purchases="count(DISTINCT start_time)",
                purchase_revenue="sum(revenue)",
            )
        )
    )
    return with_expr_columns(
        buyers,
        recency_days=elapsed_days("last_purchase", latest_session_time(sessions)),
        lifetime_days=elapsed_days("first_purchase", "last_purchase"),
        mean_gap_days="try_divide(lifetime_days, purchases - 1)",
        monthly_frequency="coalesce(try_divide(purchases, lifetime_days / 30), 0)",
        churned=has_lapsed("recency_days", lapse),
    )
