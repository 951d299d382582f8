"""Cluster profiling, segment naming, and comparison of historical segments with predicted value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import case_when, aliased_columns
from clickvalue.functions.money import expected_usd
from clickvalue.operators.lrfm import MAIN_SEGMENT
from clickvalue.operators.ordering import summarize_value_counts
from clickvalue.operators.reshape import (
    with_expr_columns,
    melt,
    select_columns,
    expand_cube_totals,
    with_shares,
)
from clickvalue.operators.scoring import SCORE_COLUMNS
from clickvalue.schemas import ADVICE_COLUMNS, get_existing_columns

CLUSTER_KEYS = ["buyer_flag", "cluster_id"]

# Single-letter aliases that the segment rules use for a cluster's median scores.
MEDIAN_SCORE_ALIASES = {
    "r": "recency_score",
    "f": "frequency_score",
    "m": "monetary_score",
    "l": "lifetime_score",
    "e": "engagement_score",
    "b": "bounces_mean_score",
    "q": "quality_mean_score",
    "d": "funnel_depth_score",
    "h": "hibernation_flag_score",
}

_OVER_INDEXES_ON_REVENUE = "revenue_share > customer_share"

# Segment names mapped to SQL predicates on the cluster profile; the first match wins.
BUYER_SEGMENT_RULES = {
    "High-Value Engaged Buyers": f"{_OVER_INDEXES_ON_REVENUE} AND f >= 4 AND m >= 4 AND l >= 3 AND e >= 3",
    "High-Value Buyers with Friction": f"{_OVER_INDEXES_ON_REVENUE} AND least(f, m, e) >= 3 AND least(b, q) <= 2",
    "Recent Quality Buyers": "r >= 4 AND f <= 2 AND l <= 2 AND b >= 4 AND least(m, q, d) >= 3",
    "Recent Occasional Buyers": "r >= 4 AND f <= 2 AND m >= 3",
    "At-Risk Low-Activity Buyers": "greatest(r, f, l, e) <= 2 AND m >= 3",
    "At-Risk High-Value Buyers": "r <= 2 AND m >= 4 AND greatest(f, l) >= 3",
    "Engaged Low-Spend Buyers": "e >= 4 AND d >= 3 AND m <= 3",
    "New Low-Value Buyers": "r >= 4 AND greatest(f, l, m) <= 2",
    "Loyal Buyers": "least(f, m, l, e) >= 3",
    "Regular Buyers": "true",
}
NON_BUYER_SEGMENT_RULES = {
    "Hot Prospects": "least(r, e, b, q, d) >= 4",
    "Warm Prospects": "r >= 4 AND greatest(e, d, q) >= 3",
    "New Low-Intent Visitors": "r >= 4 AND greatest(e, d, q) <= 2",
    "Dormant Engaged Non-Buyers": "r <= 2 AND e >= 3 AND b >= 4 AND d >= 3",
    "Dormant High-Quality Researchers": "r <= 2 AND q >= 4 AND d >= 3",
    "Browsers with Friction": "e >= 4 AND least(b, d) <= 2",
    "Dormant Low-Intent Non-Buyers": "greatest(r, e, d, q) <= 2",
    "Persistent Non-Buyers": "greatest(f, l) >= 3",
    "General Non-Buyers": "true",
}


def profile_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, median scores, and visitor and revenue shares within ``buyer_flag``."""
    # An exact median is cheap here: it keeps one counter per distinct value, and a score has five.
    median_exprs = {
        name: f"median({name})"
        for name in get_existing_columns(clustered_df, SCORE_COLUMNS)
    }
    clusters_df = clustered_df.groupBy(*CLUSTER_KEYS).agg(
        *aliased_columns(customers="count(*)", revenue="sum(monetary)", **median_exprs)
    )
    window_clause = "OVER (PARTITION BY buyer_flag)"
    return with_expr_columns(
        clusters_df,
        customer_share=f"customers / sum(customers) {window_clause}",
        revenue_share=f"try_divide(revenue, sum(revenue) {window_clause})",
    )


def compute_feature_separation(profiles_df: DataFrame) -> DataFrame:
    """Compute the spread of the ``profile_clusters`` medians per ``buyer_flag`` and score."""
    medians_df = melt(
        profiles_df,
        get_existing_columns(profiles_df, SCORE_COLUMNS),
        ["buyer_flag"],
        name="score_name",
    )
    return (
        medians_df.filter("value IS NOT NULL")
        .groupBy("buyer_flag", "score_name")
        .agg(
            *aliased_columns(
                clusters="CAST(count(*) AS int)",
                median_min="min(value)",
                median_max="max(value)",
                median_range="max(value) - min(value)",
                distinct_medians="CAST(count(DISTINCT value) AS int)",
            )
        )
    )


def assign_segment_names(
    profiles_df: DataFrame,
    buyer_rules: Mapping[str, str] = BUYER_SEGMENT_RULES,
    non_buyer_rules: Mapping[str, str] = NON_BUYER_SEGMENT_RULES,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the median score aliases, ``final_cluster`` code and ``segment_name`` to each profile.

    The name depends only on the profile, unless ``overrides`` maps its cluster code to a name.
    """
    aliased_df = with_expr_columns(
        profiles_df,
        **MEDIAN_SCORE_ALIASES,
        main_segment=MAIN_SEGMENT,
        final_cluster="concat(if(buyer_flag = 1, 'Buyer_', 'NonBuyer_'), cluster_id)",
    )
    rules = [
        *(
            (F.col("final_cluster") == code, name)
            for code, name in (overrides or {}).items()
        ),
        *((f"buyer_flag = 1 AND ({rule})", name) for name, rule in buyer_rules.items()),
        *(
            (f"buyer_flag = 0 AND ({rule})", name)
            for name, rule in non_buyer_rules.items()
        ),
    ]
    return aliased_df.withColumn("segment_name", case_when(rules))


def build_segment_table(
    clustered_df: DataFrame,
    segments_df: DataFrame,
    playbook_df: DataFrame | None = None,
) -> DataFrame:
    """Join each visitor to their cluster code, segment name and optional playbook recommendations.

    ``segments_df`` is the output of ``assign_segment_names``. It has one row per cluster, so it is
    safe to broadcast, and the playbook is joined to it rather than to the visitors.
    """
    labels_df = select_columns(
        segments_df, *CLUSTER_KEYS, "main_segment", "final_cluster", "segment_name"
    )
    if playbook_df is not None:
        labels_df = labels_df.join(
            select_columns(playbook_df, "segment_name", *ADVICE_COLUMNS),
            "segment_name",
            "left",
        )
    return clustered_df.join(F.broadcast(labels_df), CLUSTER_KEYS)


def with_predicted_value(scored_df: DataFrame) -> DataFrame:
    """Add ``final_score`` and ``expected_revenue_usd`` from the two-stage model's predictions."""
    return with_expr_columns(
        scored_df,
        final_score="p_buy * e_revenue",
        expected_revenue_usd=expected_usd("p_buy", "e_revenue"),
    )


def tag_visitor_type(
    current_df: DataFrame, history_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Tag visitors as ``Returning`` if their ID appears in ``history_df``, otherwise as ``New``.

    ``columns`` are joined in from the history, taking each column's maximum for duplicate IDs.
    """
    returning_df = history_df.groupBy("visitor_id").agg(
        *aliased_columns(visitor_type="'Returning'"),
        *[F.max(name).alias(name) for name in columns],
    )
    return current_df.join(returning_df, "visitor_id", "left").fillna(
        {"visitor_type": "New"}
    )


def join_segment_labels(history_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    """Inner join the inputs on ``visitor_id``, prefixing other columns with ``hist_`` and ``pred_``."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(name if name == "visitor_id" else prefix + name for name in df.columns)
        )

    return prefix_columns(history_df, "hist_").join(
        prefix_columns(predicted_df, "pred_"), "visitor_id"
    )


def compare_segments(history_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    """Count visitors by historical ``segment_name`` and predicted ``tier``, including cube totals.

    A null label is reported as ``unassigned``, and a visitor missing from one input as ``absent``.
    """
    dimensions = ["segment_name", "tier"]
    segments_df = history_df.selectExpr(
        "visitor_id", "coalesce(segment_name, 'unassigned') AS segment_name"
    )
    tiers_df = predicted_df.selectExpr(
        "visitor_id", "coalesce(tier, 'unassigned') AS tier"
    )
    counts_df = (
        segments_df.join(tiers_df, "visitor_id", "full")
        .groupBy(*dimensions)
        .agg(*aliased_columns(n="count(*)"))
    )
    count_exprs = {
        "visitors": "n",
        "in_both": "if(segment_name IS NOT NULL AND tier IS NOT NULL, n, 0)",
        "only_audience": "if(tier IS NULL, n, 0)",
        "only_scores": "if(segment_name IS NULL, n, 0)",
    }
    expanded_df = expand_cube_totals(
        with_expr_columns(counts_df, **count_exprs).fillna("absent", dimensions),
        dimensions,
    )
    return expanded_df.groupBy(*dimensions).agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_exprs})
    )


def summarize_value_by_segment(tagged_df: DataFrame, by: str = "tier") -> DataFrame:
    """Summarize predicted value and visitor mix per group of scored visitors with a ``visitor_type``."""
    exprs_to_average = {
        "mean_p_buy": "p_buy",
        "share_new": "if(visitor_type = 'New', 1, 0)",
        "share_purchased": "has_purchased",
        "share_hibernating": "hibernation_flag",
    }
    counts_df = (
        tagged_df.dropna(subset=by)
        .groupBy(by, expected_usd("p_buy", "e_revenue").alias("value"))
        .agg(
            *aliased_columns(
                n="count(*)",
                **{name: f"sum({expr})" for name, expr in exprs_to_average.items()},
            )
        )
    )
    mean_exprs = {name: f"sum({name}) / sum(n)" for name in exprs_to_average}
    summary_df = summarize_value_counts(
        counts_df, [by], {"median_usd": 0.5}, total_usd="sum(n * value)", **mean_exprs
    )
    shares_df = with_expr_columns(
        with_shares(summary_df, revenue_share="total_usd"),
        visitors="n",
        mean_usd="mean",
    )
    revenue_columns = ("total_usd", "mean_usd", "median_usd", "revenue_share")
    return select_columns(
        shares_df,
        by,
        "visitors",
        "mean_p_buy",
        *revenue_columns,
        *list(exprs_to_average)[1:],
    )
