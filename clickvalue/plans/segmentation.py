"""Jobs that score, cluster and segment visitors by historical behaviour or predicted value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickvalue.concurrency import run_concurrently
from clickvalue.functions.expressions import aliased_columns
from clickvalue.models import clustering
from clickvalue.operators import lrfm, scoring, segments
from clickvalue.operators.cleaning import clean_sessions
from clickvalue.operators.cluster_quality import grouping_quality
from clickvalue.operators.reshape import with_expr_columns, select_columns
from clickvalue.plans import inputs
from clickvalue.reporting import log_summary
from clickvalue.schemas import ADVICE_COLUMNS
from clickvalue.sources.csv_files import export_csv
from clickvalue.sources.tables import write_stage
from clickvalue.sources.workspace import checkpoint, new_scratch_path

SEGMENT_COLUMNS = (
    "visitor_id",
    "buyer_flag",
    "main_segment",
    "final_cluster",
    "segment_name",
    *ADVICE_COLUMNS,
    "recency",
    "frequency",
    "monetary",
    "lifetime",
    "engagement",
    "diversity",
)
# SQL expressions for the derived columns that dashboards show alongside the raw features.
DASHBOARD_FORMULAS = {
    "buyer_segment": "main_segment",
    "buyer_cluster": "if(buyer_flag = 1, cluster_id, NULL)",
    "nonbuyer_cluster": "if(buyer_flag = 0, cluster_id, NULL)",
    "log_monetary": "log1p(greatest(monetary, 0))",
    "log_purchase_frequency": "log1p(purchase_frequency)",
    "repeat_buyer_flag": "if(purchase_frequency >= 2, 1, 0)",
}
DASHBOARD_COLUMNS = (
    "visitor_id",
    "buyer_flag",
    "buyer_segment",
    "main_segment",
    "buyer_cluster",
    "nonbuyer_cluster",
    "final_cluster",
    "segment_name",
    *ADVICE_COLUMNS,
    "recency",
    "frequency",
    "monetary",
    "log_monetary",
    "lifetime",
    "purchase_frequency",
    "log_purchase_frequency",
    "purchase_gap",
    "repeat_buyer_flag",
    "pageviews_sum",
    "hits_sum",
    "time_on_site_sum",
    "engagement",
    "bounces_mean",
    "quality_mean",
    "quality_max",
    "funnel_depth",
    "pct_weekend",
    "pct_evening",
    "hibernation_flag",
    "vel_pageviews",
    "vel_hits",
    "vel_sessions",
    "first_visit_date",
    "last_visit_date",
    "first_purchase_date",
    "last_purchase_date",
)
PROFILE_COLUMNS = (
    "customers",
    "customer_share",
    "revenue_share",
    *segments.MEDIAN_SCORE_ALIASES,
    "segment_name",
)

SEGMENTS_TABLE = "segments"


def lrfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-visitor LRFM (length, recency, frequency, monetary) features.

    Also includes engagement and purchase cadence features.
    """
    return lrfm.lrfm_table(inputs.read_dated_archive(spark, data_dir))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers and non-buyers by count, revenue, recency, frequency and engagement."""
    return lrfm.buyer_summary(
        lrfm.lrfm_measures(inputs.read_dated_archive(spark, data_dir))
    )


def behaviour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor from 1 to 5 on up to 17 features, separately for buyers and non-buyers."""
    summary_columns = ("rfm_code", "rfm_total", "lrfm_total", "total_score")
    return select_columns(
        _compute_group_scores(spark, data_dir),
        "visitor_id",
        "buyer_flag",
        *scoring.SCORE_COLUMNS,
        *summary_columns,
    )


def screen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-constant behaviour scores that are not useful for clustering."""
    return scoring.screen_features(_compute_group_scores(spark, data_dir))


def cluster_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into three and non-buyers into five behavioural clusters."""
    clustered_df = clustering.cluster_users(_compute_group_scores(spark, data_dir))
    return select_columns(
        clustered_df, "visitor_id", "buyer_flag", "cluster_id", "squared_distance"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster counts by the elbow method and three quality indices, and flag the best."""
    return clustering.select_k(_compute_group_scores(spark, data_dir))


def buyer_segment_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and name the buyer clusters, and write each buyer's segment assignment."""
    buyers_df = _compute_group_scores(spark, data_dir, "buyer_flag = 1")
    profiles_df = _profile_and_write_segments(buyers_df, output_dir, "buyer_segments")
    return select_columns(profiles_df, "cluster_id", *PROFILE_COLUMNS).drop("h")


def nonbuyer_segment_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and name the non-buyer clusters, and write each non-buyer's segment assignment."""
    non_buyers_df = _compute_group_scores(spark, data_dir, "buyer_flag = 0")
    profiles_df = _profile_and_write_segments(
        non_buyers_df, output_dir, "nonbuyer_segments"
    )
    return select_columns(profiles_df, "cluster_id", *PROFILE_COLUMNS).drop(
        "revenue_share", "m"
    )


def score_separation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how well each score separates the clusters, and write the cluster assignments."""
    profiles_df = _profile_and_write_segments(
        _compute_group_scores(spark, data_dir), output_dir, "visitor_clusters"
    )
    return segments.compute_feature_separation(profiles_df)


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment visitors in the cleaned archive, add marketing recommendations and export the result.

    Writes the raw features, the full segment table and a CSV extract for dashboards.
    """
    folder = output_dir or new_scratch_path(spark)
    segments_df, profiles_df = _build_archive_segments(spark, data_dir, folder)
    stored_df = select_columns(
        write_stage(segments_df, folder, SEGMENTS_TABLE), *SEGMENT_COLUMNS
    )
    summary_df = select_columns(profiles_df, "final_cluster", *PROFILE_COLUMNS)
    run_concurrently(
        spark,
        [
            lambda: export_csv(stored_df, folder, "segments_csv"),
            lambda: log_summary("Cluster", summary_df),
        ],
    )
    return stored_df


def segment_dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide extract for the buyer and non-buyer dashboards, as a table and as CSV.

    Includes each visitor's segment, recommendations, purchase cadence, engagement, velocity and
    activity dates.
    """
    folder = output_dir or new_scratch_path(spark)
    extra_columns = ("pageviews_sum", "hits_sum", "time_on_site_sum", *lrfm.VISIT_DATES)
    segments_df, _ = _build_archive_segments(spark, data_dir, folder, extra_columns)
    extract_df = select_columns(
        with_expr_columns(segments_df, **DASHBOARD_FORMULAS), *DASHBOARD_COLUMNS
    )
    stored_df = write_stage(extract_df, folder, "segment_dashboard")
    export_csv(stored_df, folder, "segment_dashboard_csv")
    return stored_df


def _build_archive_segments(
    spark: SparkSession, data_dir: str, folder: str, also: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the segment table and cluster profiles for the cleaned archive.

    The segment table holds each visitor's features, scores, segment and recommendations.
    """
    sessions_df = clean_sessions(inputs.read_dated_archive(spark, data_dir))
    features_df = lrfm.lrfm_table(
        sessions_df, [*lrfm.LRFM_COLUMNS, "transaction_count_sum", *also]
    )
    visitors_df = write_stage(features_df, folder, "visitor_features")
    clustered_df, profiles_df = _cluster_and_profile(scoring.score_table(visitors_df))
    return (
        segments.build_segment_table(
            clustered_df, profiles_df, inputs.playbook(spark, data_dir)
        ),
        profiles_df,
    )


def predictive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest fold's visitors into Stars and Low Priority by their mean predictions."""
    scores_df = inputs.read_backtest_scores(spark, data_dir).dropna(
        subset=["p_buy", "e_revenue"]
    )
    latest_fold_df = scores_df.filter(
        scores_df["fold"] == scores_df.selectExpr("max(fold)").first()[0]
    )
    visitors_df = latest_fold_df.groupBy("visitor_id").agg(
        *aliased_columns(p_buy="avg(p_buy)", e_revenue="avg(e_revenue)")
    )
    return clustering.predictive_segments(visitors_df)


def tier_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the campaign tiers separate visitors on ``p_buy`` and ``e_revenue``."""
    quality_df = grouping_quality(
        inputs.visitor_scores(spark, data_dir), "tier", ["p_buy", "e_revenue"]
    )
    return quality_df.withColumnRenamed("clusters", "k").drop("silhouette_error")


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate historical segments against predicted tiers."""
    return segments.compare_segments(
        inputs.audience(spark, data_dir), inputs.visitor_scores(spark, data_dir)
    )


def visitor_segment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical segment and predicted tier of each visitor present in both inputs."""
    historical_df = select_columns(
        inputs.audience(spark, data_dir),
        "visitor_id",
        "buyer_flag",
        "final_cluster",
        "segment_name",
    )
    predicted_df = select_columns(
        inputs.visitor_scores(spark, data_dir), "visitor_id", "tier"
    )
    return segments.join_segment_labels(historical_df, predicted_df)


def value_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the predicted value and visitor composition of each tier."""
    tagged_df = segments.tag_visitor_type(
        inputs.visitor_scores(spark, data_dir), inputs.audience(spark, data_dir)
    )
    return segments.summarize_value_by_segment(tagged_df)


def _compute_group_scores(
    spark: SparkSession, data_dir: str, group: str = "true"
) -> DataFrame:
    columns = ["visitor_id", "buyer_flag", *scoring.SCORE_RULES]
    visitors_df = lrfm.lrfm_table(inputs.read_dated_archive(spark, data_dir), columns)
    return scoring.score_table(visitors_df.filter(group))


def _cluster_and_profile(scores_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the clustered visitors and one named profile per cluster."""
    clustered_df = checkpoint(clustering.cluster_users(scores_df))
    return clustered_df, checkpoint(
        segments.assign_segment_names(segments.profile_clusters(clustered_df))
    )


def _profile_and_write_segments(
    scores_df: DataFrame, output_dir: str | None, stage: str
) -> DataFrame:
    features_df = select_columns(
        scores_df, "visitor_id", "buyer_flag", "monetary", *scoring.SCORE_COLUMNS
    )
    clustered_df, profiles_df = _cluster_and_profile(features_df)
    segments_df = segments.build_segment_table(clustered_df, profiles_df)
    write_stage(
        select_columns(
            segments_df, "visitor_id", *segments.CLUSTER_KEYS, "segment_name"
        ),
        output_dir,
        stage,
    )
    return profiles_df
