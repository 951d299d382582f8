"""Jobs that feed the traffic, cohort and business dashboards from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.functions.money import to_usd
from clickvalue.operators import cohorts, traffic
from clickvalue.operators.churn import lapse_days
from clickvalue.operators.cleaning import filter_invalid_traffic
from clickvalue.operators.distributions import compute_approx_percentiles
from clickvalue.operators.flatten import NESTED_COLUMNS, flatten_sessions, parse_apart
from clickvalue.operators.reshape import with_expr_columns, select_columns, get_top_k
from clickvalue.plans import inputs
from clickvalue.sources.tables import write_stage

REPORTED_DIMENSIONS = (
    "channel",
    "medium",
    "continent",
    "sub_continent",
    "country",
    "device_category",
    "browser",
    "operating_system",
)


def channel_conversion_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and revenue by channel from the raw export, excluding invalid traffic."""
    raw_df = inputs.read_raw_export(spark, data_dir).drop(
        "traffic_source", "custom_dimensions", "hit_list"
    )
    sessions = parse_apart(raw_df, NESTED_COLUMNS, flatten_sessions)
    return traffic.compute_channel_conversion(filter_invalid_traffic(sessions))


def classify_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify network domains as corporate, home, unknown or other and aggregate their traffic."""
    return traffic.aggregate_network_traffic(inputs.archive(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily time series of sessions, purchases and revenue."""
    return traffic.daily_traffic(inputs.archive(spark, data_dir))


def dimension_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic, conversion and revenue by channel, medium, geography and device."""
    return traffic.compute_dimension_performance(
        inputs.archive(spark, data_dir), REPORTED_DIMENSIONS
    )


def top_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries and top 10 traffic sources, by sessions and by revenue."""
    sessions = inputs.archive(spark, data_dir)
    return traffic.top_dimension_values(sessions, {"country": 15, "source_name": 10})


def top_revenue_sessions(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top ``count`` sessions by revenue for outlier inspection."""
    sessions = select_columns(
        inputs.archive(spark, data_dir),
        "visitor_id",
        "visit_id",
        "start_time",
        "pageviews",
        "time_on_site",
        "revenue",
    )
    tiebreakers = ["visitor_id", "start_time", "visit_id", "pageviews", "time_on_site"]
    return get_top_k(sessions, "revenue", count, tiebreakers).withColumn(
        "revenue_usd", to_usd("revenue")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from the top 1, 5, 10 and 20 percent of buyers."""
    return cohorts.revenue_concentration(inputs.archive(spark, data_dir))


def visit_frequency(spark: SparkSession, data_dir: str, cap: int = 5) -> DataFrame:
    """Count visitors by session count, with one overflow bin for counts above ``cap``."""
    return cohorts.bin_visitors_by_session_count(inputs.archive(spark, data_dir), cap)


def visitor_engagement_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors in bins of visit frequency and total engagement."""
    return cohorts.bin_visitors_by_engagement(inputs.archive(spark, data_dir))


def visitor_cohort_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each visitor's cohort, lifetime, retention, recency, frequency and monetary value."""
    visitors = cohorts.user_cohort_rfm(inputs.archive(spark, data_dir))
    return write_stage(visitors, output_dir, "visitor_cohorts")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by acquisition cohort for the retention heat map."""
    return cohorts.compute_cohort_retention(inputs.archive(spark, data_dir))


def retention_by_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention by the channel and the continent of a visitor's first session."""
    return cohorts.compute_retention_by_attribute(
        inputs.archive(spark, data_dir), ["channel", "continent"]
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, visitors, returning share and churn, overall and by channel and month."""
    sessions = inputs.archive(spark, data_dir)
    return cohorts.compute_kpi_overview(sessions, lapse_days(sessions))


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bounces, session depth, time on site and transactions by device and hit depth."""
    return traffic.compute_session_quality(inputs.archive(spark, data_dir))


def approx_visitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers by month and channel without shuffling visitor IDs."""
    return traffic.estimate_reach(inputs.archive(spark, data_dir))


def approx_visitor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity and revenue percentiles for buyers and non-buyers, as rough thresholds."""
    measures = ["hits", "pageviews", "time_on_site", "revenue"]
    visitor_totals = cohorts.aggregate_visitor_totals(
        inputs.archive(spark, data_dir), measures
    )
    visitors = with_expr_columns(visitor_totals, buyer_flag="if(revenue > 0, 1, 0)")
    percentiles = (20, 40, 50, 60, 80, 90, 99)
    estimates = compute_approx_percentiles(
        visitors, ["sessions", *measures], percentiles, ["buyer_flag"]
    )
    return estimates.withColumnRenamed("n", "visitors")
