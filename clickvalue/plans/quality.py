"""Data quality jobs that profile the archive before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.operators import distributions, profiling
from clickvalue.operators.cohorts import aggregate_visitor_totals
from clickvalue.operators.correlation import correlations
from clickvalue.operators.flatten import revenue_features
from clickvalue.operators.reshape import with_expr_columns
from clickvalue.plans import inputs
from clickvalue.schemas import SESSION_MEASURES, get_string_columns

DESCRIBED_MEASURES = (
    "visit_number",
    "hits",
    "pageviews",
    "quality",
    "time_on_site",
    "revenue",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column for nulls, constant values and JSON-like strings.

    ``informative_sessions`` returns the table without the columns flagged as droppable here.
    """
    return profiling.profile_columns(inputs.archive(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that contain nulls, highest null rate first, in a single cheap pass."""
    return profiling.profile_nulls(inputs.archive(spark, data_dir))


def informative_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive without its constant and all-null columns."""
    return profiling.drop_constant_columns(inputs.archive(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and percentiles, overall and by purchase status."""
    sessions = with_expr_columns(
        inputs.archive(spark, data_dir),
        scope="if(revenue > 0, 'purchase', 'no_purchase')",
    )
    return distributions.describe_numeric(sessions, DESCRIBED_MEASURES, by="scope")


def revenue_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both revenue columns before choosing one as the model target."""
    return profiling.audit_revenue_quality(
        inputs.archive(spark, data_dir), ["revenue", "total_revenue"]
    )


def revenue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and by how much, revenue with and without shipping differ."""
    comparison = profiling.compare_columns(
        inputs.archive(spark, data_dir), "revenue", "total_revenue"
    )
    return comparison.withColumnsRenamed(
        {
            "only_first_positive": "only_revenue_positive",
            "only_second_positive": "only_total_positive",
        }
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality of each string column to decide what to group or drop."""
    sessions = inputs.archive(spark, data_dir).drop("visitor_id")
    return profiling.profile_cardinality(sessions, get_string_columns(sessions))


def junk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sessions and how much revenue each invalid traffic rule would remove."""
    return profiling.audit_invalid_traffic(inputs.archive(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase class balance at session and visitor level, before and after cleaning."""
    return profiling.compute_class_balance(inputs.archive(spark, data_dir))


def buyer_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log10 revenue per buyer, excluding refunds."""
    buyers = aggregate_visitor_totals(
        inputs.archive(spark, data_dir).filter("revenue > 0"), ["revenue"]
    )
    histogram = distributions.compute_histogram(
        with_expr_columns(buyers, magnitude="log10(revenue)"), ["magnitude"]
    )
    return histogram.drop("measure").withColumnRenamed("n", "buyers")


def purchase_value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of revenue per purchase, in USD and log-transformed to reduce skew."""
    purchases = revenue_features(inputs.archive(spark, data_dir).filter("revenue > 0"))
    return distributions.compute_histogram(purchases, ["revenue_usd", "log_revenue"])


def engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of hits and pageviews by purchase status."""
    sessions = revenue_features(inputs.archive(spark, data_dir))
    return distributions.estimate_kernel_density(
        sessions, ["hits", "pageviews"], ["has_revenue"]
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the session measures and the purchase flag."""
    sessions = revenue_features(inputs.archive(spark, data_dir))
    return correlations(sessions, ["visit_number", *SESSION_MEASURES, "has_revenue"])
