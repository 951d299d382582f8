"""Funnel analysis jobs built on the hit lists of the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.operators import funnel, hits
from clickvalue.operators.carts import CART_RECORD_COLUMNS, find_abandoned_carts
from clickvalue.operators.cleaning import filter_invalid_traffic
from clickvalue.operators.flatten import NESTED_COLUMNS, flatten_sessions, parse_apart
from clickvalue.operators.reshape import select_columns
from clickvalue.plans import inputs
from clickvalue.schemas import FLAT_SESSIONS_SCHEMA
from clickvalue.sources.csv_files import export_csv, read_sessions
from clickvalue.sources.tables import write_stage
from clickvalue.sources.workspace import checkpoint, new_scratch_path


def funnel_from_csv_export(
    spark: SparkSession, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Build funnel records from a raw CSV export and write them as a table and a CSV extract."""
    target_dir = output_dir or new_scratch_path(spark)
    raw = read_sessions(spark, export_path, hits.FUNNEL_INPUT_COLUMNS)
    funnel_df = write_stage(
        hits.funnel_sessions(raw, parse_apart), target_dir, "funnel_sessions"
    )
    export_csv(funnel_df, target_dir, "funnel_sessions_csv")
    return funnel_df


def hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics from each exported session's hit list."""
    raw = inputs.read_raw_export(spark, data_dir)
    hit_lists_df = select_columns(
        raw, "visitor_id", "visit_id", "visit_start_time", "hit_list"
    )
    return parse_apart(hit_lists_df, NESTED_COLUMNS, hits.hit_summary)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-off at each purchase funnel step, overall and by channel and device."""
    raw = select_columns(
        inputs.read_raw_export(spark, data_dir), "channel", "device", "hit_list"
    )
    group_cols = ["channel", "device_category"]
    flags_df = parse_apart(
        raw,
        NESTED_COLUMNS,
        _build_funnel_flags,
        [*group_cols, *hits.ACTION_FLAGS.values()],
    )
    return funnel.compute_funnel_dropoff(flags_df, group_cols)


def product_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's add-to-cart rate, checkout success rate and view time.

    Used to identify underperforming product pages.
    """
    raw = select_columns(inputs.read_raw_export(spark, data_dir), "hit_list")
    visits_df = parse_apart(raw, NESTED_COLUMNS, hits.product_visits, ["products"])
    return funnel.compute_product_page_metrics(visits_df)


def funnel_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline conversion rates and average order value for planning a funnel A/B test."""
    return funnel.compute_funnel_baseline(_load_funnel_sessions(spark, data_dir)).drop(
        "calendar_days"
    )


def detectable_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detectable uplift in the view-to-cart rate for each test duration."""
    return funnel.compute_min_detectable_uplift(_load_funnel_sessions(spark, data_dir))


def funnel_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit from a view-to-cart rate uplift across cost and margin scenarios."""
    return funnel.estimate_funnel_profit(_load_funnel_sessions(spark, data_dir))


def cart_retargeting_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export visitors who abandoned a cart and have not purchased since.

    Includes the products they added and excludes invalid traffic.
    """
    raw = inputs.read_raw_export(spark, data_dir).drop(
        "traffic_source", "custom_dimensions"
    )
    cart_records_df = parse_apart(
        raw,
        NESTED_COLUMNS,
        lambda df: _build_funnel_flags(hits.added_products(df)),
        keep=list(dict.fromkeys([*FLAT_SESSIONS_SCHEMA, *CART_RECORD_COLUMNS])),
    )
    audience_df = checkpoint(
        find_abandoned_carts(filter_invalid_traffic(cart_records_df))
    )
    export_csv(audience_df, output_dir, "cart_retargeting_csv")
    return audience_df


def _load_funnel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["visit_date", "revenue", "revenue_usd", *hits.ACTION_FLAGS.values()]
    return hits.funnel_sessions(
        inputs.read_raw_export(spark, data_dir), parse_apart, columns
    )


def _build_funnel_flags(raw: DataFrame) -> DataFrame:
    return hits.funnel_flags(hits.hit_sequences(flatten_sessions(raw)))
