"""Cleaning steps for flattened sessions, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns, quoted
from clickvalue.functions.money import MICROS_PER_DOLLAR, to_usd
from clickvalue.functions.traffic import (
    JUNK_RULES,
    NETWORK_TYPES,
    SOURCE_GROUPS,
    JunkRule,
    is_junk,
    network_type,
    source_group,
)
from clickvalue.operators.flatten import (
    EXPORT_FIELDS,
    FieldMapping,
    Parser,
    with_calendar_features,
    parse_nested_columns,
    fill_by_type,
    flatten_sessions,
    array_length_expr,
    parse_inline,
)
from clickvalue.operators.reshape import with_expr_columns, filter_without_pushdown
from clickvalue.schemas import require_columns

# Fill value for missing entries in each categorical column.
CATEGORY_FILL_VALUES = {
    "campaign": "no_campaign",
    "medium": "none",
    "browser": "unknown",
    "operating_system": "unknown",
    "continent": "unknown",
    "sub_continent": "unknown",
    "country": "unknown",
    "geo_region": "unknown",
    "metro": "unknown",
    "city": "unknown",
    "source_name": "unknown",
}

# Columns that are too sparse to model, plus one constant column.
LOW_SIGNAL_COLUMNS = (
    "network_domain",
    "keyword",
    "referral_path",
    "ad_content",
    "ad_slot",
    "ad_click_id",
    "ad_network_type",
    "social_engagement_type",
)

# Upper bound on a plausible median order value, in dollars.
MAX_PLAUSIBLE_ORDER_VALUE = 10_000


def filter_invalid_traffic(
    sessions: DataFrame,
    rules: Sequence[JunkRule] = JUNK_RULES,
    tally: Observation | None = None,
) -> DataFrame:
    """Drop sessions from internal traffic, bots and faulty tracking.

    If given, the ``tally`` observation collects the ``read`` and ``removed`` row counts during
    the first action on the result, without an extra scan.
    """
    is_invalid = is_junk(rules, sessions.columns)
    if tally is not None:
        sessions = sessions.observe(
            tally, *aliased_columns(read="count(*)", removed=F.count_if(is_invalid))
        )
    return filter_without_pushdown(sessions, ~is_invalid)


def fill_categoricals(
    sessions: DataFrame, categories: Mapping[str, str] = CATEGORY_FILL_VALUES
) -> DataFrame:
    """Fill missing location, device and campaign values with a placeholder category."""
    return fill_by_type(sessions, categories)


def normalize_source(
    sessions: DataFrame, groups: Mapping[str, Sequence[str]] = SOURCE_GROUPS
) -> DataFrame:
    """Map variants of the major traffic sources to their canonical names."""
    if "source_name" not in sessions.columns:
        return sessions
    return sessions.withColumn("source_name", source_group("source_name", groups))


def classify_network(
    sessions: DataFrame, types: Mapping[str, Sequence[str]] = NETWORK_TYPES
) -> DataFrame:
    """Add ``network_type`` based on each session's network domain."""
    if "network_domain" not in sessions.columns:
        return sessions
    return sessions.withColumn("network_type", network_type("network_domain", types))


def derive_is_mobile(sessions: DataFrame) -> DataFrame:
    """Add ``is_mobile`` from the device category if the input has no such column."""
    if "is_mobile" in sessions.columns or "device_category" not in sessions.columns:
        return sessions
    return with_expr_columns(sessions, is_mobile="device_category = 'mobile'")


def drop_low_signal(
    sessions: DataFrame, columns: Sequence[str] = LOW_SIGNAL_COLUMNS
) -> DataFrame:
    """Drop low-signal columns. Run after the traffic and network rules, which need the domain."""
    return sessions.drop(*columns)


def clean_sessions(sessions: DataFrame, tally: Observation | None = None) -> DataFrame:
    """Apply all cleaning rules to flattened sessions. Each row is processed independently."""
    return (
        filter_invalid_traffic(sessions, tally=tally)
        .transform(fill_categoricals)
        .transform(normalize_source)
        .transform(classify_network)
        .transform(derive_is_mobile)
        .transform(drop_low_signal)
    )


def preprocess(
    raw: DataFrame,
    fields: FieldMapping = EXPORT_FIELDS,
    tally: Observation | None = None,
    parse: Parser = parse_inline,
) -> DataFrame:
    """Flatten and clean a raw export and add calendar features, without a shuffle."""
    require_columns(raw, ["visitor_id"])

    def flatten(df: DataFrame) -> DataFrame:
        if "hit_list" in df.columns:
            parsed_df = parse_nested_columns(df, ["hit_list"])
            df = with_expr_columns(
                parsed_df, listed_hits=array_length_expr("hit_list")
            ).drop("hit_list")
        return flatten_sessions(df, fields)

    sessions = parse(raw, [*fields, "custom_dimensions", "hit_list"], flatten)
    return with_calendar_features(clean_sessions(sessions, tally))


def detect_micros_by_max(df: DataFrame, revenue_col: str = "revenue") -> Column:
    """Infer that revenue is in micros if its maximum exceeds one million."""
    max_revenue = df.agg(F.max(revenue_col)).scalar()
    return F.coalesce(max_revenue > MICROS_PER_DOLLAR, F.lit(False))


def detect_micros_by_order_value(
    df: DataFrame, revenue_col: str, transactions_col: str
) -> Column:
    """Infer that revenue is in micros if the median order value is implausibly high.

    Counting the values on each side of the threshold avoids a sort. If the counts are equal, the
    median is the mean of the nearest value on each side.
    """
    order_values = df.filter(f"{quoted(transactions_col)} > 0").selectExpr(
        f"{quoted(revenue_col)} / {quoted(transactions_col)} AS value"
    )
    above_filter = f"FILTER (WHERE value > {MAX_PLAUSIBLE_ORDER_VALUE})"
    below_filter = f"FILTER (WHERE value <= {MAX_PLAUSIBLE_ORDER_VALUE})"
    is_micros_expr = f"""if(
        count(*) {above_filter} = count(*) {below_filter},
        (min(value) {above_filter} + max(value) {below_filter}) / 2 > {MAX_PLAUSIBLE_ORDER_VALUE},
        count(*) {above_filter} > count(*) {below_filter})"""
    return F.coalesce(order_values.agg(F.expr(is_micros_expr)).scalar(), F.lit(False))


def normalize_revenue_unit(
    df: DataFrame, revenue_col: str = "revenue", is_micros: Column | None = None
) -> DataFrame:
    """Add ``revenue_usd`` and ``was_micros``, detecting the unit once for the whole table.

    Uses ``detect_micros_by_max`` unless ``is_micros`` is given.
    """
    was_micros = (
        detect_micros_by_max(df, revenue_col) if is_micros is None else is_micros
    )
    revenue_usd = F.when(F.col("was_micros"), to_usd(revenue_col)).otherwise(
        F.col(revenue_col)
    )
    return df.withColumn("was_micros", was_micros).withColumn(
        "revenue_usd", revenue_usd
    )
