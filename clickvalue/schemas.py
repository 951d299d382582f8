"""Input schemas and column helpers for the jobs.

Monetary values are in micro-units unless the column name ends in ``_usd``. ``visitor_id`` is
always a string, to preserve leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from clickvalue.functions.expressions import quoted

RAW_SESSIONS_SCHEMA = {
    "visitor_id": "string",
    "visit_id": "bigint",
    "visit_number": "bigint",
    "visit_start_time": "bigint",
    "visit_date": "string",
    "channel": "string",
    "social_engagement_type": "string",
    "device": "string",
    "geo_network": "string",
    "totals": "string",
    "traffic_source": "string",
    "custom_dimensions": "string",
    "hit_list": "string",
}

# Maps column names in web analytics exports to their names in the raw sessions schema.
EXPORT_COLUMN_MAPPING = {
    "fullVisitorId": "visitor_id",
    "visitId": "visit_id",
    "visitNumber": "visit_number",
    "visitStartTime": "visit_start_time",
    "date": "visit_date",
    "channelGrouping": "channel",
    "socialEngagementType": "social_engagement_type",
    "geoNetwork": "geo_network",
    "trafficSource": "traffic_source",
    "customDimensions": "custom_dimensions",
    "hits": "hit_list",
}

FLAT_SESSIONS_SCHEMA = {
    "visitor_id": "string",
    "visit_id": "bigint",
    "visit_number": "bigint",
    "start_time": "timestamp",
    "visit_date": "date",
    "channel": "string",
    "browser": "string",
    "operating_system": "string",
    "is_mobile": "boolean",
    "device_category": "string",
    "continent": "string",
    "sub_continent": "string",
    "country": "string",
    "geo_region": "string",
    "metro": "string",
    "city": "string",
    "network_domain": "string",
    "visits": "bigint",
    "hits": "bigint",
    "pageviews": "bigint",
    "bounces": "bigint",
    "new_visits": "bigint",
    "quality": "bigint",
    "time_on_site": "bigint",
    "transaction_count": "bigint",
    "revenue": "bigint",
    "total_revenue": "bigint",
    "campaign": "string",
    "source_name": "string",
    "medium": "string",
    "keyword": "string",
    "referral_path": "string",
    "is_true_direct": "boolean",
    "ad_content": "string",
    "ad_page": "bigint",
    "ad_slot": "string",
    "ad_click_id": "string",
    "ad_network_type": "string",
    "is_video_ad": "boolean",
    "dimension_count": "bigint",
    "dimension_index": "bigint",
    "dimension_value": "string",
}

# Partition column for stored sessions: the session date as yyyy-MM, or "undated".
MONTH_PARTITION_COLUMN = "session_month"

AUDIENCE_SCHEMA = {
    "visitor_id": "string",
    "final_cluster": "string",
    "segment_name": "string",
    "buyer_flag": "int",
    "revenue_sum": "bigint",
    "transactions_sum": "bigint",
    "predicted_probability": "double",
}

VISITOR_SCORES_SCHEMA = {
    "visitor_id": "string",
    "p_buy": "double",
    "e_revenue": "double",
    "tier": "string",
    "has_purchased": "int",
    "hibernation_flag": "int",
}

BACKTEST_SCORES_SCHEMA = {
    "visitor_id": "string",
    "fold": "int",
    "model_run": "int",
    "p_buy": "double",
    "e_revenue": "double",
    "target_revenue": "bigint",
}

ADVICE_COLUMNS = ("objective", "recommended_strategy", "avoid", "kpi")
PLAYBOOK_SCHEMA = dict.fromkeys(["segment_name", *ADVICE_COLUMNS], "string")

SESSION_MEASURES = (
    "visits",
    "hits",
    "pageviews",
    "bounces",
    "new_visits",
    "quality",
    "time_on_site",
    "transaction_count",
    "revenue",
    "total_revenue",
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in ``df``."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(f"Input lacks required columns: {', '.join(missing)}")
