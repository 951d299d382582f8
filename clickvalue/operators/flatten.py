"""Flatten the nested text columns of the raw export into typed session columns.

Every transform is a projection, so it supports both batch and streaming input and needs no
shuffle. Transforms skip columns that are missing from their input.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from clickvalue.functions.dates import parse_yyyymmdd, utc_hour, utc_midnight
from clickvalue.functions.expressions import quoted, text_literal
from clickvalue.functions.money import log_revenue, to_usd
from clickvalue.functions.nested import (
    may_be_python_literal,
    parse_nested,
    parse_with_python_fallback,
)
from clickvalue.functions.traffic import PLACEHOLDERS
from clickvalue.operators.reshape import with_expr_columns, select_columns
from clickvalue.schemas import (
    FLAT_SESSIONS_SCHEMA,
    SESSION_MEASURES,
    get_existing_columns,
    require_columns,
    get_string_columns,
)
from clickvalue.sources.workspace import materialize_as_parquet

# Nested source column -> {flat column name: JSON path}.
EXPORT_FIELDS = {
    "device": {
        "browser": "browser",
        "operating_system": "operatingSystem",
        "is_mobile": "isMobile",
        "device_category": "deviceCategory",
    },
    "geo_network": {
        "continent": "continent",
        "sub_continent": "subContinent",
        "country": "country",
        "geo_region": "region",
        "metro": "metro",
        "city": "city",
        "network_domain": "networkDomain",
    },
    "totals": {
        "visits": "visits",
        "hits": "hits",
        "pageviews": "pageviews",
        "bounces": "bounces",
        "new_visits": "newVisits",
        "quality": "sessionQualityDim",
        "time_on_site": "timeOnSite",
        "transaction_count": "transactions",
        "revenue": "transactionRevenue",
        "total_revenue": "totalTransactionRevenue",
    },
    "traffic_source": {
        "campaign": "campaign",
        "source_name": "source",
        "medium": "medium",
        "keyword": "keyword",
        "referral_path": "referralPath",
        "is_true_direct": "isTrueDirect",
        "ad_content": "adContent",
        "ad_page": "adwordsClickInfo.page",
        "ad_slot": "adwordsClickInfo.slot",
        "ad_click_id": "adwordsClickInfo.gclId",
        "ad_network_type": "adwordsClickInfo.adNetworkType",
        "is_video_ad": "adwordsClickInfo.isVideoAd",
    },
}

NESTED_COLUMNS = (*EXPORT_FIELDS, "custom_dimensions", "hit_list")
NUMERIC_COLUMNS = (*SESSION_MEASURES, "ad_page", "dimension_index")

# Default values implied when the export omits a field.
MISSING_VALUE_DEFAULTS = {
    "keyword": "NA",
    "referral_path": "NA",
    "ad_content": "NA",
    "ad_slot": "NA",
    "ad_click_id": "NA",
    "ad_network_type": "NA",
    "dimension_value": "NA",
    "is_video_ad": True,
    "is_true_direct": False,
}

FieldMapping = Mapping[str, Mapping[str, str]]
Transform = Callable[[DataFrame], DataFrame]

# ``parse_inline`` or ``parse_apart``.
Parser = Callable[..., DataFrame]


def parse_nested_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert nested columns to variants, from strings or, in typed exports, structs and arrays."""
    dtypes = dict(raw.dtypes)
    nested_columns = [
        name for name in get_existing_columns(raw, columns) if dtypes[name] != "variant"
    ]
    parsed_names = {
        name: f"_parsed_{name}" for name in nested_columns if dtypes[name] == "string"
    }
    variant_exprs = {
        name: (
            parse_with_python_fallback(name, parsed_names[name])
            if name in parsed_names
            else F.to_variant_object(name)
        )
        for name in nested_columns
    }
    jvm_parsed_df = raw.withColumns(
        {parsed_names[name]: parse_nested(name) for name in parsed_names}
    )
    return jvm_parsed_df.withColumns(variant_exprs).drop(*parsed_names.values())


def parse_inline(
    raw: DataFrame,
    columns: Sequence[str],
    step: Transform,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the nested ``columns``, apply ``step`` and select the ``keep`` columns that exist.

    Nothing is materialized, so this suits streaming or further lazy transforms. The trade-off is
    that every row waits on the Python worker, which is only needed for the few strings that the
    JVM parser rejects.
    """
    result_df = step(
        parse_nested_columns(
            raw, [name for name in get_string_columns(raw) if name in columns]
        )
    )
    return (
        select_columns(result_df, *get_existing_columns(result_df, keep))
        if keep
        else result_df
    )


def parse_apart(
    raw: DataFrame,
    columns: Sequence[str],
    step: Transform,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the same rows as ``parse_inline``, using an eagerly materialized JVM-only pass.

    Rows that the JVM parser rejects are stored raw, and only those are reparsed with the Python
    fallback. ``step`` must preserve all rows and pass through unknown columns.
    """
    parsed_names = {
        name: f"_parsed_{name}" for name in get_string_columns(raw) if name in columns
    }
    if not parsed_names:
        return parse_inline(raw, columns, step, keep)
    reject_conditions = [
        f"{parsed_names[name]} IS NULL AND {may_be_python_literal(name)}"
        for name in parsed_names
    ]
    jvm_parsed_df = raw.withColumns(
        {parsed_names[name]: parse_nested(name) for name in parsed_names}
    ).withColumn(
        "_rejected",
        F.when(
            F.expr(" OR ".join(reject_conditions)), F.struct(*map(quoted, raw.columns))
        ),
    )
    result_df = step(
        with_expr_columns(jvm_parsed_df, **parsed_names).drop(*parsed_names.values())
    )
    materialized_df = materialize_as_parquet(
        select_columns(result_df, *get_existing_columns(result_df, keep), "_rejected")
        if keep
        else result_df
    )
    rejected_df = materialized_df.filter("_rejected IS NOT NULL").select("_rejected.*")
    accepted_df = materialized_df.filter("_rejected IS NULL").drop("_rejected")
    if rejected_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(parse_inline(rejected_df, columns, step, keep))


def exclude_fields(
    excluded_paths: Collection[str], fields: FieldMapping = EXPORT_FIELDS
) -> FieldMapping:
    """Return ``fields`` without the JSON paths that an export lacks, such as ``isMobile``."""
    unknown_paths = set(excluded_paths).difference(
        *(paths.values() for paths in fields.values())
    )
    if unknown_paths:
        raise ValueError(f"No export has the fields {', '.join(sorted(unknown_paths))}")
    return {
        source: {
            column: path for column, path in paths.items() if path not in excluded_paths
        }
        for source, paths in fields.items()
    }


def array_length_expr(column: str) -> str:
    """Return a SQL expression for the length of a variant array, or 0 if it is not an array."""
    return f"coalesce(array_size(try_cast({quoted(column)} AS array<variant>)), 0)"


def flatten_json(raw: DataFrame, fields: FieldMapping = EXPORT_FIELDS) -> DataFrame:
    """Flatten nested objects into columns. Malformed rows are kept, with null fields."""
    source_columns = get_existing_columns(raw, fields)
    exprs = {}
    for source in source_columns:
        for column, path in fields[source].items():
            if _may_contain_path(raw.schema[source].dataType, path.split(".")):
                target_type = (
                    "boolean"
                    if FLAT_SESSIONS_SCHEMA.get(column) == "boolean"
                    else "string"
                )
                exprs[column] = (
                    f"try_variant_get({quoted(source)}, '$.{path}', '{target_type}')"
                )
    return with_expr_columns(parse_nested_columns(raw, source_columns), **exprs).drop(
        *source_columns
    )


def _may_contain_path(data_type: DataType, path: Sequence[str]) -> bool:
    if not path or not isinstance(data_type, StructType):
        return True
    return path[0] in data_type.names and _may_contain_path(
        data_type[path[0]].dataType, path[1:]
    )


def custom_dimensions(raw: DataFrame) -> DataFrame:
    """Replace the custom dimensions array with its length and its first index and value."""
    if "custom_dimensions" not in raw.columns:
        return raw
    return with_expr_columns(
        parse_nested_columns(raw, ["custom_dimensions"]),
        dimension_count=f"CAST({array_length_expr('custom_dimensions')} AS bigint)",
        dimension_index="try_variant_get(custom_dimensions, '$[0].index', 'string')",
        dimension_value="try_variant_get(custom_dimensions, '$[0].value', 'string')",
    ).drop("custom_dimensions")


def nullify_placeholders(
    sessions: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace exact placeholder matches with null in all string columns except ``visitor_id``."""
    # A higher-order function evaluates the column once and stops codegen from compiling this wide
    # projection into one huge method.
    placeholders_sql = ", ".join(map(text_literal, placeholders))
    exprs = {
        name: f"get(filter(array({quoted(name)}), text -> text NOT IN ({placeholders_sql})), 0)"
        for name in get_string_columns(sessions)
        if placeholders and name != "visitor_id"
    }
    return with_expr_columns(sessions, **exprs)


def fill_by_type(
    sessions: DataFrame, values: Mapping[str, str | bool] = MISSING_VALUE_DEFAULTS
) -> DataFrame:
    """Fill nulls with the default values for fields that the export omits."""
    fill_values = {
        name: values[name] for name in get_existing_columns(sessions, values)
    }
    return sessions.fillna(fill_values) if fill_values else sessions


def coerce_numeric(
    sessions: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast decimal strings to bigint, truncating toward zero; null or invalid values become 0."""
    exprs = {
        name: f"coalesce(try_cast(try_cast({quoted(name)} AS decimal(38, 18)) AS bigint), 0)"
        for name in get_existing_columns(sessions, columns)
    }
    return with_expr_columns(sessions, **exprs)


def parse_times(sessions: DataFrame) -> DataFrame:
    """Parse epoch seconds to ``start_time`` and ``yyyyMMdd`` to a date; invalid values are null."""
    if "visit_start_time" in sessions.columns:
        seconds_expr = "try_cast(visit_start_time AS bigint)"
        sessions = with_expr_columns(
            sessions,
            start_time=f"timestamp_micros(try_multiply({seconds_expr}, 1000000))",
        )
    if dict(sessions.dtypes).get("visit_date", "date") != "date":
        sessions = sessions.withColumn("visit_date", parse_yyyymmdd("visit_date"))
    return sessions


def revenue_features(sessions: DataFrame) -> DataFrame:
    """Add revenue in USD, log revenue and the 0/1 flag ``has_revenue``."""
    if "revenue" not in sessions.columns:
        return sessions
    return with_expr_columns(
        sessions.fillna({"revenue": 0}),
        revenue_usd=to_usd("revenue"),
        log_revenue=log_revenue("revenue"),
        has_revenue="CAST(revenue > 0 AS int)",
    )


def with_calendar_features(sessions: DataFrame) -> DataFrame:
    """Add calendar features from the store-local ``visit_date``, and the UTC session start hour."""
    if "visit_date" in sessions.columns:
        boundary_flags = {
            f"is_{period}_{boundary}": f"if({date_expr} = trunc({date_expr}, '{period}'), 1, 0)"
            for period in ("month", "quarter", "year")
            for boundary, date_expr in (
                ("start", "visit_date"),
                ("end", "date_add(visit_date, 1)"),
            )
        }
        sessions = with_expr_columns(
            sessions,
            visit_year="year(visit_date)",
            visit_month="month(visit_date)",
            visit_day="day(visit_date)",
            visit_weekday="weekday(visit_date)",
            day_of_year="dayofyear(visit_date)",
            iso_week="weekofyear(visit_date)",
            **boundary_flags,
        )
    if "start_time" in sessions.columns:
        sessions = sessions.withColumn("visit_hour", utc_hour("start_time"))
    return sessions


def flatten_sessions(raw: DataFrame, fields: FieldMapping = EXPORT_FIELDS) -> DataFrame:
    """Return one flat, typed session per raw row. Other columns, like ``hit_list``, pass through."""
    return (
        parse_inline(
            raw, [*fields, "custom_dimensions"], lambda df: flatten_json(df, fields)
        )
        .transform(custom_dimensions)
        .transform(parse_times)
        .transform(coerce_numeric)
        .transform(nullify_placeholders)
        .transform(fill_by_type)
        .transform(revenue_features)
    )


def with_canonical_columns(sessions: DataFrame) -> DataFrame:
    """Ensure that sessions of any schema version have ``start_time`` and ``revenue`` columns.

    Each is derived from the first available column: start time, date or epoch seconds; revenue or
    total revenue. Input without a visitor id, time or revenue column raises an error.
    """
    require_columns(sessions, ["visitor_id"])
    time_column = _resolve_column(
        sessions, ["start_time", "visit_date", "visit_start_time"]
    )
    revenue_column = _resolve_column(sessions, ["revenue", "total_revenue"])
    if time_column != "start_time":
        sessions = parse_times(sessions)
    if time_column == "visit_date":
        sessions = sessions.withColumn("start_time", utc_midnight("visit_date"))
    if isinstance(sessions.schema[revenue_column].dataType, StringType):
        sessions = coerce_numeric(sessions, [revenue_column])
    return with_expr_columns(sessions, revenue=f"coalesce({revenue_column}, 0)")


def _resolve_column(sessions: DataFrame, candidates: Sequence[str]) -> str:
    existing_columns = get_existing_columns(sessions, candidates)
    if not existing_columns:
        raise ValueError(f"Input needs one of these columns: {', '.join(candidates)}")
    return existing_columns[0]
