"""Ingestion jobs that flatten and clean sessions from raw exports and the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from clickvalue.concurrency import run_concurrently
from clickvalue.functions.expressions import aliased_columns
from clickvalue.functions.money import log_revenue
from clickvalue.operators import cleaning, export_audit, flatten, undeclared
from clickvalue.operators.flatten import parse_apart
from clickvalue.operators.reshape import select_columns
from clickvalue.plans import inputs
from clickvalue.reporting import LOG
from clickvalue.schemas import (
    FLAT_SESSIONS_SCHEMA,
    MONTH_PARTITION_COLUMN,
    get_existing_columns,
)
from clickvalue.sources.csv_files import read_sessions
from clickvalue.sources.tables import (
    read_and_union_parts,
    ensure_min_partitions,
    write_sessions,
    write_stage,
)
from clickvalue.sources.versions import get_current_version_path
from clickvalue.sources.workspace import new_scratch_path, materialize_as_parquet

FLAT_COLUMNS = (*FLAT_SESSIONS_SCHEMA, "revenue_usd", "log_revenue")
CLEAN_COLUMNS = (
    *(name for name in FLAT_SESSIONS_SCHEMA if name not in cleaning.LOW_SIGNAL_COLUMNS),
    "network_type",
)
PREPROCESSED_COLUMNS = (
    *CLEAN_COLUMNS,
    "listed_hits",
    "visit_year",
    "visit_month",
    "visit_weekday",
    "visit_hour",
    "log_revenue",
)

ARCHIVE_STAGE = "train"
EXPORT_STAGE = "scoring"


def flatten_csv_export(
    spark: SparkSession, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten a raw CSV export into typed sessions and write them to the ``flat_sessions`` stage.

    The stage also includes calendar features, which the returned DataFrame omits.
    """
    sessions = flatten_raw_export(read_sessions(spark, export_path))
    written_df = write_sessions(
        flatten.with_calendar_features(sessions), output_dir, "flat_sessions"
    )
    return select_columns(written_df, *sessions.columns)


def flatten_all_fields(
    spark: SparkSession, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw CSV export with one string column per nested key found in any row.

    Logs the fields that ``flatten_csv_export`` would drop, and returns the written data unpivoted
    to one row per value. If two field names differ only in case, reading the ``all_fields`` stage
    requires ``spark.sql.caseSensitive``.
    """
    raw = read_sessions(spark, export_path).drop(*export_audit.LIST_COLUMNS)
    entries_df = undeclared.with_field_entries(raw)
    fields = undeclared.discover_fields(entries_df)
    LOG.info(
        "Undeclared fields: %s",
        ", ".join(undeclared.find_undeclared_fields(fields)) or "none",
    )

    def write_and_unpivot(df: DataFrame) -> DataFrame:
        pivoted_df = write_stage(
            undeclared.pivot_entries(df, fields), output_dir, "all_fields"
        )
        key_cols = get_existing_columns(
            raw, ["visitor_id", "visit_id", "visit_start_time"]
        )
        return undeclared.unpivot_fields(pivoted_df, key_cols, fields)

    if len(set(map(str.lower, fields))) == len(fields):
        return write_and_unpivot(entries_df)
    # Use a separate SparkSession so that case sensitivity does not affect the caller's other jobs.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", True)
    return materialize_as_parquet(
        write_and_unpivot(materialize_as_parquet(entries_df, case_sensitive_spark)),
        spark,
    )


def flatten_raw_export(raw: DataFrame) -> DataFrame:
    """Flatten a raw export into sessions, parsing it once and using Python only where needed."""
    without_hits_df = raw.drop("hit_list")
    return parse_apart(
        without_hits_df, flatten.NESTED_COLUMNS, flatten.flatten_sessions, FLAT_COLUMNS
    )


def clean_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive and write it to the ``train`` stage.

    Removes invalid traffic, fills missing values and normalizes traffic sources.
    """
    observation = Observation()
    clean_df = cleaning.clean_sessions(inputs.archive(spark, data_dir), observation)
    return _write_clean_sessions(clean_df, observation, output_dir, ARCHIVE_STAGE)


def preprocess_sessions(
    spark: SparkSession,
    export_path: str,
    output_dir: str | None = None,
    stage: str = EXPORT_STAGE,
    file_format: str = "parquet",
    absent_fields: Sequence[str] = (),
) -> DataFrame:
    """Flatten and clean a raw ``parquet`` or ``csv`` export and write it to ``stage``.

    See ``preprocess_export`` for ``absent_fields``.
    """
    if file_format == "csv":
        raw = read_sessions(spark, export_path)
    else:
        raw = spark.read.load(export_path, format=file_format)
    return _preprocess(ensure_min_partitions(raw), absent_fields, output_dir, stage)


def preprocess_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str = EXPORT_STAGE,
    absent_fields: Sequence[str] = (),
) -> DataFrame:
    """Clean the latest export with the same rules as the archive and write it to ``stage`` for scoring.

    Nested strings have no schema, so ``absent_fields`` declares the keys missing from this export.
    Their columns are omitted, except that a missing ``isMobile`` is derived from the device category.
    """
    return _preprocess(
        inputs.read_raw_export(spark, data_dir), absent_fields, output_dir, stage
    )


def _preprocess(
    raw: DataFrame, absent_fields: Sequence[str], output_dir: str | None, stage: str
) -> DataFrame:
    observation = Observation()
    sessions = cleaning.preprocess(
        raw, flatten.exclude_fields(absent_fields), observation, parse_apart
    )
    clean_df = select_columns(
        sessions, *get_existing_columns(sessions, PREPROCESSED_COLUMNS)
    )
    return _write_clean_sessions(clean_df, observation, output_dir, stage)


def _write_clean_sessions(
    clean: DataFrame, tally: Observation, output_dir: str | None, stage: str
) -> DataFrame:
    written_df = write_sessions(clean, output_dir, stage).drop(MONTH_PARTITION_COLUMN)
    read_count = tally.get.get("read", 0)
    removed_count = tally.get.get("removed", 0)
    LOG.info(
        "Stage %s: read %d sessions, removed %d (%.2f%%), kept %d",
        stage,
        read_count,
        removed_count,
        100 * removed_count / max(read_count, 1),
        read_count - removed_count,
    )
    return written_df


def merge_session_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the archive and the flattened export into one table and return monthly totals.

    Each batch is written with its own schema; the ``all_sessions`` stage has the merged schema.
    """
    target_dir = output_dir or new_scratch_path(spark)
    export_df = flatten_raw_export(inputs.read_raw_export(spark, data_dir))
    run_concurrently(
        spark,
        [
            lambda: write_stage(
                inputs.archive(spark, data_dir), target_dir, "archive_batch"
            ),
            lambda: write_stage(export_df, target_dir, "export_batch"),
        ],
    )
    batch_paths = [
        get_current_version_path(spark, target_dir, name)
        for name in ("archive_batch", "export_batch")
    ]
    combined_df = write_sessions(
        read_and_union_parts(spark, batch_paths), target_dir, "all_sessions"
    )
    return combined_df.groupBy(
        *aliased_columns(visit_month=MONTH_PARTITION_COLUMN)
    ).agg(
        *aliased_columns(
            sessions="count(*)",
            visitors="count(DISTINCT visitor_id)",
            revenue="sum(revenue)",
            rows_without_usd="count_if(revenue_usd IS NULL)",
            revenue_usd="sum(revenue_usd)",
        )
    )


def export_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's malformed nested values, which flattening treats as empty."""
    return export_audit.audit_nested_parsing(inputs.read_raw_export(spark, data_dir))


def export_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the export's nested objects to detect new or uninformative fields."""
    return export_audit.profile_nested_keys(inputs.read_raw_export(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar features used by reports and models for each archived session."""
    sessions = select_columns(
        inputs.archive(spark, data_dir),
        "visitor_id",
        "visit_id",
        "start_time",
        "visit_date",
    )
    return flatten.with_calendar_features(sessions)


def normalize_revenue_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether the archive's revenue is in micros and normalize it to USD."""
    sessions = cleaning.normalize_revenue_unit(inputs.archive(spark, data_dir))
    revenue_df = select_columns(
        sessions, "visitor_id", "visit_id", "start_time", "was_micros", "revenue_usd"
    )
    return revenue_df.withColumn("log_revenue_usd", log_revenue("revenue_usd"))
