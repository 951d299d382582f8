"""Incrementally append cleaned sessions to the history table as export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.operators.cleaning import clean_sessions
from clickvalue.operators.reshape import select_columns
from clickvalue.plans import inputs
from clickvalue.plans.ingestion import CLEAN_COLUMNS, flatten_raw_export
from clickvalue.schemas import MONTH_PARTITION_COLUMN, RAW_SESSIONS_SCHEMA
from clickvalue.sources.tables import with_month_partition
from clickvalue.streaming.append import AppendTable
from clickvalue.streaming.files import (
    FILES_PER_BATCH,
    run_available_now,
    foreach_export_batch,
)

TABLE = "session_history"


def extend_history(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    archive_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append cleaned sessions from unprocessed CSV exports and return the full history.

    The first run backfills the table with the cleaned archive from ``archive_dir``. The table is
    partitioned by month, and duplicate, late-arriving and undated sessions are all retained.
    """
    archive_df = _prepare_history_sessions(inputs.archive(spark, archive_dir))
    table = AppendTable(
        spark,
        output_dir,
        TABLE,
        archive_df.schema.toNullable(),
        [MONTH_PARTITION_COLUMN],
    )
    table.append(archive_df, "archive")

    def append_batch(raw: DataFrame, batch_id: int) -> None:
        table.append(_prepare_history_sessions(flatten_raw_export(raw)), batch_id)

    writer = foreach_export_batch(
        spark, inbox, [*RAW_SESSIONS_SCHEMA], append_batch, files_per_batch
    )
    run_available_now(writer, output_dir, TABLE)
    return table.read()


def _prepare_history_sessions(sessions: DataFrame) -> DataFrame:
    return with_month_partition(
        select_columns(clean_sessions(sessions), *CLEAN_COLUMNS)
    )
