"""Incrementally ingest funnel records as export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.operators.flatten import parse_apart
from clickvalue.operators.hits import FUNNEL_INPUT_COLUMNS, funnel_sessions
from clickvalue.streaming.append import AppendTable
from clickvalue.streaming.files import (
    FILES_PER_BATCH,
    run_available_now,
    foreach_export_batch,
    create_empty_export,
)

TABLE = "funnel_records"


def ingest_incremental(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append funnel records from unprocessed CSV exports and return the full table.

    Each batch is written exactly once, so an interrupted run neither loses nor duplicates records.
    """
    schema = funnel_sessions(create_empty_export(spark)).schema.toNullable()
    table = AppendTable(spark, output_dir, TABLE, schema)

    def append_batch(raw: DataFrame, batch_id: int) -> None:
        table.append(funnel_sessions(raw, parse_apart), batch_id)

    writer = foreach_export_batch(
        spark, inbox, FUNNEL_INPUT_COLUMNS, append_batch, files_per_batch
    )
    run_available_now(writer, output_dir, TABLE)
    return table.read()
