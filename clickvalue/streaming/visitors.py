"""Incrementally maintain the visitor table by upserting each batch of sessions.

The stored table is the only state. Every column is a sum, a minimum or a maximum, so batches can
be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.functions.dates import utc_month
from clickvalue.functions.expressions import aliased_columns
from clickvalue.streaming.files import (
    FILES_PER_BATCH,
    read_session_stream,
    run_available_now,
)
from clickvalue.streaming.upsert import UpsertTable

TABLE = "visitors"


def summarize_visitors(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by visitor: counts, revenue, first and last times, cohort and latest channel."""
    return _merge_summaries(
        sessions.selectExpr(
            "visitor_id",
            "1 AS sessions",
            "if(revenue > 0, 1, 0) AS purchase_sessions",
            "revenue AS monetary",
            "start_time AS first_time",
            "start_time AS last_time",
            "if(revenue > 0, start_time, NULL) AS last_purchase_time",
            "channel AS last_channel",
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("visitor_id").agg(
        *aliased_columns(
            sessions="sum(sessions)",
            purchase_sessions="sum(purchase_sessions)",
            monetary="sum(monetary)",
            first_time="min(first_time)",
            last_time="max(last_time)",
            last_purchase_time="max(last_purchase_time)",
            cohort_month=utc_month(F.min("first_time")),
            last_channel="max(struct(last_time, last_channel)).last_channel",
        )
    )


def upsert_visitors(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = 16,
) -> DataFrame:
    """Upsert unprocessed session files into the visitor table and return the table."""
    sessions = read_session_stream(spark, inbox, files_per_batch)
    schema = summarize_visitors(sessions).schema
    table = UpsertTable(
        spark, output_dir, TABLE, schema, ["visitor_id"], _merge_summaries, buckets
    )
    writer = sessions.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.merge(summarize_visitors(batch_df), batch_id)
    )
    run_available_now(writer, output_dir, TABLE)
    return table.read()
