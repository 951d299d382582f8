"""Incrementally aggregate valid traffic by day and channel as export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.functions.expressions import aliased_columns
from clickvalue.operators.cleaning import filter_invalid_traffic
from clickvalue.operators.flatten import (
    NESTED_COLUMNS,
    Parser,
    flatten_sessions,
    parse_apart,
    parse_inline,
)
from clickvalue.operators.reshape import with_expr_columns
from clickvalue.operators.traffic import filter_dated_sessions
from clickvalue.streaming.files import (
    FILES_PER_BATCH,
    run_available_now,
    foreach_export_batch,
    create_empty_export,
)
from clickvalue.streaming.upsert import UpsertTable

TABLE = "daily_channel_traffic"
KEYS = ["visit_date", "channel"]
INPUT_COLUMNS = (*KEYS, "device", "geo_network", "totals")
TOTALS = ("sessions", "purchases", "bounces", "transaction_count", "revenue")


def daily_channel_traffic(raw: DataFrame, parser: Parser = parse_inline) -> DataFrame:
    """Aggregate valid sessions, purchases, bounces, transactions and revenue by day and channel."""
    flat_df = parser(raw, NESTED_COLUMNS, flatten_sessions)
    sessions = filter_dated_sessions(filter_invalid_traffic(flat_df)).fillna(
        {"channel": "unknown"}
    )
    return _sum_totals(
        with_expr_columns(sessions, sessions="1", purchases="if(revenue > 0, 1, 0)")
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        *aliased_columns(**{name: f"sum({name})" for name in TOTALS})
    )


def update_daily_traffic(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge unprocessed CSV exports into the daily traffic table and return the table.

    Each batch's totals are added to the stored totals. No watermark is needed, so late-arriving
    sessions always count toward their visit date.
    """
    schema = daily_channel_traffic(
        create_empty_export(spark).select(*INPUT_COLUMNS)
    ).schema
    table = UpsertTable(spark, output_dir, TABLE, schema, KEYS, _sum_totals)

    def merge_batch(raw: DataFrame, batch_id: int) -> None:
        table.merge(daily_channel_traffic(raw, parse_apart), batch_id)

    writer = foreach_export_batch(
        spark, inbox, INPUT_COLUMNS, merge_batch, files_per_batch
    )
    run_available_now(writer, output_dir, TABLE)
    return table.read()
