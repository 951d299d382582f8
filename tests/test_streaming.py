import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickvalue.operators.hits import funnel_sessions
from clickvalue.schemas import (
    EXPORT_COLUMN_MAPPING,
    FLAT_SESSIONS_SCHEMA,
    RAW_SESSIONS_SCHEMA,
)
from clickvalue.sources.csv_files import export_csv
from clickvalue.streaming.append import AppendTable
from clickvalue.streaming.daily_traffic import update_daily_traffic
from clickvalue.streaming.files import run_available_now, foreach_export_batch
from clickvalue.streaming.funnel import ingest_incremental
from clickvalue.streaming.history import extend_history
from clickvalue.streaming.upsert import UpsertTable
from clickvalue.streaming.visitors import upsert_visitors, summarize_visitors
from tests.builders import (
    actions,
    make_df,
    generate_sessions,
    make_raw_session,
    raw_sessions,
    save_table,
    session,
    sessions,
)
from tests.support import assert_same_rows, collect_by_key, get_latest_stage_path


def test_funnel_records_are_appended_exactly_once_across_restarts(spark, tmp_path):
    duplicate_session = make_raw_session("007", hit_list=actions(2, 3))
    # The truncated hit list is synthetic test data.
    batches = [
        [duplicate_session, make_raw_session("7", visit_date=None, hit_list="[{'ty")],
        [duplicate_session],
        [],
    ]
    for rows in batches:
        if rows:
            input_dir = export_csv(
                raw_sessions(spark, *rows), str(tmp_path), "inbox", append=True
            )
        result = ingest_incremental(spark, input_dir, str(tmp_path), files_per_batch=1)
    assert_same_rows(result, funnel_sessions(raw_sessions(spark, *sum(batches, []))))


def write_raw_export(path, *rows, order=slice(None), without=()):
    """Write raw sessions as a CSV with analytics export headers and one unexpected column."""
    path.parent.mkdir(exist_ok=True)
    export_pdf = pd.DataFrame(
        rows, columns=[*RAW_SESSIONS_SCHEMA, "unasked"][order]
    ).drop(columns=[*without])
    column_to_header = {
        column: header for header, column in EXPORT_COLUMN_MAPPING.items()
    }
    export_pdf.rename(columns=column_to_header).to_csv(path, index=False)


def test_streams_accept_any_header_order_and_resume_from_checkpoint(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    base_dir = str(tmp_path)
    archive_rows = [session("old"), session("staff", city="Mountain View")]
    save_table(tmp_path, "flat_sessions", archive_rows, FLAT_SESSIONS_SCHEMA)

    def run_streams():
        result_dfs = (
            ingest_incremental(spark, str(input_dir), base_dir).select(
                "visitor_id", "n_hits"
            ),
            update_daily_traffic(spark, str(input_dir), base_dir).select(
                "channel", "sessions"
            ),
            extend_history(spark, str(input_dir), base_dir, base_dir).select(
                "visitor_id", "session_month"
            ),
        )
        return [sorted(df.collect()) for df in result_dfs]

    cart_session = make_raw_session("007", hit_list=actions(2, 3))
    write_raw_export(input_dir / "monday [1].csv", cart_session)
    write_raw_export(
        input_dir / "tuesday.csv.gz",
        make_raw_session("7", visit_date="?"),
        order=slice(None, None, -1),
    )
    (input_dir / "empty.csv").touch()
    run_streams()
    write_raw_export(
        input_dir / "wednesday.csv", cart_session, order=slice(None, None, -1)
    )
    assert (
        run_streams()
        == run_streams()
        == [
            [("007", 2), ("007", 2), ("7", 0)],
            [("Direct", 2)],
            [
                ("007", "2023-11"),
                ("007", "2023-11"),
                ("7", "undated"),
                ("old", "2022-01"),
            ],
        ]
    )


def test_missing_required_header_raises_with_file_and_header_names(spark, tmp_path):
    write_raw_export(
        tmp_path / "inbox" / "short.csv", make_raw_session(), without=["visitor_id"]
    )
    with pytest.raises(
        Exception, match="short.csv lacks required headings: fullVisitorId"
    ):
        ingest_incremental(spark, str(tmp_path / "inbox"), str(tmp_path))


def test_large_input_file_is_split_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    write_raw_export(tmp_path / "inbox" / "large.csv", *[make_raw_session()] * 100)
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            n for _, n in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    writer = foreach_export_batch(
        spark, str(tmp_path / "inbox"), ["visitor_id"], record_partition_sizes
    )
    run_available_now(writer, str(tmp_path), "shares")
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 100


def test_append_is_idempotent_across_failures_and_retries(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "numbers", spark.range(0).schema)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(spark.range(5).where("raise_error('made-up failure') IS NULL"), 1)
    assert table.read().isEmpty()
    for part_id in (11, 1, 1):
        table.append(spark.range(2), part_id)
    assert table.read().count() == 4


def test_late_arriving_session_is_aggregated_by_event_date(spark, tmp_path):
    purchase_totals = {"transactionRevenue": "5", "pageviews": "4"}
    excluded_session = make_raw_session(geo_network={"city": "Mountain View"})
    batches = [
        [
            make_raw_session(),
            make_raw_session(visit_date="20231115"),
            make_raw_session(visit_date="20240501"),
            excluded_session,
        ],
        [
            make_raw_session(totals=purchase_totals),
            make_raw_session(channel="(not set)"),
            make_raw_session(visit_date="?"),
        ],
        [excluded_session],
    ]
    for rows in batches:
        input_dir = export_csv(
            raw_sessions(spark, *rows), str(tmp_path), "inbox", append=True
        )
        result = update_daily_traffic(spark, input_dir, str(tmp_path))
    daily_df = result.selectExpr("string(visit_date)", "channel", "sessions", "revenue")
    assert sorted(daily_df.collect()) == [
        ("2023-11-14", "Direct", 2, 5),
        ("2023-11-14", "unknown", 1, 0),
        ("2023-11-15", "Direct", 1, 0),
        ("2024-05-01", "Direct", 1, 0),
    ]


def test_incremental_visitor_upserts_match_batch_result(spark, tmp_path):
    rows = generate_sessions()
    input_dir = str(tmp_path / "inbox")
    batches = [
        [*rows[:400], session("mover", 90, channel="Social")],
        [*rows[400:], session("mover", 90, channel="Direct"), session("mover", 90)],
        [session("mover", 0, 23, channel="Video")],
    ]
    for batch in batches:
        sessions(spark, *batch).write.mode("append").parquet(input_dir)
        result = upsert_visitors(spark, input_dir, str(tmp_path))
    assert_same_rows(result, summarize_visitors(sessions(spark, *sum(batches, []))))
    assert collect_by_key(result, "visitor_id")["mover"][-2:] == ("2022-01", "Social")


def counts(spark, *ids):
    return make_df(spark, "id int, n bigint", [(key, 1) for key in ids])


def make_counter_table(spark, output_dir):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    schema = counts(spark).schema
    return UpsertTable(
        spark, str(output_dir), "counts", schema, ["id"], sum_counts, buckets=4
    )


def test_small_batches_write_deltas_until_compaction(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    written_row_counts = []
    batches = [range(20), [0, 20], [0], [], [0, 1, 20]]
    for batch_id, ids in enumerate(batches):
        table.merge(counts(spark, *ids), batch_id)
        written_row_counts.append(
            len(pd.read_parquet(get_latest_stage_path(tmp_path, "counts")))
        )
        merged_keys = pd.Series(
            [key for batch in batches[: batch_id + 1] for key in batch]
        )
        assert sorted(table.read().collect()) == sorted(
            merged_keys.value_counts().items()
        )
    assert written_row_counts == [20, 2, 1, 0, 21]


def test_small_batch_reads_only_affected_buckets(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.merge(counts(spark, *range(40)), 0)
    target_bucket, other_bucket, *_ = sorted(
        get_latest_stage_path(tmp_path, "counts").glob("bucket*")
    )
    key = int(pd.read_parquet(target_bucket).id[0])

    # Add a synthetic file with mismatched column types so that any read of its values fails.
    pd.DataFrame({"id": ["trap"], "n": ["trap"]}).to_parquet(
        other_bucket / "trap.parquet"
    )
    table.merge(counts(spark, key), 1)
    assert pd.read_parquet(
        get_latest_stage_path(tmp_path, "counts")
    ).values.tolist() == [[key, 2]]


def test_failed_and_replayed_batches_leave_table_unchanged(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.merge(counts(spark, 7), 0)
    table.merge(counts(spark, 7), 0)

    # Simulate the partial output of an interrupted write.
    uncommitted_dir = tmp_path / "counts" / "v000002-batch1-whole"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert table.read().collect() == [(7, 1)]

    table.merge(counts(spark, 7), 1)
    assert table.read().collect() == [(7, 2)]
