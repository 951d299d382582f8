from types import SimpleNamespace

import pytest

from clickvalue.__main__ import main
from clickvalue.plans import inputs
from clickvalue.schemas import FLAT_SESSIONS_SCHEMA
from clickvalue.sources import workspace
from clickvalue.sources.csv_files import (
    export_csv,
    read_csv,
    read_extract,
    read_sessions,
)
from clickvalue.sources.tables import (
    read_and_union_parts,
    read_stage,
    read_table,
    write_stage,
)
from tests.builders import make_df, make_raw_session, raw_sessions, save_table, session
from tests.support import assert_same_rows, collect_column, get_latest_stage_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "007",
    'say "hi", twice',
    '"',
    '""',
    "line\nbreak",
    "line\r\nbreak",
    "return\ronly",
    "ends with \\",
    '\\"',
    "café\N{ZERO WIDTH SPACE} €",
    "#no comment",
    "x" * 300_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_df(
        spark,
        "text string, id int, last string",
        [(text, i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    )
    path = export_csv(df.coalesce(1), str(tmp_path), "texts")
    assert_same_rows(read_csv(spark, path, {"id": "int"}), df)


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'visit_id,visitor_id\r\n1,007\r\n2,"08"\r\n')
    assert read_sessions(spark, str(tmp_path)).collect() == [(1, "007"), (2, "08")]


def test_export_supports_append_and_preview(spark, tmp_path):
    raw_df = raw_sessions(spark, make_raw_session("007"))
    for _ in range(3):
        path = export_csv(raw_df, str(tmp_path), "export", append=True)
    assert read_sessions(spark, path).count() == 3
    preview_df = read_sessions(spark, path, ["channel", "visitor_id"], limit=1)
    assert preview_df.collect() == [("Direct", "007")]


def test_header_mismatch_raises_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("visitor_id,channel\n1,Direct\n")
    (tmp_path / "b.csv").write_text("channel,visitor_id\nSocial,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sessions(spark, str(tmp_path)).collect()


def test_analytics_export_headers_are_mapped_to_column_names(spark, tmp_path):
    export_path = tmp_path / "raw_sessions.csv"
    export_path.write_text("date,fullVisitorId,hits,visitId\n20240101,007,[],5\n")
    expected = {
        "visit_date": "20240101",
        "visitor_id": "007",
        "hit_list": "[]",
        "visit_id": 5,
    }
    assert inputs.read_raw_export(spark, str(tmp_path)).first().asDict() == expected


def test_reads_input_table_from_csv(spark, tmp_path):
    (tmp_path / "visitor_scores.csv").write_text("visitor_id,p_buy\n007,0.5\n")
    assert inputs.visitor_scores(spark, str(tmp_path)).collect() == [("007", 0.5)]


def test_manifest_points_to_latest_successful_extract(spark, tmp_path):
    output_dir = str(tmp_path)
    manifest_path = tmp_path / "numbers" / "manifest.txt"
    export_csv(spark.range(9), output_dir, "numbers")
    failing_df = spark.range(5).filter("raise_error('made-up failure') IS NULL")
    with pytest.raises(Exception, match="made-up failure"):
        export_csv(failing_df, output_dir, "numbers")
    assert read_extract(spark, output_dir, "numbers").count() == 9
    for row_count in (2, 0):
        export_csv(spark.range(row_count), output_dir, "numbers")
        assert (
            collect_column(read_extract(spark, output_dir, "numbers"), "id", "id")
            == ["0", "1"][:row_count]
        )
    files = sorted(get_latest_stage_path(output_dir, "numbers").glob("*.csv"))
    assert manifest_path.read_text().split() == [f"file:{file}" for file in files]


def test_stage_file_count_scales_with_partition_size(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    configure("spark.sql.shuffle.partitions", "64")
    skewed_month_expr = "if(id % 3 = 0, 99, id % 20) AS month"
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        skewed_month_expr, "sha2(string(id), 256) AS text"
    )
    assert write_stage(df, str(tmp_path), "mixed", ["month"]).count() == 60_000
    partition_dirs = get_latest_stage_path(tmp_path, "mixed").glob("month=*")
    file_counts = {
        path.name: len(list(path.glob("*.parquet"))) for path in partition_dirs
    }
    assert file_counts["month=99"] >= 3 and sum(file_counts.values()) < 2 * 21


def test_export_logs_output_path(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "clickvalue"):
        path = export_csv(spark.range(1), str(tmp_path), "numbers")
    assert path in caplog.text


def test_empty_partitioned_stage_preserves_schema(spark, tmp_path):
    write_stage(
        make_df(spark, "a int, b string", []),
        str(tmp_path),
        "empty",
        partition_by=["b"],
    )
    assert read_stage(spark, str(tmp_path), "empty").dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]


def test_rerun_replaces_stage_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    previous_df = write_stage(spark.range(1), output_dir, "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        write_stage(
            spark.range(5).filter("raise_error('made-up failure') IS NULL"),
            output_dir,
            "numbers",
        )
    assert read_stage(spark, output_dir, "numbers").count() == 1
    write_stage(spark.range(3), output_dir, "numbers")
    assert (read_table(spark, output_dir, "numbers").count(), previous_df.count()) == (
        3,
        1,
    )


def test_parts_are_unioned_by_column_name(spark, tmp_path):
    write_stage(make_df(spark, "a int, b string", [(1, "x")]), str(tmp_path), "old")
    write_stage(make_df(spark, "c double, a bigint", [(0.5, 2)]), str(tmp_path), "new")
    combined_df = read_and_union_parts(
        spark, [str(get_latest_stage_path(tmp_path, stage)) for stage in ("old", "new")]
    )
    assert combined_df.orderBy("a").collect() == [(1, "x", None), (2, None, 0.5)]


@pytest.mark.parametrize("stage", ["", ".", "..", "../other", "/absolute", "a/b"])
def test_stage_name_validation_prevents_path_traversal(spark, tmp_path, stage):
    with pytest.raises(ValueError, match="stage name"):
        write_stage(spark.range(1), str(tmp_path), stage)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = workspace.materialize_as_parquet(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_app_scratch_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_cli_runs_job(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "UTC")
    data_dir = save_table(
        tmp_path,
        "flat_sessions",
        [session(revenue=n) for n in range(5)],
        FLAT_SESSIONS_SCHEMA,
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "top_revenue_sessions",
            "--data-dir",
            data_dir,
            "--count",
            "2",
            "--save",
            output_path,
        ]
    )
    assert collect_column(spark.read.parquet(output_path), "revenue", "position") == [
        4,
        3,
    ]
