import logging
from datetime import date

import pytest

from clickvalue.operators import cleaning, flatten
from clickvalue.operators.export_audit import profile_nested_keys, audit_nested_parsing
from clickvalue.plans import ingestion
from clickvalue.schemas import FLAT_SESSIONS_SCHEMA, RAW_SESSIONS_SCHEMA
from clickvalue.sources.csv_files import export_csv
from clickvalue.sources.tables import read_stage
from tests.builders import (
    make_df,
    make_raw_session,
    raw_sessions,
    save_table,
    session,
    sessions,
)
from tests.support import assert_same_rows, collect_column, collect_by_key


def test_numbers_truncate_toward_zero_and_default_to_zero(spark):
    values = ["5", "1.5", -1.9, 7, "1e3", "n/a", "", None, "9007199254740993"]
    raw_df = raw_sessions(
        spark, *(make_raw_session(totals={"hits": value}) for value in values)
    )
    assert collect_column(flatten.flatten_sessions(raw_df), "hits") == [
        5,
        1,
        -1,
        7,
        1000,
        0,
        0,
        0,
        2**53 + 1,
    ]


def test_parses_only_valid_yyyymmdd_dates(spark):
    date_strings = [
        "20240229",
        "20230229",
        "20241301",
        "2024-02-01",
        "202402011",
        "20240201\n",
        None,
    ]
    raw_df = raw_sessions(
        spark, *(make_raw_session(visit_date=value) for value in date_strings)
    )
    assert (
        collect_column(flatten.parse_times(raw_df), "visit_date")
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_null_placeholders_require_exact_match(spark):
    cities = ["(not set)", "", "(not set) ", "(Not Set)"]
    raw_df = raw_sessions(
        spark, *(make_raw_session("", geo_network={"city": city}) for city in cities)
    )
    flat_df = flatten.flatten_sessions(raw_df)
    assert collect_column(flat_df, "city") == [None, None, "(not set) ", "(Not Set)"]
    assert set(collect_column(flat_df, "visitor_id")) == {""}


def test_malformed_row_is_kept_with_defaults(spark):
    # The truncated and wrongly typed values are synthetic.
    malformed = make_raw_session(
        totals='{"hits": "4", "pagev', device=[1], custom_dimensions={"index": 4}
    )
    (row,) = flatten.flatten_sessions(raw_sessions(spark, malformed)).collect()
    assert (row.hits, row.browser, row.dimension_count, row.dimension_value) == (
        0,
        None,
        0,
        "NA",
    )
    assert (row.keyword, row.is_video_ad, row.is_true_direct) == ("NA", True, False)


def test_invalid_traffic_filter_boundary_cases(spark):
    sessions_df = sessions(
        spark,
        session("nulls"),
        session("busy", hits=500, time_on_site=0),
        session("cased", city="mountain view", network_domain="Google.example"),
        session("refund", revenue=-5, bounces=1),
        session("bot", hits=501, time_on_site=0),
        session("crawler", pageviews=501, bounces=1),
        session("script", browser="x CT_JOB_ID y"),
        session("office", network_domain="corp.google.example"),
        session("bounced order", revenue=5, bounces=1),
        session("instant order", revenue=5, pageviews=1, time_on_site=0),
    )
    assert collect_column(
        cleaning.filter_invalid_traffic(sessions_df), "visitor_id"
    ) == ["nulls", "busy", "cased", "refund"]


def test_sources_are_grouped_by_first_matching_rule(spark):
    expected_groups = {
        "Mail.Google.example": "google",
        "youtube.google.example": "google",
        "yt.be": "youtube",
        "ytxbe": "ytxbe",
        "(DIRECT)": "direct",
        "redirect.example": "redirect.example",
        None: "unknown",
    }
    sessions_df = sessions(
        spark, *(session(source_name=name) for name in expected_groups)
    )
    assert collect_column(cleaning.clean_sessions(sessions_df), "source_name") == list(
        expected_groups.values()
    )


def test_calendar_features_at_year_boundary(spark):
    sessions_df = sessions(spark, session(day=365, hour=23.5), session(visit_date=None))
    new_year, undated = flatten.with_calendar_features(sessions_df).collect()
    assert (new_year.visit_weekday, new_year.iso_week, new_year.visit_hour) == (
        6,
        52,
        23,
    )
    assert (
        new_year.is_quarter_start,
        new_year.is_year_start,
        new_year.is_year_end,
    ) == (1, 1, 0)
    assert (undated.visit_year, undated.is_month_start) == (None, 0)


def test_preprocess_skips_missing_columns_and_derives_is_mobile(spark):
    struct_df = spark.sql(
        "SELECT '042' AS visitor_id, struct('mobile' AS deviceCategory) AS device"
    )
    expected = {"visitor_id": "042", "device_category": "mobile", "is_mobile": True}
    assert cleaning.preprocess(struct_df).first().asDict() == expected

    raw_df = raw_sessions(spark, make_raw_session(device={"deviceCategory": "mobile"}))
    assert (
        cleaning.preprocess(raw_df.drop("totals", "hit_list")).first().is_mobile is None
    )


@pytest.mark.parametrize("largest, was_micros", [(1_000_000, False), (1_000_001, True)])
def test_infers_revenue_unit_from_max_amount(spark, largest, was_micros):
    revenue_df = make_df(spark, "revenue bigint", [(2,), (largest,)]).repartition(2)
    normalized_df = cleaning.normalize_revenue_unit(revenue_df)
    assert collect_column(normalized_df, "revenue_usd", "revenue")[0] == (
        2e-6 if was_micros else 2
    )


@pytest.mark.parametrize(
    "order_values, was_micros",
    [
        ([1, 19_999], False),
        ([1, 20_001], True),
        ([1, 10_000, 10**9], False),
        ([], False),
    ],
)
def test_infers_revenue_unit_from_median_order_value(spark, order_values, was_micros):
    buyers_df = make_df(
        spark,
        "spent bigint, orders bigint",
        [(9, 0), *((2 * v, 2) for v in order_values)],
    )
    is_micros = cleaning.detect_micros_by_order_value(buyers_df, "spent", "orders")
    assert buyers_df.select(is_micros).first()[0] is was_micros


@pytest.mark.parametrize(
    "columns, seconds",
    [
        ("timestamp_seconds(5) AS start_time, DATE'1970-01-02' AS visit_date", 5),
        ("DATE'1970-01-02' AS visit_date, 7 AS visit_start_time", 86_400),
        ("7 AS visit_start_time", 7),
    ],
)
def test_time_and_revenue_use_first_available_column(spark, columns, seconds):
    result_df = flatten.with_canonical_columns(
        spark.sql(f"SELECT '1' visitor_id, 3 total_revenue, {columns}")
    )
    assert result_df.selectExpr("unix_seconds(start_time)", "revenue").first() == (
        seconds,
        3,
    )


@pytest.mark.parametrize("dropped", [["visitor_id"], ["revenue", "total_revenue"]])
def test_missing_id_or_revenue_columns_raise(spark, dropped):
    with pytest.raises(ValueError, match=dropped[0]):
        flatten.with_canonical_columns(sessions(spark, session()).drop(*dropped))


def test_audit_counts_wrong_json_type_as_unparseable(spark):
    values = [None, "", {}, {"a": None}, [1], "5", '"text"']
    audit_df = audit_nested_parsing(
        raw_sessions(spark, *(make_raw_session(device=value) for value in values))
    )
    assert collect_by_key(audit_df, "column_name")["device"][1:5] == (2, 1, 1, 3)


def test_profiles_nested_keys_at_any_depth(spark):
    raw_df = raw_sessions(
        spark,
        make_raw_session(
            totals={"a": {"b": {"c": 5}}, "flag": True, "never": None, "note": "{}"}
        ),
        make_raw_session(
            totals="{'a': {'b': {'c': '5'}}, 'flag': True, 'Flag': '(none)'}"
        ),
    )
    actual = {
        path: row[2:]
        for path, row in collect_by_key(profile_nested_keys(raw_df), "key_path").items()
    }
    assert actual == {
        "a.b.c": (2, 2, 1, False),
        "flag": (2, 2, 1, False),
        "Flag": (1, 0, 0, True),
        "note": (1, 1, 1, False),
    }


def test_cleaning_is_consistent_between_archive_and_export(spark, tmp_path):
    raw_df = raw_sessions(
        spark,
        make_raw_session(
            "042", traffic_source={"source": "FB.com"}, totals={"hits": "3"}
        ),
        make_raw_session("42", geo_network={"city": "Mountain View"}),
    )
    export_path = export_csv(raw_df, str(tmp_path), "export")
    archive_df = cleaning.clean_sessions(
        ingestion.flatten_csv_export(spark, export_path)
    )
    export_df = ingestion.preprocess_sessions(spark, export_path, file_format="csv")
    assert collect_column(export_df, "visitor_id") == ["042"]
    assert_same_rows(
        *(df.select(*ingestion.CLEAN_COLUMNS) for df in (export_df, archive_df))
    )


def test_rerun_overwrites_only_its_own_stage(spark, tmp_path, caplog):
    save_table(tmp_path, "raw_sessions", [make_raw_session()], RAW_SESSIONS_SCHEMA)
    archive_rows = [session("kept"), session("junk", city="Mountain View")]
    data_dir = output_dir = save_table(
        tmp_path, "flat_sessions", archive_rows, FLAT_SESSIONS_SCHEMA
    )
    ingestion.preprocess_export(spark, data_dir, output_dir)
    with caplog.at_level(logging.INFO, "clickvalue"):
        for _ in range(2):
            ingestion.clean_archive(spark, data_dir, output_dir)
    for stage in ("train", "scoring"):
        assert read_stage(spark, output_dir, stage).count() == 1
    assert "read 2 sessions, removed 1 (50.00%), kept 1" in caplog.text
