import numpy as np
import pandas as pd
import pytest

from clickvalue.operators import distributions, profiling
from clickvalue.operators.cohorts import bin_visitors_by_session_count
from clickvalue.operators.reshape import get_top_k
from clickvalue.operators.traffic import estimate_reach
from clickvalue.plans import quality, reports
from clickvalue.plans.reports_sql import KPI_OVERVIEW
from clickvalue.schemas import FLAT_SESSIONS_SCHEMA
from tests.builders import make_df, generate_sessions, save_table, session, sessions
from tests.support import (
    collect_column,
    connect_duckdb,
    get_sample_data_dir,
    collect_by_key,
)


def test_constant_and_empty_columns_are_dropped_unless_protected(spark, tmp_path):
    rows = [
        session("1", 0, channel="it's", city="Ash", browser="a"),
        session("2", 1, channel="it's", browser="A"),
    ]
    result = quality.informative_sessions(
        spark, save_table(tmp_path, "flat_sessions", rows, FLAT_SESSIONS_SCHEMA)
    )
    non_constant_columns = [
        "visitor_id",
        "visit_id",
        "start_time",
        "visit_date",
        "browser",
        "city",
    ]
    assert result.columns == [*non_constant_columns, "bounces", "new_visits", "revenue"]
    assert result.count() == 2


def test_detects_nulls_and_json_like_columns(spark):
    df = make_df(
        spark,
        "a string, b string, c int",
        [(None, " {", 1), (None, None, 2), ("[x", "", 3)],
    )
    assert profiling.profile_nulls(df).collect() == [("a", 2, 2 / 3), ("b", 1, 1 / 3)]
    assert profiling.find_json_like_columns(df) == ["a"]


@pytest.mark.parametrize(
    "values", [[0.1 * n for n in range(11)], [2.5, 2.5], [-9.0, 0.3, 0.6, 7.0]]
)
def test_histogram_matches_numpy(spark, values):
    histogram_df = distributions.compute_histogram(
        make_df(spark, "x double", zip([*values, None])), ["x"], 10, (-1, 3)
    )
    counts, edges = np.histogram(np.clip(values, -1, 3), 10)
    assert collect_column(histogram_df, "n", "bin") == counts.tolist()
    assert collect_column(histogram_df, "lower_edge", "bin") == pytest.approx(
        edges[:-1]
    )


def test_top_k_assigns_distinct_positions_to_duplicates(spark):
    df = make_df(
        spark,
        "id string, amount int",
        [("b", 5), ("a", 5), ("a", 5), ("c", None), ("d", 9)],
    )
    assert get_top_k(df, "amount", 3, ["id"]).collect() == [
        (1, "d", 9),
        (2, "a", 5),
        (3, "a", 5),
    ]


def test_session_counts_above_cap_go_to_overflow_bin(spark):
    df = sessions(spark, *[session("042")] * 3, *[session("42")] * 2)
    assert dict(bin_visitors_by_session_count(df, cap=2).collect()) == {"2": 1, "2+": 1}


@pytest.fixture(params=["sample", "built"])
def data_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return get_sample_data_dir("sf0.1")
    rows = [*generate_sessions(), session("", visit_date=None)]
    return save_table(tmp_path, "flat_sessions", rows, FLAT_SESSIONS_SCHEMA)


def test_approx_reach_is_within_five_percent(spark, data_dir):
    estimates = collect_by_key(
        reports.approx_visitor_reach(spark, data_dir), "channel", "visit_month"
    )
    exact_rows = connect_duckdb(data_dir).sql(KPI_OVERVIEW).to_arrow_table().to_pylist()
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["channel"], row["visit_month"]]
        assert estimate.sessions == row["sessions"]
        for metric in ("visitors", "buyers"):
            assert estimate[metric] == pytest.approx(row[metric], rel=0.05, abs=2)


def test_approx_reach_is_unaffected_by_duplicate_rows(spark):
    archive_df = spark.read.parquet(
        f"{get_sample_data_dir('sf0.1')}/flat_sessions.parquet"
    )
    baseline_reach, reach_with_duplicates = (
        set(estimate_reach(df).drop("sessions").collect())
        for df in (archive_df, archive_df.union(archive_df).repartition(5))
    )
    assert baseline_reach == reach_with_duplicates


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    archive_pdf = pd.read_parquet(f"{data_dir}/flat_sessions.parquet").assign(
        sessions=1
    )
    measures = ["sessions", "hits", "pageviews", "time_on_site", "revenue"]
    totals = archive_pdf.groupby("visitor_id")[measures].sum()
    estimates = reports.approx_visitor_percentiles(spark, data_dir).collect()
    assert len(estimates) == 70
    for row in estimates:
        values = totals.loc[(totals.revenue > 0) == bool(row.buyer_flag), row.measure]
        assert row.visitors == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * len(
            values
        ) - 1
