"""Test that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from clickvalue.catalog import JOBS
from clickvalue.schemas import (
    AUDIENCE_SCHEMA,
    BACKTEST_SCORES_SCHEMA,
    FLAT_SESSIONS_SCHEMA,
    RAW_SESSIONS_SCHEMA,
    VISITOR_SCORES_SCHEMA,
)
from tests.builders import make_raw_session, save_table, session
from tests.support import assert_same_rows, connect_duckdb, get_sample_data_dir


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def barren_shop(tmp_path_factory) -> str:
    """Write a dataset with no purchases or repeat visits.

    Most columns are null or constant, so most ratios are undefined.
    """
    data_dir = tmp_path_factory.mktemp("barren")
    flat_rows = [session(f"0{day}", day) for day in (0, 1, 70, 130, 131, 200, 390, 400)]
    flat_rows += [
        session("undated", 5, visit_date=None),
        session("refund", 9, revenue=-1_000_000),
    ]
    # The malformed values are synthetic.
    raw_rows = [
        make_raw_session("1", channel=None),
        make_raw_session("01", totals='{"hits": ', hit_list="?"),
    ]
    visitors = [{"visitor_id": visitor_id} for visitor_id in ("1", "01", "2")]
    nonbuyer_fields = {"buyer_flag": 0, "revenue_sum": 0, "transactions_sum": 0}
    zero_propensity_fields = {
        "p_buy": 0.0,
        "e_revenue": 3.0,
        "has_purchased": 0,
        "hibernation_flag": 1,
    }
    segments = [
        {"segment_name": name} for name in ("Hot Prospects", "Unheard Of", None)
    ]
    tiers = [{"tier": name} for name in ("Stars", "Stars", None)]
    backtest_rows = [
        {**visitor, "fold": fold, "model_run": 0, "target_revenue": 0, **scores}
        for visitor in visitors * 2
        for fold, scores in ((6, {"p_buy": 0.25, "e_revenue": 4.0}), (7, {}))
    ]
    audience_rows = [
        visitor | nonbuyer_fields | segment
        for visitor, segment in zip(visitors, segments)
    ]
    score_rows = [
        visitor | zero_propensity_fields | tier
        for visitor, tier in zip(visitors, tiers)
    ]
    save_table(data_dir, "flat_sessions", flat_rows, FLAT_SESSIONS_SCHEMA)
    save_table(data_dir, "raw_sessions", raw_rows, RAW_SESSIONS_SCHEMA)
    save_table(data_dir, "audience", audience_rows, AUDIENCE_SCHEMA)
    save_table(data_dir, "visitor_scores", score_rows, VISITOR_SCORES_SCHEMA)
    return save_table(
        data_dir, "backtest_scores", backtest_rows, BACKTEST_SCORES_SCHEMA
    )


def _assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(_get_reference_sql(name)).to_arrow_table()
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def checks(request, spark, barren_shop) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison. They run concurrently, as each mostly waits."""
    data_dirs = {
        "sample": get_sample_data_dir("sf0.01"),
        "odd": get_sample_data_dir("odd"),
        "barren": barren_shop,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["name"], case["shop"]): pool.submit(
                _assert_job_matches_sql, spark, case["name"], data_dirs[case["shop"]]
            )
            for case in selected_cases
        }


REQUIRES_EDGE_CASE_TABLES = pytest.mark.skipif(
    not Path(get_sample_data_dir("odd")).exists(), reason="no odd tables"
)


@pytest.mark.parametrize(
    "shop", ["sample", pytest.param("odd", marks=REQUIRES_EDGE_CASE_TABLES), "barren"]
)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(checks, name, shop):
    checks[name, shop].result()
