"""Test jobs on small synthetic datasets against hand-computed results."""

import json
from math import e, log, sqrt

import pytest

from clickvalue.plans import evaluation, funnels, ingestion, reports
from clickvalue.schemas import (
    BACKTEST_SCORES_SCHEMA,
    FLAT_SESSIONS_SCHEMA,
    RAW_SESSIONS_SCHEMA,
)
from clickvalue.sources.csv_files import read_csv
from tests.builders import actions, make_raw_session, save_table, session
from tests.support import collect_column, collect_by_key, get_latest_stage_path

MICROS_PER_DOLLAR = 1_000_000
SECONDS_PER_DAY = 86_400


@pytest.fixture
def shop(tmp_path) -> str:
    """Write sessions for three visitors and return the data directory.

    Ann purchases on three consecutive days in January, Bob purchases once in March, and Cy has
    two sessions with no purchase.
    """
    rows = [
        *(
            session("ann", day, channel="Social", revenue=10 * MICROS_PER_DOLLAR)
            for day in (0, 1, 2)
        ),
        session("ann", 60, channel="Direct", revenue=-5 * MICROS_PER_DOLLAR),
        session("bob", 40, channel="Direct"),
        session(
            "bob",
            70,
            channel="Direct",
            revenue=20 * MICROS_PER_DOLLAR,
            transaction_count=2,
        ),
        *[session("cy", 5, visit_date=None)] * 2,
    ]
    return save_table(tmp_path, "flat_sessions", rows, FLAT_SESSIONS_SCHEMA)


def save_backtest_scores(data_dir, rows) -> str:
    records = [dict(zip(BACKTEST_SCORES_SCHEMA, row)) for row in rows]
    return save_table(data_dir, "backtest_scores", records, BACKTEST_SCORES_SCHEMA)


def test_kpi_overview(spark, shop):
    rows = collect_by_key(reports.kpi_overview(spark, shop), "channel", "visit_month")
    assert len(rows) == 4 + 3 + 4 + 1
    assert rows["ALL", "ALL"][2:] == pytest.approx(
        (8, 2, 45, 3, 2, 2 / 3, 1 / 3, 1 / 2)
    )
    assert rows["Direct", "ALL"][2:] == pytest.approx((3, 2, 15, 2, 1, 1, 0, 0))
    assert rows["Social", "2022-01"][2:] == pytest.approx((3, 0, 30, 1, 1, 1, 0, 1))
    assert rows["unknown", "unknown"][2:] == (2, 0, 0, 1, 0, 0, 1, None)


def test_cohort_retention(spark, shop):
    columns = [
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_visitors",
        "retention",
    ]
    assert sorted(
        reports.cohort_retention(spark, shop).select(*columns, "revenue").collect()
    ) == [
        ("2022-01", 0, 2, 2, 1.0, 30 * MICROS_PER_DOLLAR),
        ("2022-01", 2, 2, 1, 0.5, -5 * MICROS_PER_DOLLAR),
        ("2022-02", 0, 1, 1, 1.0, 0),
        ("2022-02", 1, 1, 1, 1.0, 20 * MICROS_PER_DOLLAR),
    ]


@pytest.mark.parametrize("job", [reports.kpi_overview, reports.approx_visitor_reach])
def test_channel_named_all_is_not_double_counted_in_grand_total(spark, tmp_path, job):
    rows = [session("1", channel="ALL"), *[session("2", channel="Direct")] * 3]
    result = job(
        spark, save_table(tmp_path, "flat_sessions", rows, FLAT_SESSIONS_SCHEMA)
    )
    assert collect_by_key(result, "channel", "visit_month")["ALL", "ALL"].sessions == 4


def test_ensemble_report(spark, tmp_path):
    """The runs have errors of opposite sign, which offset each other in the ensemble mean."""
    log_revenue = log(101)
    rows = [
        *[("buyer", 6, 0, 0.9, log_revenue + 1, 100)] * 2,
        ("buyer", 6, 1, 0.3, log_revenue - 3, 100),
        ("other", 6, 0, 0.2, 1.0, 0),
        ("other", 6, 1, 0.4, None, 0),
    ]
    result = collect_by_key(
        evaluation.ensemble_report(spark, save_backtest_scores(tmp_path, rows)),
        "metric",
    )
    assert result["average_precision"][2:] == pytest.approx((2, 0.75, 0.25, 1))
    assert result["rmse"][2:] == pytest.approx((2, 2, 1, 1))
    assert result["r2"][2:] == (0, None, None, None)


def test_backtest_ranking(spark, many_tasks, tmp_path):
    rows = [
        *[("b", 6, 0, 0.25, 6.0, 7)] * 2,
        ("b", 6, 1, 0.75, 2.0, 7),
        ("a", 6, 0, 1.0, None, 0),
        ("a", 6, 1, None, 2.0, 0),
        ("c", 6, 0, 0.5, -1.0, 0),
        ("d", 6, 0, 0.5, 6.0, 0),
        ("failed", 6, 0, None, 1.0, 9),
        ("a", 7, 0, 0.0, 1.0, 3),
    ]
    result = evaluation.backtest_ranking(spark, save_backtest_scores(tmp_path, rows))
    columns = [
        "fold",
        "position",
        "visitor_id",
        "final_score",
        "percentile",
        "is_buyer",
    ]
    assert sorted(result.select(*columns).collect()) == [
        (6, 1, "d", 3, 100, 0),
        (6, 2, "a", 2, 62.5, 0),
        (6, 3, "b", 2, 62.5, 1),
        (6, 4, "c", 0, 25, 0),
        (7, 1, "a", 0, 100, 1),
    ]


def test_prediction_errors(spark, tmp_path, caplog):
    rows = [
        *[("a", 6, 0, 0.5, 2.0, 0)] * 2,
        ("b", 6, 0, 0.0, 9.0, 99),
        ("c", 6, 0, None, 1.0, 5),
    ]
    with caplog.at_level("INFO", "clickvalue"):
        result = evaluation.prediction_errors(
            spark, save_backtest_scores(tmp_path, rows)
        )
    overpredicted, underpredicted = sorted(result.collect())
    assert overpredicted[3:] == pytest.approx((0, 1, -1, 1, 1, 0, e - 1, 1 - e, e - 1))
    log_error = log(100)
    assert underpredicted[3:] == pytest.approx(
        (log_error, 0, log_error, log_error, log_error**2, 99, 0, 99, 99)
    )
    assert (
        f"measure=target_revenue, n=2, mean=49.5, std={99 / sqrt(2):.6g}" in caplog.text
    )


def test_cart_retargeting_list(spark, many_tasks, tmp_path):
    def make_cart_session(
        visitor_id, day, *product_names, next_actions=(), **overrides
    ):
        add_to_cart_hit = actions(3)[0] | {
            "product": [{"v2ProductName": name} for name in product_names]
        }
        view_hit = actions(2)[0] | {"product": [{"v2ProductName": "only viewed"}]}
        hits = [view_hit, None, add_to_cart_hit, *actions(*next_actions)]
        start_time = int(day * SECONDS_PER_DAY)
        return make_raw_session(
            visitor_id,
            visit_id=start_time,
            visit_start_time=start_time,
            hit_list=hits,
            **overrides,
        )

    rows = [
        make_cart_session("007", 0, "paid", next_actions=[5, 6]),
        *[make_cart_session("007", 1, "Kid's 9\" Lamp", "(not set)", None)] * 2,
        make_cart_session("007", 2.5, "Bag", "Bag", next_actions=[4, 5]),
        make_cart_session("7", 4),
        make_cart_session("paid at once", 3, "Mug"),
        make_raw_session(
            "paid at once", visit_start_time=3 * SECONDS_PER_DAY, hit_list=actions(6)
        ),
        make_cart_session("staff", 50, "Mug", geo_network={"city": "Mountain View"}),
    ]
    data_dir = save_table(tmp_path, "raw_sessions", rows, RAW_SESSIONS_SCHEMA)
    result = funnels.cart_retargeting_list(spark, data_dir, data_dir)
    products = ["(not set)", "Bag", "Kid's 9\" Lamp"]
    expected = [("007", 2, 1, 1, products), ("7", 1, 0, 0, [])]
    assert sorted(result.drop("last_cart_time").collect()) == expected
    csv_rows = read_csv(
        spark, str(get_latest_stage_path(tmp_path, "cart_retargeting_csv")), {}
    ).collect()
    products_by_visitor = {
        row.visitor_id: json.loads(row.cart_products) for row in csv_rows
    }
    assert products_by_visitor == {"007": products, "7": []}


def test_mobile_flag_is_derived_when_declared_absent(spark, tmp_path):
    rows = [
        make_raw_session(category, device={"deviceCategory": category})
        for category in ("mobile", "tablet")
    ]
    data_dir = save_table(tmp_path, "raw_sessions", rows, RAW_SESSIONS_SCHEMA)
    result = ingestion.preprocess_export(spark, data_dir, absent_fields=["isMobile"])
    assert collect_column(result, "is_mobile", "visitor_id") == [True, False]
    with pytest.raises(ValueError, match="ismobile"):
        ingestion.preprocess_export(spark, data_dir, absent_fields=["ismobile"])
