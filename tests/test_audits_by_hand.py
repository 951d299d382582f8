"""Tests for audits and summaries on small synthetic datasets with hand-computed expected results."""

from datetime import UTC, date, datetime
from math import exp, log, pi, sqrt

import pytest
from pytest import approx

from clickvalue.operators import churn, folds
from clickvalue.plans import campaigns, evaluation, quality, reports, segmentation
from clickvalue.schemas import (
    AUDIENCE_SCHEMA,
    BACKTEST_SCORES_SCHEMA,
    FLAT_SESSIONS_SCHEMA,
    VISITOR_SCORES_SCHEMA,
)
from tests.builders import make_df, save_table, session
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write two purchases and a refund (Ann), internal traffic (Bob) and a duplicated bot row with a null date."""
    ann = {"country": "Peru", "device_category": "mobile"}
    bob = {
        "country": "Chad",
        "city": "Mountain View",
        "bounces": 1,
        "transaction_count": 2,
    }
    rows = [
        session(
            "ann", 0, channel="Social", revenue=10, total_revenue=20, hits=2, **ann
        ),
        session(
            "ann", 7, channel="Direct", revenue=10, total_revenue=10, hits=4, **ann
        ),
        session(
            "ann", 30, channel="Direct", revenue=-4, total_revenue=5, hits=4, **ann
        ),
        session("bob", 7, channel="Direct", revenue=40, hits=6, **bob),
        *[session("robot", 2, visit_date=None, hits=501, time_on_site=0)] * 2,
    ]
    return save_table(
        tmp_path_factory.mktemp("shop"), "flat_sessions", rows, FLAT_SESSIONS_SCHEMA
    )


def save(data_dir, table_name: str, schema: dict, rows: list[tuple]) -> str:
    return save_table(
        data_dir, table_name, [dict(zip(schema, row)) for row in rows], schema
    )


@pytest.fixture
def lists(tmp_path) -> str:
    """Write an audience with two buyers ($100 and $300 orders) and a prospect, plus scores for two visitors."""
    audience_rows = [
        ("042", "B0", "High-Value", 1, 200_000_000, 2, 0.5),
        ("7", "B1", "Recent", 1, 300_000_000, 1, 0.5),
        ("8", "N0", "Warm", 0, 0, 0, 0.1),
        ("9", None, None, 0, 0, 0, None),
    ]
    score_rows = [("42", 0.5, 1.0, "Stars", 0, 0), ("7", 0.1, 1.0, None, 1, 0)]
    save(tmp_path, "audience", AUDIENCE_SCHEMA, audience_rows)
    return save(tmp_path, "visitor_scores", VISITOR_SCORES_SCHEMA, score_rows)


def test_revenue_quality(spark, shop):
    row = collect_by_key(quality.revenue_quality(spark, shop), "column_name")["revenue"]
    assert row[1:9] == approx((6, 0, 2, 3, 1, 1 / 3, 1 / 2, 1 / 6))
    assert row[9:15] == approx((-4, 40, 56 / 6, 5, sqrt((1816 - 56**2 / 6) / 5), 4))
    # Two equal values and one larger value have skewness sqrt(3) on both raw and log scales.
    assert row[15:] == approx((sqrt(3), sqrt(3)))


def test_revenue_consistency(spark, shop):
    row = quality.revenue_consistency(spark, shop).first()
    assert row[:6] == (6, 3, 40, 1, 1, 2)
    assert row[6:] == approx(
        (0.75, sqrt(1 / 8), 0.5, 0.505, 0.525, 0.75, 0.975, 0.995, 1)
    )


def test_cardinality_profile(spark, shop):
    rows = collect_by_key(quality.cardinality_profile(spark, shop), "column_name")
    assert "visitor_id" not in rows
    assert rows["country"][1:] == (2, 2, 0, 0, "Peru", 0.75, 1, 1)
    assert rows["metro"][1:] == (0, 0, 0, 0, None, None, None, None)


def test_junk_audit(spark, shop):
    rows = collect_by_key(quality.junk_audit(spark, shop), "junk_class")
    assert (
        rows["internal"][1:]
        == rows["tracking_error"][1:]
        == approx((1, 1 / 6, 40, 40, 40))
    )
    assert rows["bot"][1:] == approx((2, 1 / 3, 0, 0, 0))
    assert rows["fake_whale"][1:] == (0, 0, 0, None, None)
    assert rows["any"][1:] == approx((3, 1 / 2, 40, 40 / 3, 40))
    assert rows["clean"][1:] == approx((3, 1 / 2, 16, 16 / 3, 10))


def test_class_balance(spark, shop):
    rows = collect_by_key(quality.class_balance(spark, shop), "stage", "grain")
    assert rows["raw", "session"][2:] == (6, 3, 3, 1 / 2, 1)
    assert rows["raw", "visitor"][2:] == approx((3, 2, 1, 2 / 3, 1 / 2))
    assert rows["clean", "session"][2:] == approx((3, 2, 1, 2 / 3, 1 / 2))
    assert rows["clean", "visitor"][2:] == (1, 1, 0, 1, 0)


def test_engagement_density(spark, shop):
    rows = collect_by_key(
        quality.engagement_density(spark, shop), "measure", "has_revenue", "grid_point"
    )
    assert {key[:2] for key in rows} == {("hits", 0), ("hits", 1)} and len(rows) == 400
    bandwidth = 2 * 3**-0.2
    kernel_sum = sum(
        exp(-((3 + distance / bandwidth) ** 2) / 2) for distance in (0, 2, 4)
    )
    density = kernel_sum / (3 * bandwidth * sqrt(2 * pi))
    assert rows["hits", 1, 0][3:] == approx((2 - 3 * bandwidth, bandwidth, density))
    assert rows["hits", 1, 199][3:] == approx((6 + 3 * bandwidth, bandwidth, density))


def test_daily_traffic(spark, shop):
    assert sorted(reports.daily_traffic(spark, shop).collect()) == [
        (date(2022, 1, 1), 1, 1, 10, approx(log(10))),
        (date(2022, 1, 8), 2, 2, 50, approx(log(50))),
        (date(2022, 1, 31), 1, 0, -4, None),
    ]


def test_dimension_performance(spark, shop):
    rows = collect_by_key(
        reports.dimension_performance(spark, shop), "attribute", "category"
    )
    assert len(rows) == 5
    assert rows["channel", "Direct"][2:] == approx(
        (3, 2, 2 / 3, 46, 46 / 3, 3 / 6, 46 / 56)
    )
    assert rows["country", "Chad"][2:] == approx((1, 1, 1, 40, 40, 1 / 6, 40 / 56))


def test_top_dimension_values(spark, shop):
    assert sorted(reports.top_dimension_values(spark, shop).collect()) == [
        *[("country", "revenue", 1, "Chad", 40), ("country", "revenue", 2, "Peru", 16)],
        *[("country", "sessions", 1, "Peru", 3), ("country", "sessions", 2, "Chad", 1)],
    ]


def test_revenue_concentration_is_not_inflated_by_ties_at_cutoff(spark, tmp_path):
    revenues = [50, 10, 10, 10, 5, 5, 4, 3, 2, 1, 0, -7]
    rows = [session(str(i), revenue=revenue) for i, revenue in enumerate(revenues)]
    data_dir = save_table(tmp_path, "flat_sessions", rows, FLAT_SESSIONS_SCHEMA)
    assert sorted(reports.revenue_concentration(spark, data_dir).collect()) == [
        *[(1, 10, 1, 50, 50, 0.5), (5, 10, 1, 50, 50, 0.5)],
        *[(10, 10, 2, 60, 10, 0.6), (20, 10, 3, 70, 10, 0.7)],
    ]


def test_visitor_engagement_bins(spark, shop):
    assert sorted(reports.visitor_engagement_bins(spark, shop).collect()) == [
        *[("bounces", "0", 2), ("bounces", "1", 1)],
        *[
            ("hits", "10-30", 1),
            ("hits", "100+", 1),
            ("hits", "5-10", 1),
            ("new_visits", "0", 3),
        ],
        *[("pageviews", "2", 1), ("pageviews", "4", 1), ("pageviews", "6", 1)],
        *[("sessions", "1", 1), ("sessions", "2", 1), ("sessions", "3", 1)],
    ]


def test_visitor_cohort_table(spark, shop):
    rows = collect_by_key(reports.visitor_cohort_table(spark, shop), "visitor_id")
    assert rows["ann"][3:5] == ("2022-01", "2022-01")
    assert rows["ann"][5:] == approx((3, 16, 2, 30, 0, 1, 1, 1, 1, log(17), 2 / 3, 8))
    assert rows["robot"][5:] == (1, 0, 0, 0, 28, 0, 0, 0, 0, 0, 0, 0)


def test_retention_by_acquisition(spark, shop):
    rows = collect_by_key(
        reports.retention_by_acquisition(spark, shop), "attribute", "category"
    )
    assert rows["channel", "Social"][2:] == (1, 1, 1, 30)
    assert (
        rows["channel", "Direct"][2:] == rows["channel", "unknown"][2:] == (1, 0, 0, 0)
    )
    assert rows["continent", "unknown"][2:] == approx((3, 1 / 3, 1 / 3, 10))


def test_session_quality(spark, shop):
    rows = collect_by_key(
        reports.session_quality(spark, shop), "device_category", "hit_band"
    )
    assert len(rows) == 3 + 2 + 3 + 1
    assert rows["mobile", "2-5"][2:] == approx((3, 1 / 2, 0, 0, 2, 10 / 3, 30))
    assert rows["unknown", "ALL"][2:] == approx((3, 1 / 2, 2, 1 / 3, 2, 336, 10))
    assert rows["ALL", "6-10"][2:] == approx((1, 1 / 6, 2, 1, 2, 6, 30))


def test_fold_summary_pools_class_weight_across_training_folds(spark):
    rows = [
        (1, "TRAIN", 1, 6.0),
        *[(1, "TRAIN", 0, 0.0)] * 2,
        *[(2, "TRAIN", 0, 0.0)] * 2,
    ]
    schema = "fold int, split_type string, bought int, target_log_revenue double"
    summary = collect_by_key(
        folds.summarize_folds(make_df(spark, schema, [*rows, (3, "VAL", 1, 5.0)])),
        "fold",
    )
    assert summary[1][2:] == (3, 1, approx(1 / 3), 2, 6, True, 2)
    assert summary[2][2:] == (2, 0, 0, 0, 0, True, 2)
    assert summary[3][2:] == (1, 1, 1, 5, 5, True, None)


def test_overlaps_count_distinct_visitors(spark):
    rows = [("a", "TRAIN", 0), ("a", "TRAIN", 1), ("b", "TRAIN", 0), ("a", "VAL", 0)]
    df = make_df(spark, "visitor_id string, split_type string, bought int", rows)
    overlaps = collect_by_key(
        folds.count_split_overlap(df), "population", "split_a", "split_b"
    )
    assert overlaps["visitors", "TRAIN", "VAL"][3:8] == (2, 1, 1, 1, 0)
    assert overlaps["buyers", "TRAIN", "VAL"][3:8] == (1, 0, 0, 1, 0)
    assert folds.count_id_overlap(df.filter("bought = 1"), df).first()[:5] == (
        1,
        2,
        1,
        0,
        1,
    )


def test_churn_summary(spark):
    window = datetime(2022, 1, 1, tzinfo=UTC), datetime(2022, 9, 1, tzinfo=UTC)
    buyers = [(1, 1, 0, 90), (1, 0, 1, 20), (1, 0, 0, 10), (2, 1, 0, 70)]
    schema = """feature_start timestamp, target_end timestamp, fold int, churn int,
        purchased_in_target int, recency_days int"""
    labels_df = make_df(spark, schema, [(*window, *buyer) for buyer in buyers])
    summary = collect_by_key(churn.summarize_churn(labels_df), "fold")
    assert summary[1][3:] == approx((3, 1, 1, 1 / 3, 40))
    assert summary[2][3:] == (1, 1, 0, 1, 70)


def test_lift_capture_breaks_top_score_ties_by_visitor_id(spark, tmp_path):
    scores = [
        ("b", 0.5, 2.0, 0),
        ("a", 0.25, 4.0, 30),
        ("a", 0.25, 4.0, 30),
        ("c", 0.2, 1.0, 10),
    ]
    scores += [*((str(i), 0.15, 1.0, 0) for i in range(7)), ("failed", None, 1.0, 99)]
    rows = [(visitor_id, 6, 0, *values) for visitor_id, *values in scores]
    data_dir = save(tmp_path, "backtest_scores", BACKTEST_SCORES_SCHEMA, rows)
    (row,) = evaluation.lift_capture(spark, data_dir).collect()
    assert tuple(row) == approx((6, 0, 10, 1, 1, 30, 0.75, 5, 1.25))


def test_compare_segments_preserves_leading_zeros_in_ids(spark, lists):
    rows = collect_by_key(
        segmentation.compare_segments(spark, lists), "segment_name", "tier"
    )
    assert rows["ALL", "ALL"][2:] == (5, 1, 3, 1)
    assert rows["Recent", "unassigned"][2:] == (1, 1, 0, 0)
    assert rows["absent", "Stars"][2:] == (1, 0, 0, 1)
    assert (
        rows["High-Value", "absent"][2:]
        == rows["unassigned", "ALL"][2:]
        == (1, 0, 1, 0)
    )


def test_breakeven_pivot_imputes_order_value_for_prospects(spark, lists):
    rows = collect_by_key(
        campaigns.breakeven_pivot(spark, lists), "segment_name", "margin_pct"
    )
    assert len(rows) == 3 * 4
    assert rows["High-Value", 20][2:] == approx((100, 0.25, 0.5, 0.75, 1))
    assert rows["Warm", 50][2:] == approx((160, 5 / 80, 10 / 80, 15 / 80, 20 / 80))
