from datetime import timedelta

import pytest

from clickvalue.operators import churn, folds
from clickvalue.operators.folds import FoldSchedule, build_time_folds
from tests.builders import START_DATE, generate_sessions, session, sessions
from tests.support import collect_column, collect_by_key

SHORT_SCHEDULE = FoldSchedule(feature_days=4, target_days=2, step_days=3)


@pytest.mark.parametrize(
    "last_day, inclusive_end, count",
    [(637, False, 7), (380, False, 2), (380, True, 3), (9, True, 0)],
)
def test_folds_must_end_within_date_range(spark, last_day, inclusive_end, count):
    sessions_df = sessions(spark, session(day=0), session(day=last_day))
    for time_column in ("visit_date", "start_time"):
        time_folds = build_time_folds(
            sessions_df, FoldSchedule(), time_column, inclusive_end, at_least=0
        )
        assert time_folds.count == count


def test_fewer_than_three_folds_raises(spark):
    with pytest.raises(ValueError, match="2 folds"):
        build_time_folds(sessions(spark, session(day=0), session(day=380)))
    with pytest.raises(ValueError, match="0 folds"):
        build_time_folds(sessions(spark, session(visit_date=None)))


@pytest.mark.parametrize("schedule", [SHORT_SCHEDULE, FoldSchedule(2, 1, 5)])
def test_sessions_are_assigned_to_every_covering_window(spark, schedule):
    sessions_df = sessions(
        spark, *(session(day=day) for day in range(30)), session(visit_date=None)
    )
    time_folds = build_time_folds(sessions_df, schedule)
    expected = {
        (
            fold + 1,
            START_DATE + timedelta(fold * schedule.step_days + day),
            day >= schedule.feature_days,
        )
        for fold in range(time_folds.count)
        for day in range(schedule.total_days)
    }
    assigned_df = time_folds.all_sessions(sessions_df).select(
        "fold", "visit_date", "in_target"
    )
    assert sorted(assigned_df.collect()) == sorted(expected)
    train_dates = {
        day
        for fold, day, in_target in expected
        if fold <= time_folds.count - 2 and not in_target
    }
    assert collect_column(
        time_folds.train_sessions(sessions_df), "visit_date", "visit_date"
    ) == sorted(train_dates)


def test_purchase_on_feature_cutoff_date_counts_toward_target(spark):
    sessions_df = sessions(
        spark,
        session("seen", 0, revenue=1),
        session("seen", 4, revenue=70),
        session("seen", 6, revenue=900),
        session("refunded", 3),
        session("refunded", 5, revenue=-8),
        session("unseen", 5, revenue=50),
        session("last", 13),
    )
    first_fold_df = folds.fold_targets(
        sessions_df, build_time_folds(sessions_df, SHORT_SCHEDULE)
    ).filter("fold = 1")
    labels = first_fold_df.select("visitor_id", "target_revenue", "bought").collect()
    assert sorted(labels) == [("refunded", -8, 0), ("seen", 70, 1)]


def test_inter_purchase_times_match_consecutive_purchase_gaps(spark, many_tasks):
    rows = [
        *generate_sessions(days=40),
        *(session("owl", 0, hour, revenue=1) for hour in (23.5, 24.25)),
    ]
    purchases = sorted(
        {(row["visitor_id"], row["start_time"]) for row in rows if row["revenue"] > 0}
    )
    expected = [
        (curr[0], (curr[1] - prev[1]).days)
        for prev, curr in zip(purchases, purchases[1:])
        if prev[0] == curr[0]
    ]
    gaps_df = churn.inter_purchase_times(sessions(spark, *rows)).orderBy(
        "visitor_id", "purchase_time"
    )
    assert gaps_df.select("visitor_id", "gap_days").collect() == expected
    assert ("owl", 0) in expected


def test_churn_requires_recency_above_lapse_threshold_and_skips_empty_folds(spark):
    sessions_df = sessions(
        spark,
        session("gone", 0, revenue=1),
        session("edge", 1, revenue=1),
        session("late", 11, revenue=1),
        session("late", 13, revenue=1),
        session("last", 15),
    )
    time_folds = build_time_folds(
        sessions_df, SHORT_SCHEDULE, "start_time", inclusive_end=True
    )
    labels = collect_by_key(
        churn.churn_labels(sessions_df, time_folds, lapse=5), "fold", "visitor_id"
    )
    assert {key: (row.recency_days, row.churn) for key, row in labels.items()} == {
        (1, "gone"): (6, 1),
        (1, "edge"): (5, 0),
        (4, "late"): (2, 0),
    }
    assert churn.lapse_days(sessions_df) is None
    assert set(
        collect_column(churn.compute_buyer_churn(sessions_df, None), "churned")
    ) == {0}
