import numpy as np
import pandas as pd
import pytest

from clickvalue.operators import metrics
from clickvalue.plans import evaluation
from clickvalue.schemas import BACKTEST_SCORES_SCHEMA
from tests.builders import make_df, save_table
from tests.support import collect_column, get_sample_data_dir

OUTCOMES_DDL = "p_buy double, target_revenue bigint"


def test_average_precision_is_not_interpolated(spark, many_tasks):
    scored_df = make_df(
        spark, OUTCOMES_DDL, [(0.1, 0), (0.4, 0), (0.35, 9), (0.8, 9), (None, 9)]
    )
    row = metrics.compute_propensity_metrics(scored_df).first()
    assert (row.n, row.average_precision, row.calibration) == (
        4,
        pytest.approx(5 / 6),
        "good",
    )


def test_score_equal_to_threshold_predicts_purchase(spark):
    scored_df = make_df(
        spark,
        OUTCOMES_DDL,
        [(0.0, 5), (0.056, 0), (0.057, 5), (0.9, 5), (0.9, -3), (None, 5)],
    )
    best = metrics.find_best_fbeta_threshold(scored_df).first()
    assert best[:6] == (0.057, pytest.approx(10 / 15), 2, 1, 1, 1)
    assert best[2:] == tuple(
        metrics.build_classification_report(scored_df, 0.057).first()
    )


def test_tied_visitors_share_percentile_across_blocks(spark, many_tasks):
    probabilities = [0.0] * 20 + [0.5] * 9 + [0.7]
    rows = [(f"{n:02d}", p, 10.0) for n, p in enumerate(probabilities)]
    scored_df = make_df(
        spark, "visitor_id string, p_buy double, e_revenue double", rows
    )
    ranked_df = metrics.rank_customers(scored_df, keep=["p_buy"], block_rows=4)
    assert collect_column(ranked_df, "p_buy", "position") == probabilities[::-1]
    percentiles = collect_column(ranked_df, "percentile", "visitor_id")
    assert percentiles == pytest.approx(
        list(100 * pd.Series(probabilities).rank(pct=True))
    )


def reference_isotonic_fit(scored_pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression using the max-min formula over the intervals containing each score."""
    counts = (
        (scored_pdf.target_revenue > 0).groupby(scored_pdf.p_buy).agg(["sum", "size"])
    )
    cum_buyers, cum_sizes = (
        np.concatenate([[0], counts[name].cumsum()]) for name in ("sum", "size")
    )
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        means = (cum_buyers[start + 1 :] - cum_buyers[start]) / (
            cum_sizes[start + 1 :] - cum_sizes[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return counts.index.to_numpy(), fitted


@pytest.fixture(params=["sample", "built"])
def data_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return get_sample_data_dir("sf0.1")
    train_outcomes = [
        ("a", 0.2, 5),
        ("a", 0.2, 5),
        ("b", 0.2, 0),
        ("c", 0.4, 0),
        ("d", 0.6, 5),
        ("e", None, 5),
    ]
    holdout_outcomes = [("a", 0.0, 5), ("b", 0.5, 0), ("c", 1.0, 0), ("d", None, 0)]
    rows = [
        dict(
            zip(
                BACKTEST_SCORES_SCHEMA,
                (visitor_id, fold, model_run, p_buy, None, revenue),
            )
        )
        for fold, model_run, outcomes in (
            (1, 0, train_outcomes),
            (2, 0, holdout_outcomes),
            (3, 1, holdout_outcomes),
        )
        for visitor_id, p_buy, revenue in outcomes
    ]
    return save_table(tmp_path, "backtest_scores", rows, BACKTEST_SCORES_SCHEMA)


def test_calibration_matches_reference_isotonic_fit(spark, many_tasks, data_dir):
    scored_pdf = pd.read_parquet(
        f"{data_dir}/backtest_scores.parquet"
    ).drop_duplicates()
    first_fold_pdf = scored_pdf[scored_pdf.fold == scored_pdf.fold.min()]
    result_pdf = evaluation.isotonic_calibration(spark, data_dir).toArrow().to_pandas()
    assert len(result_pdf) == len(scored_pdf) - len(first_fold_pdf)
    for model_run, run_pdf in result_pdf.groupby("model_run"):
        train_pdf = first_fold_pdf[first_fold_pdf.model_run == model_run]
        expected = (
            np.interp(run_pdf.p_buy, *reference_isotonic_fit(train_pdf))
            if len(train_pdf)
            else np.nan
        )
        np.testing.assert_allclose(run_pdf.p_calibrated, expected, atol=1e-12)
