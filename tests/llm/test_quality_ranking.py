import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickvalue.llm.quality_ranking import (
    find_best_quantile,
    fit_ranker,
    garbled,
    preferences_from_labels,
    rank_documents,
    text_features,
    threshold_at_quantile,
)
from clickvalue.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    generate_text,
    values,
)
from tests.support import get_sample_data_dir


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_ranker_trained_on_adjacent_noise_levels_orders_held_out_documents(spark):
    rng = random.Random(13)
    noise_levels = [doc_id % 4 for doc_id in range(120)]
    docs_df = documents(
        spark,
        [
            generate_text(rng, 60).replace(" ", "# ", 15 * level)
            for level in noise_levels
        ],
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(60) if noise_levels[doc_id] < 3]
    weights = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    held_out_rows = values(
        rank_documents(docs_df, weights).where("doc_id > 60"), "strength", "doc_id"
    )
    assert [noise_levels[doc_id] for _, doc_id in held_out_rows] == sorted(
        noise_levels[61:], reverse=True
    )


def test_weights_strengths_and_quantile_match_reference_newton_fit(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 40).replace(" ", "# ", rng.randrange(30)) for _ in range(60)
    ]
    quality = np.array([text.count("#") + rng.randrange(8) < 20 for text in texts])
    good_ids = np.flatnonzero(quality).tolist()
    bad_ids = np.flatnonzero(~quality).tolist()
    pairs = sorted(
        {(rng.choice(good_ids[:9]), rng.choice(bad_ids[:9])) for _ in range(40)}
    )
    winners, losers = np.array(pairs).T
    features = text_features(pa.array(texts))
    noise_features = text_features(garbled(pa.array(texts)))
    diffs = np.vstack(
        [
            features[winners] - features[losers],
            features[winners] - noise_features[winners],
        ]
    )
    # The optimal weights are a linear combination of the feature differences, so Newton's method
    # can solve for the dual coefficients instead.
    gram = diffs @ diffs.T
    dual_coefs = np.zeros(len(diffs))
    for _ in range(50):
        error_probs = 1 / (1 + np.exp(gram @ dual_coefs))
        jacobian = (
            0.1 * np.eye(len(dual_coefs))
            + (error_probs * (1 - error_probs))[:, None] * gram
        )
        dual_coefs -= np.linalg.solve(jacobian, 0.1 * dual_coefs - error_probs)

    docs_df = documents(spark, texts)
    weights = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    assert weights == pytest.approx(dual_coefs @ diffs, abs=5e-3)
    ranked_df = rank_documents(docs_df, weights)
    strengths = features @ weights
    assert [row[1] for row in values(ranked_df, "doc_id", "strength")] == pytest.approx(
        strengths
    )
    quantile = find_best_quantile(
        ranked_df, labels(spark, list(enumerate(map(int, quality))))
    )
    min_errors = min(
        ((strengths >= threshold) != quality).sum() for threshold in strengths
    )
    assert (
        (strengths >= np.quantile(strengths, quantile)) != quality
    ).sum() == min_errors


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = ["a", None, "bc", "", "Déjà vu", " ", "one two three", "z"]
    unbatched_features = np.vstack(
        [text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(text_features(pa.array(texts)), unbatched_features)


def test_rejects_unseen_gibberish_formatted_like_good_prose(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_data_dir("sf0.1"), t)
        for t in ("documents", "labels")
    )
    weights = fit_ranker(
        docs_df, preferences_from_labels(labels_df.where("doc_id % 3 > 0"))
    )
    held_out_df = docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    ranked_pdf = (
        rank_documents(held_out_df, weights)
        .select("text", "quality", "strength")
        .toPandas()
    )
    threshold = ranked_pdf.strength.quantile(1 - ranked_pdf.quality.mean())
    assert ((ranked_pdf.strength >= threshold) == ranked_pdf.quality).mean() > 0.995

    rng = random.Random(4)
    good_texts = ranked_pdf.text[ranked_pdf.quality == 1][:200]
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in good_texts
    ]
    strengths = rank_documents(documents(spark, gibberish), weights).toPandas().strength
    assert (strengths < threshold).mean() > 0.98


def test_preference_pairs_are_capped_and_rank_good_above_bad(spark):
    labels_df = spark.range(2000).selectExpr(
        "id AS doc_id", "CAST(id % 5 > 0 AS int) AS quality"
    )
    pairs = preferences_from_labels(labels_df, max_pairs=80).collect()
    assert len(pairs) == 80
    assert all(winner % 5 and not loser % 5 for winner, loser in pairs)


def test_threshold_uses_quantile_of_all_documents_and_keeps_ties(spark):
    strengths = [-3.0, -2.0, 1.0, 1.0, 1.0, 4.0, 5.0]
    ranked_df = spark.createDataFrame(
        enumerate(strengths), "doc_id long, strength double"
    )
    predictions = values(
        threshold_at_quantile(ranked_df, 0.5), "doc_id", "predicted", "score"
    )
    assert [row[1] for row in predictions] == [0, 0, 1, 1, 1, 1, 1]
    assert predictions[2][2] == 0.5
    quantile = find_best_quantile(ranked_df, labels(spark, [(3, 0), (5, 1), (6, None)]))
    assert quantile == pytest.approx(0.75)


def test_handles_edge_case_rows(spark):
    labels_df = labels(
        spark, [(None, 1), (1, 0), (2, None), (5, 1), (5, 1), (6, 0), (9, 1)]
    )
    weights = fit_ranker(
        make_edge_case_documents(spark), preferences_from_labels(labels_df)
    )
    ranked_df = rank_documents(make_edge_case_documents(spark), weights)
    result = threshold_at_quantile(ranked_df, find_best_quantile(ranked_df, labels_df))
    assert_preserves_columns(result, "strength")
    scores = values(result, "text", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({(text or "", score) for text, score in scores}) == 6


def test_all_documents_tie_without_preferences(spark):
    empty_labels_df = labels(spark, [])
    for texts in ([], ["one", "two words"]):
        docs_df = documents(spark, texts)
        ranked_df = rank_documents(
            docs_df, fit_ranker(docs_df, preferences_from_labels(empty_labels_df))
        )
        result = threshold_at_quantile(
            ranked_df, find_best_quantile(ranked_df, empty_labels_df)
        )
        assert values(result, "score", "predicted") == [(0.5, 1)] * len(texts)
