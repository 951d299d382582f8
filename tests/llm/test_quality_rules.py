import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickvalue.llm.line_crf import LineCrf
from clickvalue.llm.quality_rules import (
    PRIOR_MODEL,
    apply_quality_rules,
    fit_line_model,
)
from clickvalue.sources.tables import read_table
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    generate_text,
    values,
    words_of,
)
from tests.support import get_sample_data_dir

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def compute_path_score(model, features, path):
    transition_score = sum(
        model.transitions[label_pair] for label_pair in itertools.pairwise(path)
    )
    return features @ model.weights @ path + transition_score


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = itertools.product((0, 1), repeat=7)
    scores = {path: compute_path_score(model, features, path) for path in paths}
    best_path = max(scores, key=scores.get)
    decoded = model.decode(np.vstack([features, features]), np.array([0, 7, 7, 14]))
    assert tuple(decoded) == best_path * 2

    batch = features[None], np.array([best_path])
    loss, gradient = model.loss(*batch)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[best_path]
    )
    delta = 1e-6 * rng.normal(size=7)
    perturbed_model = LineCrf(
        model.weights + delta[:3], model.transitions + delta[3:].reshape(2, 2)
    )
    assert perturbed_model.loss(*batch)[0] - loss == pytest.approx(
        gradient @ delta, abs=1e-10
    )


def test_base_metrics_match_brute_force(spark, any_limits):
    fragments = [" ", " ", "\n", "\r\n", "a ", "a ", "b ", "é🙂", "|", "<b>", "\xa0"]
    fragments += ["a b a b a b a b\n"]
    rng = random.Random(10)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    result = apply_quality_rules(documents(spark, texts), PRIOR_MODEL)
    assert [row[1:] for row in values(result, "doc_id", *BASE_METRIC_COLUMNS)] == list(
        map(base_counts, texts)
    )


def test_filters_documents_by_content_share(spark):
    rng = random.Random(11)
    menu = " | ".join(generate_text(rng, 13).split())
    texts = [
        f"{menu}\n\n{generate_text(rng, 75)}.",
        f"{generate_text(rng, 25)}.\n\n{menu}",
    ]
    result = apply_quality_rules(documents(spark, texts), PRIOR_MODEL)
    assert values(result, "doc_id", "boilerplate_lines", "content_share", "kept") == [
        (0, [0], 0.75, True),
        (1, [2], 0.5, False),
    ]


def test_trained_model_rejects_bad_documents_that_prior_keeps(spark):
    rng = random.Random(12)
    good_texts = [
        f"{generate_text(rng, 30)}.\n{generate_text(rng, 30)}." for _ in range(100)
    ]
    texts = good_texts + [text.replace(".", "") for text in good_texts]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(0, 200, 2)]
    )
    docs_df = documents(spark, texts)
    assert apply_quality_rules(docs_df, PRIOR_MODEL).filter("kept").count() == 200
    kept_df = apply_quality_rules(docs_df, fit_line_model(docs_df, labels_df)).filter(
        "kept"
    )
    assert values(kept_df, "doc_id") == [(doc_id,) for doc_id in range(100)]


def test_handles_edge_case_rows(spark):
    labels_df = labels(
        spark, [(None, 1), (1, 0), (2, None), (5, 1), (5, 1), (6, 0), (6, 1), (9, 1)]
    )
    result = apply_quality_rules(
        make_edge_case_documents(spark),
        fit_line_model(make_edge_case_documents(spark), labels_df),
    )
    assert_preserves_columns(result, "n_words", "kept")
    assert all(
        row[1:] == base_counts(row[0])
        for row in values(result, "text", *BASE_METRIC_COLUMNS)
    )
    assert values(result.filter("kept"), "doc_id") == [
        (None,),
        (-5,),
        (4,),
        (5,),
        (5,),
        (2**62,),
    ]


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    assert fit_line_model(empty_df, labels(spark, [])) is PRIOR_MODEL
    assert apply_quality_rules(empty_df, PRIOR_MODEL).collect() == []


def test_viterbi_breaks_ties_in_favor_of_content():
    tied_model = LineCrf(np.zeros(1), np.eye(2))
    assert tied_model.decode(np.ones((3, 1)), np.array([0, 3])).all()


def test_keeps_held_out_good_documents_with_added_menu_and_footer(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    # The menu and footer are synthetic boilerplate.
    menu = "Home\nAbout us\nProducts\nNews\nLog in\n"
    footer = "\nCopyright 2031 Shop\nTerms of use"
    page_text = F.concat(F.lit(menu), "text", F.lit(footer))
    pages_df = apply_quality_rules(
        held_out_df.filter("NOT base_failed").withColumn("text", page_text), model
    )
    line_count = F.size(F.split("text", "\n"))
    rows = pages_df.select("quality", "kept", "boilerplate_lines", line_count).collect()
    good_rows = [row[1:] for row in rows if row.quality]
    assert np.mean([kept for kept, _, _ in good_rows]) >= 0.99
    assert (
        np.mean([{*range(5), n - 2, n - 1} <= set(lines) for _, lines, n in good_rows])
        >= 0.95
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.02
