"""Tests for the toxicity classifier. All sentences and insults are synthetic test data."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickvalue.llm import string_kernel, toxicity
from clickvalue.llm.string_kernel import LandmarkIndex
from clickvalue.llm.toxicity import Sentences, fit_svm, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    generate_text,
    values,
)
from tests.support import collect_column

INSULTS = ["blockhead", "dimwit", "numbskull", "dullard", "buffoon"]


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for positions in itertools.combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            if (
                skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[pos] for pos in positions)] += (
                    string_kernel.DECAY**skipped
                )
        return weights

    def dot_product(a: Counter, b: Counter) -> float:
        return sum(weight * b[subsequence] for subsequence, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    cosine = (
        dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5
        if a and b
        else 0
    )
    return cosine**string_kernel.KERNEL_DEGREE


def page(rng: random.Random, insult: str = "") -> str:
    sentences = [
        generate_text(rng, rng.randint(3, 15)) for _ in range(rng.randint(1, 8))
    ]
    index = rng.randrange(len(sentences))
    sentences[index] = f"{generate_text(rng, 2)} {insult} {sentences[index]}"
    return ". ".join(sentences) + "."


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    insults = [rng.choice(INSULTS) for _ in range(100)] + [""] * 300
    docs_df = documents(spark, [page(rng, insult) for insult in insults])
    return fit_toxicity(
        docs_df, make_labels_df(spark, [int(bool(insult)) for insult in insults])
    )


def compute_toxicity_scores(spark, model, texts) -> np.ndarray:
    return np.array(
        collect_column(
            score_toxicity(documents(spark, texts), model), "toxicity", "doc_id"
        )
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    rng = random.Random(0)
    words = ["".join(rng.choices("abcé𐐨", k=rng.randrange(14))) for _ in range(2100)]
    similarities = LandmarkIndex(words[:6]).similarities(pa.array(words))
    for i in [*range(60), *range(2040, 2100)]:
        assert similarities[i] == pytest.approx(
            [reference_kernel(words[i], word) for word in words[:6]]
        )


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    labels = rng.choice([1, -1], 300)
    sample_weights = rng.uniform(0.1, 9, 300)
    features = rng.normal(0.5, size=(300, 5)) * labels[:, None]
    coefficients = fit_svm(features, labels * sample_weights, 0.1)
    slack = np.maximum(1 - labels * (features @ coefficients), 0)
    assert 0.1 * coefficients == pytest.approx(
        slack * labels * sample_weights @ features
    )


def test_sentences_split_on_punctuation_and_newlines_except_in_spelled_out_words():
    texts = ["Ab, c-d! É\N{ZERO WIDTH SPACE}f\ng. h. i. j kl", None, "x", "y"]
    sentences = Sentences(pa.array(texts))
    words = sentences.vocabulary.take(sentences.codes).to_pylist()
    actual = [words[start:end] for start, end in itertools.pairwise(sentences.bounds)]
    assert actual == [["ab", "cd"], ["éf"], ["ghij", "kl"], ["x"], ["y"]]
    assert sentences.owners.tolist() == [0, 0, 0, 2, 3]


def test_benign_words_in_heavily_duplicated_toxic_text_are_not_flagged(spark):
    rng = random.Random(7)
    body = ". ".join(generate_text(rng, 12, 10**7) for _ in range(9))
    near_duplicates = [f"{body}. {generate_text(rng, 1)} dimwit." for _ in range(40)]
    texts = [
        *near_duplicates,
        *(page(rng, insult) for insult in ["dimwit"] * 20 + [""] * 60),
    ]
    fitted_model = fit_toxicity(
        documents(spark, texts), make_labels_df(spark, [1] * 60 + [0] * 60)
    )
    assert (
        compute_toxicity_scores(spark, fitted_model, ["dimwit", body]) >= 0.5
    ).tolist() == [True, False]


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(4)
    assert (
        compute_toxicity_scores(
            spark, model, [page(rng, insult) for insult in INSULTS * 20]
        ).min()
        >= 0.5
    )
    assert (
        compute_toxicity_scores(spark, model, [page(rng) for _ in range(300)]).max()
        < 0.5
    )


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        " ".join,
        ". ".join,
        "*".join,
        "\N{ZERO WIDTH SPACE}".join,
        lambda word: word[:3] + "x" + word[3:],
        lambda word: word[:2] + word[1:],
        lambda word: word[:2] + "4" + word[2:] + "!!1",
        lambda word: word + "s",
    ],
)
def test_detects_obfuscated_insults(spark, model, disguise):
    rng = random.Random(5)
    assert (
        compute_toxicity_scores(
            spark, model, [page(rng, disguise(insult)) for insult in INSULTS]
        ).min()
        >= 0.5
    )


def test_locates_toxic_span_at_end_of_long_text(spark, model):
    text = f"{LONG_TEXT} Té dimwit kalo. Mine ru."
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text.encode()[slice(*span)].decode() for span in row.toxic_spans] == [
        "Té dimwit kalo."
    ]


def test_trains_on_single_sentence_documents(spark):
    rng = random.Random(6)
    texts = [f"{generate_text(rng, 4)} {word}" for word in ["dimwit", "friend"] * 20]
    fitted_model = fit_toxicity(
        documents(spark, texts), make_labels_df(spark, [1, 0] * 20)
    )
    assert (
        compute_toxicity_scores(spark, fitted_model, ["a dimmwit", "a friend"]) >= 0.5
    ).tolist() == [True, False]


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, ["0123456789"] * 39 + ["x" * 99])
    labels_df = make_labels_df(spark, [0, 1] * 20)
    assert len(toxicity._sample_labeled_texts(docs_df, labels_df, 7, 1000)) == 14
    sampled = toxicity._sample_labeled_texts(docs_df, labels_df, 20, 50)
    assert len(sampled) == 10 and sampled == toxicity._sample_labeled_texts(
        docs_df.repartition(5), labels_df, 20, 50
    )


def test_handles_edge_case_rows(spark, model, any_limits):
    result = score_toxicity(make_edge_case_documents(spark), model)
    assert_preserves_columns(result)
    rows = values(result, "text", "toxicity")
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(dict(rows))
    assert (
        all(0 <= score < 0.5 for _, score in rows)
        and dict(rows)[None] == dict(rows)[""]
    )
    assert score_toxicity(make_edge_case_documents(spark).limit(0), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [0] * 7, [1] * 7, [None] * 7, [1, 1, 1, 0]])
def test_predicts_non_toxic_when_training_data_is_degenerate(spark, marks):
    fitted_model = fit_toxicity(
        make_edge_case_documents(spark), make_labels_df(spark, marks)
    )
    assert compute_toxicity_scores(spark, fitted_model, ["dimwit", None]).max() < 0.5


def test_training_handles_edge_case_rows(spark):
    rng = random.Random(8)
    regular_docs_df = documents(
        spark, [page(rng, insult) for insult in ["dimwit", ""] * 20]
    )
    labels_df = make_labels_df(spark, [1, 0] * 20).union(
        make_labels_df(spark, [0, None, 1])
    )
    null_id_labels_df = spark.createDataFrame([(None, 1)], labels_df.schema)
    docs_df = make_edge_case_documents(spark).unionByName(
        regular_docs_df, allowMissingColumns=True
    )
    fitted_model = fit_toxicity(docs_df, labels_df.union(null_id_labels_df))
    assert (
        compute_toxicity_scores(spark, fitted_model, ["dimwit", LONG_TEXT]) >= 0.5
    ).tolist() == [True, False]
