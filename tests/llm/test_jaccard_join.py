import itertools
import random

import pytest

from clickvalue.llm.jaccard_join import find_similar_pairs, similarity_components
from tests.llm.corpora import (
    ascii_lower,
    assert_preserves_columns,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    values,
    words_of,
)


def corpus() -> list[str | None]:
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "two one",
        "É",
        "é",
        "a " * 6,
        "a " * 5,
    ]
    for length, n_copies in [(8, 6), (30, 10), (60, 50), (200, 12)]:
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 20 + 2))
            for _ in range(n_copies)
        ]
    base_words = generate_text(rng, 200).split()
    texts += [" ".join(base_words[start : start + 80]) for start in range(0, 120, 9)]
    texts += [" ".join(base_words[:length]) for length in (7, 8, 16, 20, 21)]
    shared_prefix = generate_text(rng, 40)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(3, 30))}" for _ in range(30)
    ]
    texts += [generate_text(rng, rng.randrange(5, 80), vocabulary=2) for _ in range(30)]
    rng.shuffle(texts)
    return texts


def shingles(text, width=5):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_pairs(shingle_sets, threshold_percent):
    return {
        (right_id, left_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def test_components_match_brute_force(spark, any_limits):
    shingle_sets = dict(enumerate(map(shingles, corpus())))
    component_ids = list(shingle_sets)
    for pair in brute_force_jaccard_pairs(shingle_sets, 75):
        min_id, max_id = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    result = similarity_components(documents(spark, corpus()))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert values(result, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, tiny_limits, percent, width
):
    shingle_sets = [shingles(text, width) for text in corpus()]
    distinct_sets = {
        doc_id: s
        for doc_id, s in enumerate(shingle_sets)
        if shingle_sets.index(s) == doc_id
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, corpus()), percent / 100, width
    )
    expected = sorted(
        (*pair, jaccard)
        for pair, jaccard in brute_force_jaccard_pairs(distinct_sets, percent).items()
    )
    assert values(pairs_df, "doc_id", "other_id", "similarity") == expected
    assert any(jaccard == percent / 100 for *_, jaccard in expected)
    for row in members_df.filter("n_shingles > 0").collect():
        assert row.representative_id == shingle_sets.index(shingle_sets[row.doc_id])


def test_handles_edge_case_rows(spark):
    result = similarity_components(make_edge_case_documents(spark))
    assert_preserves_columns(result, "component_id")
    assert values(result, "doc_id", "n_shingles", "component_id") == [
        *[(None, None, None)] * 2,
        *[
            (-5, 56, -5),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 29_997, 4),
            (5, 56, -5),
            (6, 1, 6),
        ],
        (2**62, 29_997, 4),
    ]
    assert result.filter("doc_id = 6").first().text == "aardvark"


def test_handles_empty_input(spark):
    assert similarity_components(documents(spark, [])).collect() == []
