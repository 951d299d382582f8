import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickvalue.llm.substring_dedup import plan_shard_spans, remove_repeated_spans
from clickvalue.llm.suffix_automaton import Passage, SuffixAutomaton
from tests.llm.corpora import (
    LONG_TEXT,
    SAMPLE_TEXT,
    assert_preserves_columns,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    values,
    words_of,
)


def brute_force_duplicate_positions(word_lists, window_size):
    """For each text, yield the word positions covered by a previously seen window."""
    seen = set()
    for words in word_lists:
        covered = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                covered.update(range(start, start + window_size))
            seen.add(window)
        yield sorted(covered)


def corpus() -> list[str]:
    rng = random.Random(5)
    passage = generate_text(rng, 55)
    original = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, rng.randrange(40))}\n{passage}\t {generate_text(rng, 9)}"
        for _ in range(50)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(12)) for _ in range(25)]
    texts += [" ".join(passage.split()[:length]) for length in (19, 20, 21)]
    texts += [passage.upper(), "ha " * 19, "ho " * 21, f"{generate_text(rng, 7)} " * 30]
    texts += [generate_text(rng, 400, vocabulary=2) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30)),
    st.integers(1, 4),
)
def test_suffix_automaton_spans_match_brute_force(word_lists, window_size):
    passages = [Passage(doc_id, 0, words) for doc_id, words in enumerate(word_lists)]
    automaton = SuffixAutomaton.build(passages)
    for passage, covered in zip(
        passages, brute_force_duplicate_positions(word_lists, window_size)
    ):
        spans = automaton.repeated_spans(passage, window_size)
        assert [pos for span in spans for pos in range(*span)] == covered


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 300, "broadcast_words": 700}])
def test_removed_words_match_brute_force(spark, any_limits, sizes):
    word_lists = [words_of(text) for text in corpus()]
    rows = (
        remove_repeated_spans(documents(spark, corpus()), **sizes)
        .orderBy("doc_id")
        .collect()
    )
    for row, words, covered in zip(
        rows, word_lists, brute_force_duplicate_positions(word_lists, 20), strict=True
    ):
        assert [pos for span in row.removed_spans for pos in range(*span)] == covered
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in covered
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(covered))


def test_indexes_and_streams_only_the_repeated_ends_of_long_documents(spark):
    rng = random.Random(6)
    head = generate_text(rng, 20)
    tail = generate_text(rng, 20)
    texts = [
        f"{head} {generate_text(rng, 100_000)} {tail}",
        f"{head} - {generate_text(rng, 5000)} - {tail}",
    ]
    spans_df = plan_shard_spans(documents(spark, texts), 20, shard_words=40_000)
    assert values(spans_df, "doc_id", "indexed", "start", "stop") == [
        *[(0, True, 0, 20), (0, True, 100_020, 100_040)],
        *[(1, False, 0, 20), (1, False, 5022, 5042)],
    ]


def test_splits_long_source_document_into_bounded_shards(spark):
    text = generate_text(random.Random(7), 100_000)
    spans_df = plan_shard_spans(documents(spark, [text, text]), 20, shard_words=8000)
    span_lengths = spans_df.selectExpr(
        "indexed", "shard", "stop - start AS words"
    ).toPandas()
    assert span_lengths.groupby(["indexed", "shard"]).words.sum().max() < 1.6 * 8000
    assert span_lengths.groupby("indexed").words.sum().between(100_000, 110_000).all()


def test_removes_passages_repeated_within_a_document(spark):
    rng = random.Random(8)
    passages = [generate_text(rng, rng.randrange(3, 40)) for _ in range(30)]
    fragment_lists = (
        [
            f"{rng.choice(passages)} {generate_text(rng, rng.randrange(9))}"
            for _ in range(80)
        ],
    ) * 2
    texts = [" ".join(rng.sample(fragments, 60)) for fragments in fragment_lists]
    result = remove_repeated_spans(
        documents(spark, texts), 5, shard_words=200, broadcast_words=300
    )
    expected = brute_force_duplicate_positions(map(words_of, texts), 5)
    for (_, spans), covered in zip(
        values(result, "doc_id", "removed_spans"), expected, strict=True
    ):
        assert [pos for span in spans for pos in range(*span)] == covered


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeated_spans(
        documents(spark, ["a b c", " x\n\ny a\tb c  z\n"]), min_words=3
    )
    assert values(result, "doc_id", "text") == [(0, "a b c"), (1, " x\n\ny z\n")]


def test_handles_edge_case_rows(spark):
    result = remove_repeated_spans(make_edge_case_documents(spark))
    assert_preserves_columns(result, "n_words", "n_removed")
    assert values(result, "doc_id", "text", "n_words", "n_removed") == [
        *[
            (None, None, 0, 0),
            (None, SAMPLE_TEXT, 60, 0),
            (-5, SAMPLE_TEXT, 60, 0),
            (1, None, 0, 0),
        ],
        *[
            (2, "", 0, 0),
            (3, " \t\r\n\n", 0, 0),
            (4, LONG_TEXT, 30_001, 0),
            (5, "", 60, 60),
        ],
        *[(6, "aardvark", 1, 0), (2**62, "", 30_001, 30_001)],
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
