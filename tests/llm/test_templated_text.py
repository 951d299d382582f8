"""Tests for templated text (logs, form letters), where many dissimilar sets share their rarest tokens."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickvalue.llm import tiles
from clickvalue.llm.jaccard_join import similarity_components
from clickvalue.llm.line_dedup import remove_repeated_lines
from clickvalue.llm.signatures import SignatureFilter, parity_bitmaps
from clickvalue.llm.words import lengths_to_bounds, mix64
from clickvalue.sources.workspace import checkpoint
from tests.llm.corpora import documents, generate_text, values


def build_sieve(
    token_sets: list[set[int]], threshold: Fraction
) -> tuple[SignatureFilter, list[bytes]]:
    sizes = np.array([len(token_set) for token_set in token_sets])
    token_hashes = mix64(
        np.array([token for token_set in token_sets for token in token_set])
    )
    bitmaps = parity_bitmaps(token_hashes, lengths_to_bounds(sizes)).to_pylist()
    return SignatureFilter(sizes, sizes, bitmaps, threshold), bitmaps


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 150)), min_size=1),
    st.sampled_from([Fraction(1, 10), Fraction(3, 4), Fraction(1)]),
)
def test_signature_filter_has_no_false_negatives_at_any_width(ranges, threshold):
    token_sets = sorted(
        (set(range(start, start + size)) for start, size in ranges), key=len
    )
    signature_filter, bitmaps = build_sieve(token_sets, threshold)
    for probe, bitmap in zip(token_sets, bitmaps):
        is_similar = [
            len(probe & other) >= threshold * len(probe | other) for other in token_sets
        ]
        assert set(np.flatnonzero(is_similar)) <= set(
            signature_filter.partners(len(probe), len(probe), bitmap)
        )


def test_length_position_and_bitmap_filters_each_prune_a_pair():
    token_sets = [set(range(8)), set(range(12)), set(range(50, 62)), set(range(17))]
    signature_filter, bitmaps = build_sieve(token_sets, Fraction(3, 4))
    assert signature_filter.partners(12, 11, bitmaps[1]).tolist() == [1]
    assert signature_filter.partners(12, 10, bitmaps[1]).tolist() == []


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the number of texts sent to tiles by each ``join_texts`` call."""
    counts, original_join_texts = [], tiles.join_texts

    def join_texts_spy(corpus_df, assignments_df, *columns):
        assignments_df = checkpoint(assignments_df)
        counts.append(assignments_df.count())
        return original_join_texts(corpus_df, assignments_df, *columns)

    monkeypatch.setattr(tiles, "join_texts", join_texts_spy)
    return counts


def test_tile_input_scales_near_linearly_for_log_lines(spark, fetched):
    rng, totals = random.Random(1), []
    for num_lines in (5000, 10_000):
        lines = [rng.sample(range(60), 10) for _ in range(num_lines)]
        lines += [[*line[1:], 60] for line in lines[:50]]
        masks = np.array([sum(1 << word for word in line) for line in lines])
        is_duplicate = [
            (np.bitwise_count(masks[:i] & mask) >= 9).any()
            for i, mask in enumerate(masks)
        ]
        texts = [" ".join(f"w{word}" for word in line) for line in lines]
        result = remove_repeated_lines(documents(spark, texts), counter_bits=14)
        assert values(result, "doc_id", "n_removed") == list(enumerate(is_duplicate))
        totals.append(sum(fetched) - sum(totals))
    assert totals[1] < 2.3 * totals[0]


def test_tile_input_scales_subquadratically_for_form_letters(spark, fetched):
    rng, totals = random.Random(2), []
    passages = [generate_text(rng, 30) for _ in range(20)]
    for num_docs in (2000, 4000):
        texts = [" ".join(rng.sample(passages, 5)) for _ in range(num_docs)]
        assert similarity_components(documents(spark, texts)).count() == num_docs
        totals.append(sum(fetched) - sum(totals))
    assert totals[1] < 2.7 * totals[0]
