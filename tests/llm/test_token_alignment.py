import json
import random

import pytest

from clickvalue.llm import tokenizing
from clickvalue.llm.token_alignment import (
    TokenizerPair,
    encode_documents,
    link_counts,
    score_links,
    with_alignment_groups,
)
from clickvalue.llm.tokenizing import Vocabulary
from clickvalue.sources.workspace import materialize_as_parquet
from tests.llm.alignments import (
    TOKENIZER_A_PATH,
    TOKENIZER_B_PATH,
    libraries,
    plain_groups,
    reference_alignment_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    generate_text,
    values,
)

SCORE_COLUMNS = ("n_a", "n_b", "n_links", "n_best", "count_sum", "notation")
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x00",
    "\x85",
    "\xa0",
    "\u2009",
    "\u3000",
    "the",
    "The",
    "à",
    "it's",
    "'ll",
    "2024",
    "...",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
    "naïve",
    "日本語",
    "🙂",
    "é",
    "ﬁ",
    " " * 40,
]


@pytest.fixture(scope="module")
def pair(spark) -> TokenizerPair:
    return TokenizerPair.load(spark, TOKENIZER_A_PATH, TOKENIZER_B_PATH)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    return [
        *fuzzed_texts,
        *TEXT_FRAGMENTS,
        *(generate_text(rng, 50) for _ in range(50)),
        None,
        "",
        "lost ▁ here",
        "▁",
    ]


def test_identity_map_pairs_tokens_with_identical_bytes(pair):
    (tokenizer_a, tokenizer_b), a_to_b_ids = libraries(), pair.identity.value.same
    for token, piece in {"Ġthe": "▁the", "A": "A", "Ċ": "<0x0A>", "Ã©": "é"}.items():
        assert a_to_b_ids[tokenizer_a.token_to_id(token)] == tokenizer_b.piece_to_id(
            piece
        )
    assert a_to_b_ids[tokenizer_a.token_to_id("Ġ2020")] == -1


def test_alignment_groups_match_reference_tokenizers(
    spark, pair, texts, any_limits, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 4000)
    result = with_alignment_groups(
        encode_documents(documents(spark, texts), pair), pair
    )
    assert values(result, "doc_id", "groups") == list(
        enumerate(map(plain_groups, texts))
    )


def test_link_counts_and_scores_match_reference(spark, pair, texts, any_limits):
    encoded_df = materialize_as_parquet(encode_documents(documents(spark, texts), pair))
    counts_df, (expected_counts, expected_scores) = link_counts(
        encoded_df, pair
    ), reference_alignment_scores(texts)
    assert values(counts_df, *counts_df.columns) == sorted(
        (*ids, n) for ids, n in expected_counts.items()
    )
    scored_df = score_links(encoded_df, pair, counts_df)
    assert [
        row[1:] for row in values(scored_df, "doc_id", *SCORE_COLUMNS)
    ] == expected_scores


def test_best_links_include_ties_and_exclude_unseen_pairs(spark, pair):
    encoded_df = encode_documents(documents(spark, ["2020", "10", "zebra"]), pair)
    scored_df = score_links(
        encoded_df, pair, link_counts(encoded_df.filter("doc_id < 2"), pair)
    )
    assert values(scored_df, "doc_id", "n_best", "count_sum") == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_handles_edge_case_rows(spark, pair):
    encoded_df = encode_documents(make_edge_case_documents(spark), pair)
    scored_df = score_links(encoded_df, pair, link_counts(encoded_df, pair))
    assert_preserves_columns(scored_df)
    assert values(scored_df, *SCORE_COLUMNS) == sorted(
        reference_alignment_scores([text for _, text, _ in EDGE_CASE_ROWS])[1]
    )


def test_handles_empty_input_and_invalid_utf8(spark, pair):
    empty_df = encode_documents(documents(spark, []), pair)
    assert score_links(empty_df, pair, link_counts(empty_df, pair)).isEmpty()
    # The corrupt text is synthetic.
    corrupt_df = spark.sql("SELECT CAST(X'6120FF2062' AS string) AS text")
    assert encode_documents(corrupt_df, pair).select("a_ids", "b_ids").collect() == [
        (None, None)
    ]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    with open(TOKENIZER_A_PATH) as file:
        config = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(str(tmp_path / "lower.json"))
