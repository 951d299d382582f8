import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from clickvalue.llm.queries import TOKENIZER_FILE
from clickvalue.llm.token_counts import SingleTokenLookup, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def whole() -> SingleTokenLookup:
    return SingleTokenLookup.prove(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def assert_counts_match_tokenizer(result, lookup, expected_row_count):
    tokenizer = SentencePieceProcessor(model_proto=lookup.model)
    rows = result.collect()
    assert len(rows) == expected_row_count
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(tokenizer.encode(text)),
        ), text


def test_counts_match_sentencepiece(spark, whole, any_limits):
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "<s>",
        "</s>",
        "<unk>",
    ]
    fragments += [
        "<0x41>",
        "12",
        "é",
        "é",
        "梦",
        "🙂",
        "\x00",
        "\xa0",
        "�",
        "{",
        ";",
        "a",
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    assert_counts_match_tokenizer(
        count_tokens(documents(spark, texts), whole), whole, len(texts)
    )


def test_counts_single_token_words_without_bpe_merges(spark, whole):
    row = count_tokens(documents(spark, ["the cat of Zxqvl"]), whole).first()
    assert row.n_whole_tokens == 3 < row.n_tokens - 1


def test_handles_edge_case_rows(spark, whole):
    result = count_tokens(make_edge_case_documents(spark), whole)
    assert_preserves_columns(result, "n_tokens")
    assert_counts_match_tokenizer(result, whole, len(EDGE_CASE_ROWS))


def test_handles_empty_input(spark, whole):
    assert count_tokens(documents(spark, []), whole).collect() == []
