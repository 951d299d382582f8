"""Exact SentencePiece token counts that skip the merge loop where possible.

Each text is split into *pre-tokens*: a run of spaces plus the following word. No vocabulary piece
crosses a pre-token boundary, so a text's token count is the sum over its pre-tokens. Known
single-token pre-tokens are counted by lookup; the rest are deduplicated and encoded once per chunk.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from clickvalue.llm.rows import with_text_fields
from clickvalue.llm.words import from_bytes, segment_sum, text_bytes

# SentencePiece's whitespace symbol. A literal occurrence in a text is treated as a space.
SPACE_MARKER = "▁"

# Prepended to a pre-token so that it is encoded as it would be mid-text.
_DUMMY_PREFIX = b"a"


@dataclass(frozen=True)
class SingleTokenLookup:
    """A SentencePiece model and the pre-tokens verified to encode to a single token."""

    model: bytes
    pre_tokens: list[bytes]

    @classmethod
    def prove(cls, model_path: str) -> SingleTokenLookup:
        """Build the lookup by encoding each candidate piece; vocabulary membership is not enough.

        The file is read on the driver and need not exist on the executors. Raises ``ValueError`` if
        the model's token counts are not additive over pre-tokens.
        """
        model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError(f"{model_path} has pieces that span the start of a word")
        probe = "  ".join(["", "".join(map(chr, range(1, 0xD800))), ""])
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                f"{model_path} must add one leading space and change nothing else"
            )

        word_start_pieces = [
            piece for piece in pieces if piece.startswith(SPACE_MARKER)
        ]
        candidates = [
            piece.replace(SPACE_MARKER, " ").encode() for piece in word_start_pieces
        ]
        counts = _count_merged_tokens(processor, candidates)
        return cls(
            model, [text for text, count in zip(candidates, counts) if count == 1]
        )


def count_tokens(documents: DataFrame, lookup: SingleTokenLookup) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens counted by lookup alone).

    The count matches SentencePiece's for the untruncated text, without BOS or EOS tokens;
    special-token strings are treated as plain text. Null and empty texts get 0 in all three
    columns. Rows are counted independently, so document ids, ties and duplicates have no effect,
    and empty input gives empty output. Existing columns of the same name are overwritten.
    """
    # The broadcast size is bounded by the vocabulary, regardless of the corpus.
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (lookup.model, lookup.pre_tokens)
    )
    task_cache = []

    def count_batch(texts: pa.Array) -> dict:
        if not task_cache:
            model, pre_tokens = broadcast_lookup.value
            processor = SentencePieceProcessor(model_proto=model)
            task_cache.extend([processor, pa.array(pre_tokens, pa.large_binary())])
        return _count_batch_tokens(texts, *task_cache)

    fields = dict.fromkeys(["n_bytes", "n_tokens", "n_whole_tokens"], "long")
    return with_text_fields(documents, count_batch, fields)


def _count_batch_tokens(
    texts: pa.Array, processor: SentencePieceProcessor, single_tokens: pa.Array
) -> dict:
    n_bytes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
    pre_tokens, bounds = _pre_tokenize(texts)
    dict_array = pre_tokens.dictionary_encode()
    is_single_token = pc.is_in(dict_array.dictionary, single_tokens).to_numpy(
        zero_copy_only=False
    )
    unmatched = dict_array.dictionary.filter(~is_single_token).to_numpy(
        zero_copy_only=False
    )
    counts = np.ones(len(is_single_token), np.int64)
    counts[~is_single_token] = _count_merged_tokens(processor, unmatched)
    codes = dict_array.indices.to_numpy()
    return {
        "n_bytes": n_bytes,
        "n_tokens": segment_sum(counts[codes], bounds),
        "n_whole_tokens": segment_sum(is_single_token[codes], bounds),
    }


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens, including the model's leading space, and each text's bounds."""
    texts = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), SPACE_MARKER, " "
    )
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, byte_bounds = text_bytes(pc.binary_join_element_wise(prefix, texts, ""))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[byte_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, offsets), np.searchsorted(offsets, byte_bounds)


def _count_merged_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[bytes]
) -> np.ndarray:
    """Return the number of tokens that each pre-token encodes to."""
    encoded = processor.encode(
        [_DUMMY_PREFIX, *(_DUMMY_PREFIX + text for text in pre_tokens)], num_threads=1
    )
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return lengths[1:] - lengths[0]
