"""Reference implementation of token alignment that calls the tokenizers directly on whole texts."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickvalue.llm.queries import OTHER_TOKENIZER_FILE, TOKENIZER_FILE

TOKENIZER_A_PATH = os.path.join(os.environ["TOKENIZER_DIR"], OTHER_TOKENIZER_FILE)
TOKENIZER_B_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@cache
def libraries() -> tuple:
    tokenizer_a = Tokenizer.from_file(TOKENIZER_A_PATH)
    tokenizer_b = SentencePieceProcessor(model_file=TOKENIZER_B_PATH)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, tokenizer_b


def plain_groups(text: str | None) -> list[tuple[list[int], list[int], int]]:
    tokenizer_a, tokenizer_b = libraries()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    token_bytes_b = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in (
            tokenizer_b.id_to_piece(token_id).replace("▁", " ") for token_id in ids_b
        )
    ]
    if not text or b"".join(token_bytes_b) != f" {text}".encode():
        return []
    end_offsets = [
        list(itertools.accumulate(map(len, tokens)))
        for tokens in (encoding_a.tokens, token_bytes_b)
    ]
    ids_by_end = [
        dict(zip(offsets, ids))
        for offsets, ids in zip(end_offsets, (encoding_a.ids, ids_b))
    ]
    spans = itertools.pairwise(
        [0, *sorted(ids_by_end[0].keys() & ids_by_end[1].keys())]
    )
    return [
        (
            *(
                [ids[offset] for offset in range(start + 1, end + 1) if offset in ids]
                for ids in ids_by_end
            ),
            end,
        )
        for start, end in spans
    ]


def reference_alignment_scores(texts: list[str | None]) -> tuple[Counter, list[tuple]]:
    alignments = list(map(plain_groups, texts))
    pair_counts = Counter((a[-1], b[-1]) for groups in alignments for a, b, _ in groups)
    max_count_by_b = {b: count for (_, b), count in reversed(pair_counts.most_common())}
    return pair_counts, [
        (
            sum(len(a) for a, _, _ in groups),
            sum(len(b) for _, b, _ in groups),
            len(groups),
            sum(
                pair_counts[a[-1], b[-1]] == max_count_by_b[b[-1]] for a, b, _ in groups
            ),
            sum(pair_counts[a[-1], b[-1]] for a, b, _ in groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group[:2])
                for group in groups
            ),
        )
        for groups in alignments
    ]
