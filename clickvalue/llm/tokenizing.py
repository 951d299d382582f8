"""Batch encoding with public byte-level BPE and SentencePiece tokenizers.

Neither type has tokens that span a word and the following space. Texts are therefore split at those
boundaries into *pieces*, whose token ids are cached per task to avoid re-encoding.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickvalue.llm.token_counts import SPACE_MARKER
from clickvalue.llm.words import lengths_to_bounds, from_bytes, segment_sum, text_bytes

# Each task caches the token ids of the first pieces it sees, up to about this many bytes of pieces.
REMEMBERED_BYTES = 8 << 20

# Pieces concatenated per tokenizer call, since the call overhead equals encoding a few words.
_RUN_PIECES = 64

# Characters a tokenizer may treat as whitespace. Texts are never split after the last byte of one.
_SPACES = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e", SPACE_MARKER]
_MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])

Encode = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer ``file``, its ``load`` function and the bytes of its ``tokens``.

    The file is read on the driver and need not exist on the executors.
    """

    file: bytes
    load: Callable[[bytes], Encode]
    tokens: list[bytes]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``.json`` file as byte-level BPE, and any other file as a SentencePiece model.

        Raises ``ValueError`` if the tokenizer's tokens might span the start of a word.
        """
        file = Path(path).read_bytes()
        if path.endswith(".json"):
            return cls(file, _load_byte_level, _byte_level_tokens(file))
        return cls(file, _load_sentencepiece, _sentencepiece_tokens(file))

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to store token ids."""
        return np.dtype("<u2" if len(self.tokens) <= 2**16 else "<u4")


def _byte_level_tokens(file: bytes) -> list[bytes]:
    config = json.loads(file)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "The tokenizer must be byte-level BPE that splits at words, and no more"
        )
    # Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    unprintable = sorted(set(range(256)).difference(printable))
    char_to_byte = {
        chr(code): byte
        for code, byte in [*zip(printable, printable), *enumerate(unprintable, 256)]
    }
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    return [
        bytes(map(char_to_byte.get, id_to_token.get(i, "")))
        for i in range(max(id_to_token) + 1)
    ]


def _sentencepiece_tokens(file: bytes) -> list[bytes]:
    processor = SentencePieceProcessor(model_proto=file)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces):
        raise ValueError("The tokenizer has pieces that span the start of a word")
    return [
        bytes.fromhex(piece[3:5]) if processor.is_byte(token_id) else piece.encode()
        for token_id, piece in enumerate(
            piece.replace(SPACE_MARKER, " ") for piece in pieces
        )
    ]


def _load_byte_level(file: bytes) -> Encode:
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Encode one text per call so that the library only uses the task's own core.
    return lambda texts: [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def _load_sentencepiece(file: bytes) -> Encode:
    processor = SentencePieceProcessor(model_proto=file)
    # A dummy prefix absorbs the leading space that the model adds to every text.
    prefix_len = len(processor.encode("a"))
    return lambda texts: [
        ids[prefix_len:]
        for ids in processor.encode(["a" + text for text in texts], num_threads=1)
    ]


class Encoder:
    """Per-task encoder for a single vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode = vocabulary.load(vocabulary.file)
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())
        self._id_type = vocabulary.id_type

    def encode(
        self, pieces: pa.Array, is_run_start: np.ndarray | None = None
    ) -> pa.Array:
        """Return each piece's token ids packed as bytes, or null if it does not round-trip."""
        data, bounds = text_bytes(pieces)
        if is_run_start is None:
            is_run_start = np.arange(len(pieces)) % _RUN_PIECES == 0
            is_run_start |= _MAY_END_SPACE[
                np.frombuffer(data, np.uint8)[bounds[:-1] - 1]
            ]
        runs = from_bytes(data, bounds[np.append(is_run_start, True)])
        encoded = self._encode(
            [run.decode(errors="replace") for run in runs.to_pylist()]
        )
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(
            itertools.chain.from_iterable(encoded), self._id_type, counts.sum()
        )

        decoded, token_bounds = text_bytes(self._tokens.take(ids))
        matches = pc.equal(
            from_bytes(decoded, token_bounds[lengths_to_bounds(counts)]), runs
        )
        is_valid_run = matches.to_numpy(zero_copy_only=False)
        in_invalid_run = ~is_valid_run[np.cumsum(is_run_start) - 1]
        if (in_invalid_run > is_run_start).any():
            return self.encode(pieces, is_run_start | in_invalid_run)
        is_valid_token = np.repeat(is_valid_run, counts)
        token_bounds = lengths_to_bounds(np.diff(token_bounds)[is_valid_token])
        id_bounds = token_bounds.searchsorted(
            lengths_to_bounds(np.diff(bounds) * ~in_invalid_run)
        )
        return _mask_nulls(
            in_invalid_run, from_bytes(ids[is_valid_token], id_bounds * ids.itemsize)
        )


class JointEncoder:
    """Encodes texts with several vocabularies, sharing the splitting step and the piece cache."""

    def __init__(self, vocabularies: list[Vocabulary]) -> None:
        self._encoders = list(map(Encoder, vocabularies))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = [self._pieces] * len(vocabularies)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the packed token ids of each space-prefixed text, as one array per vocabulary.

        All results are null for a text that is null or empty, or fails any vocabulary's round trip.
        """
        pieces, bounds = _split_into_pieces(texts)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        codes = dict_array.indices[len(self._pieces) :]
        uncached = dict_array.dictionary[len(self._pieces) :]
        ids_by_code = [
            pa.concat_arrays([ids, encoder.encode(uncached)])
            for ids, encoder in zip(self._ids, self._encoders)
        ]
        if self._pieces.nbytes < REMEMBERED_BYTES:
            self._pieces, self._ids = dict_array.dictionary, ids_by_code

        ids_by_piece = [ids.take(codes) for ids in ids_by_code]
        null_counts = sum(
            ids.is_null().to_numpy(zero_copy_only=False) for ids in ids_by_piece
        )
        is_null = (segment_sum(null_counts, bounds) > 0) | (np.diff(bounds) == 0)
        ids_by_text = (
            from_bytes(data, ends[bounds])
            for data, ends in map(text_bytes, ids_by_piece)
        )
        return [_mask_nulls(is_null, ids) for ids in ids_by_text]


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces, each starting with a space, and each text's bounds."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    prefix = pc.if_else(pc.equal(texts, b""), b"", b" ")
    data, bounds = text_bytes(pc.binary_join_element_wise(prefix, texts, b""))
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (values[1:] == ord(" ")) > _MAY_END_SPACE[values[:-1]]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, offsets), offsets.searchsorted(bounds)


def _mask_nulls(is_null: np.ndarray, values: pa.Array) -> pa.Array:
    return pc.if_else(is_null, None, values)
