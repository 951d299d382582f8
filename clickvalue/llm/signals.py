"""Text statistics that separate prose from boilerplate and spam in space-delimited languages."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from clickvalue.llm.words import (
    Words,
    expand_runs,
    run_starts,
    mix64,
    split_lines,
    segment_sum,
    window_hashes,
)

# A word counts as repeated if it is in an n-gram of this length that occurs more than once in its text.
REPEAT_WINDOW = 8

# The byte values matched by each count.
_BYTE_CLASSES = {
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "utf8_tails": bytes(range(0x80, 0xC0)),
}
_SENTENCE_ENDS = b".!?\"'"

Counts = dict[str, np.ndarray]


def compute_line_counts(texts: pa.Array) -> tuple[Counts, np.ndarray]:
    """Return per-line counts for the texts, and the bounds of each text's lines."""
    lines, line_bounds = split_lines(texts)
    words = Words(lines)
    hashes = words.hashes()
    counts = {"words": np.diff(words.bounds)}
    has_words = counts["lines"] = counts["words"] > 0

    class_lookup = bytearray(256)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        for byte in class_bytes:
            class_lookup[byte] = class_id
    class_ids = np.frombuffer(words.data.translate(class_lookup), np.uint8)
    for class_id, name in enumerate(_BYTE_CLASSES, 1):
        positions = np.flatnonzero(class_ids == class_id)
        counts[name] = np.diff(np.searchsorted(positions, words.byte_bounds))
    word_bytes = segment_sum(words.ends - words.starts, words.bounds)
    counts["chars"] = word_bytes - counts.pop("utf8_tails")

    last_bytes = np.frombuffer(words.data, np.uint8)[
        words.ends[words.bounds[1:][has_words] - 1] - 1
    ]
    counts["closed_lines"] = np.zeros(len(lines), bool)
    counts["closed_lines"][has_words] = np.isin(last_bytes, list(_SENTENCE_ENDS))

    text_bounds = words.bounds[line_bounds]
    repeats_previous_word = np.append(~run_starts(hashes), False)
    repeats_previous_word[text_bounds] = False
    counts["stutters"] = segment_sum(repeats_previous_word[:-1], words.bounds)
    counts["repeat_words"] = segment_sum(
        _in_repeated_windows(hashes, text_bounds), words.bounds
    )
    counts["dup_lines"] = has_words & _is_duplicate_line(lines, line_bounds)
    return counts, line_bounds


def sum_line_counts(counts: Counts, line_bounds: np.ndarray) -> Counts:
    """Aggregate per-line counts into per-text totals."""
    return {name: segment_sum(values, line_bounds) for name, values in counts.items()}


def compute_signals(counts: Counts) -> dict[str, np.ndarray]:
    """Compute model features in the range [0, 1] from per-line or per-text counts."""

    def clipped_ratio(numerator: str, denominator: str) -> np.ndarray:
        return np.minimum(counts[numerator] / np.maximum(counts[denominator], 1), 1.0)

    return {
        "symbols_per_word": clipped_ratio("symbols", "words"),
        "exclamations_per_word": clipped_ratio("exclamations", "words"),
        "capital_share": clipped_ratio("capitals", "chars"),
        "digit_share": clipped_ratio("digits", "chars"),
        "stutter_share": clipped_ratio("stutters", "words"),
        "repeat_share": clipped_ratio("repeat_words", "words"),
        "dup_line_share": clipped_ratio("dup_lines", "lines"),
        "closed_line_share": clipped_ratio("closed_lines", "lines"),
        "words_per_char": clipped_ratio("words", "chars"),
        "lines_per_word": clipped_ratio("lines", "words"),
        "brevity": 1 / np.sqrt(1 + counts["words"]),
    }


def _in_repeated_windows(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    window_keys, text_indices, window_starts = window_hashes(
        hashes, bounds, REPEAT_WINDOW
    )
    window_keys ^= mix64(np.arange(len(bounds)))[text_indices]
    order = np.argsort(window_keys)
    is_first = run_starts(window_keys[order])
    repeated_indices = order[~(is_first & np.roll(is_first, -1))]
    first_word_indices = (
        bounds[text_indices[repeated_indices]] + window_starts[repeated_indices]
    )
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[first_word_indices + offset] = True
    return is_repeated


def _is_duplicate_line(lines: pa.Array, line_bounds: np.ndarray) -> np.ndarray:
    text_indices, _ = expand_runs(np.diff(line_bounds))
    line_keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return is_duplicate
