"""Document quality filtering based on sequence labelling of lines as content or boilerplate."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.llm.line_crf import LineCrf
from clickvalue.llm.packing import Batches
from clickvalue.llm.rows import with_text_fields
from clickvalue.llm.signals import (
    Counts,
    compute_line_counts,
    compute_signals,
    sum_line_counts,
)
from clickvalue.llm.words import (
    batch_chunks,
    lengths_to_bounds,
    expand_runs,
    run_starts,
    segment_sum,
)

# Prior weight of each signal, used to initialise training. Positive weights favour content.
PRIOR_WEIGHTS = {
    "bias": 3.0,
    "symbols_per_word": -10.0,
    "exclamations_per_word": -6.0,
    "capital_share": -4.0,
    "digit_share": -2.0,
    "stutter_share": -6.0,
    "repeat_share": -3.0,
    "dup_line_share": -3.0,
    "closed_line_share": 1.0,
    "brevity": -4.0,
}
PRIOR_MODEL = LineCrf(np.array(list(PRIOR_WEIGHTS.values())), transitions=np.eye(2))

# Maps each output column to the name of its count in the ``signals`` module.
_OUTPUT_COUNT_COLUMNS = {
    "n_words": "words",
    "word_chars": "chars",
    "n_symbols": "symbols",
    "n_dup_lines": "dup_lines",
    "n_repeat_words": "repeat_words",
}


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 60_000,
    penalty: float = 1.0,
) -> LineCrf:
    """Train the line CRF on documents whose ``quality`` in ``labels`` is 1 or 0.

    Lines inherit their document's label and are then combined into synthetic pages that mix both
    classes, as real pages do. The sample is capped by ``max_documents`` and ``max_lines``. Null
    labels, ids and texts are dropped, and conflicting labels resolve to 0. If there are no labels,
    the result is ``PRIOR_MODEL``.
    """
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.bool_and(F.col("quality") == 1).alias("content"))
    sample = (
        doc_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def extract_labelled_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches):
            features, bounds = _line_features(*compute_line_counts(chunk["text"]))
            doc_indices, line_numbers = expand_runs(np.diff(bounds))
            vectors = pa.FixedSizeListArray.from_arrays(
                features.reshape(-1), len(PRIOR_WEIGHTS)
            )
            lines = (
                chunk.select(["draw", "content"])
                .take(doc_indices)
                .append_column("line", line_numbers)
            )
            yield lines.append_column("features", vectors.cast(pa.list_(pa.float64())))

    texts = texts.select(F.xxhash64("draw", "text").alias("draw"), "content", "text")
    schema = "draw long, content boolean, line long, features array<double>"
    lines = (
        texts.mapInArrow(extract_labelled_lines, schema)
        .orderBy("draw", "line")
        .limit(max_lines)
    )
    table = lines.toArrow()
    features = table["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(PRIOR_WEIGHTS))
    doc_starts = np.flatnonzero(run_starts(table["draw"].to_numpy()))
    return PRIOR_MODEL.refit(
        *_synthesize_mixed_pages(features, table["content"].to_numpy(), doc_starts),
        penalty,
    )


def _synthesize_mixed_pages(
    features: np.ndarray, is_content: np.ndarray, doc_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return line features and labels, with menu entries appended, and each page's line indices.

    Boilerplate is randomly inserted before, within and after each high-quality document. It comes
    from either a synthetic menu or a low-quality document.
    """
    rng = random.Random(0)
    documents = np.split(np.arange(len(features)), doc_starts)[1:]
    menu_features, _ = _line_features(
        *compute_line_counts(pa.array([_generate_menu_entry(rng) for _ in range(500)]))
    )
    menu_indices = len(features) + np.arange(len(menu_features))
    low_quality_docs = [lines for lines in documents if not is_content[lines[0]]]

    def sample_boilerplate(probability: float) -> np.ndarray:
        lines = (
            rng.choice(low_quality_docs)
            if low_quality_docs and rng.random() < 0.5
            else menu_indices
        )
        return lines[rng.randrange(len(lines)) :][
            : rng.randint(1, 6) * (rng.random() < probability)
        ]

    def insert_boilerplate(lines: np.ndarray) -> np.ndarray:
        head, tail = np.split(lines, [rng.randrange(len(lines))])
        return np.concatenate(
            [
                sample_boilerplate(0.5),
                head,
                sample_boilerplate(0.2),
                tail,
                sample_boilerplate(0.5),
            ]
        )

    pages = [
        insert_boilerplate(lines) if is_content[lines[0]] else lines
        for lines in documents
    ]
    return (
        np.vstack([features, menu_features]),
        np.pad(is_content, (0, len(menu_features))),
        pages,
    )


def _generate_menu_entry(rng: random.Random) -> str:
    """Generate a line resembling a link or footer: a few words, an optional year, no full stop."""
    words = ["x" * rng.randint(2, 9) for _ in range(rng.choice([1, 1, 2, 2, 3, 4]))]
    line = " ".join(words) + " 2000" * (rng.random() < 0.1)
    return rng.choice([str.capitalize, str.title, str.lower])(line)


def apply_quality_rules(
    documents: DataFrame,
    model: LineCrf,
    min_content_share: float = 0.6,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add text statistics, ``boilerplate_lines`` and a ``kept`` flag to each document.

    The statistics are ``n_words`` (words delimited by ASCII whitespace), ``word_chars`` (code
    points in those words), ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in 8-word windows that occur
    more than once). ``base_failed`` flags documents with too few words or too many repeated words.
    Any other document is kept if its ``content_share``, the fraction of words in lines labelled
    content, is at least ``min_content_share``.

    Texts are never truncated. Line numbers start at 0, blank lines are not labelled, and ties
    between labellings resolve to content. A null or empty text fails, with all counts and its
    share 0. Rows are evaluated independently, so ids and duplicate rows have no effect, and empty
    input gives empty output. Existing columns with the same names are replaced.
    """

    def evaluate_quality(texts: pa.Array) -> dict:
        counts, line_bounds = compute_line_counts(texts)
        is_boilerplate = np.zeros(line_bounds[-1], bool)
        is_boilerplate[counts["lines"]] = ~model.decode(
            *_line_features(counts, line_bounds)
        )
        totals = sum_line_counts(counts, line_bounds)
        word_counts = totals["words"]
        content_share = segment_sum(
            counts["words"] * ~is_boilerplate, line_bounds
        ) / np.maximum(word_counts, 1)
        base_failed = (word_counts < min_words) | (
            100 * totals["repeat_words"] > max_repeat_percent * word_counts
        )
        return {
            **{
                column: totals[count_name]
                for column, count_name in _OUTPUT_COUNT_COLUMNS.items()
            },
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                lengths_to_bounds(is_boilerplate)[line_bounds].astype(np.int32),
                expand_runs(np.diff(line_bounds))[1][is_boilerplate].astype(np.int32),
            ),
        }

    filter_fields = {
        "base_failed": "boolean",
        "kept": "boolean",
        "content_share": "double",
    }
    fields = (
        dict.fromkeys(_OUTPUT_COUNT_COLUMNS, "long")
        | filter_fields
        | {"boilerplate_lines": "array<int>"}
    )
    return with_text_fields(documents, evaluate_quality, fields)


def _line_features(
    counts: Counts, line_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per non-blank line, and the bounds of each text's rows."""
    signals = compute_signals(counts) | {"bias": np.ones(line_bounds[-1])}
    features = np.column_stack([signals[name] for name in PRIOR_WEIGHTS])
    return features[counts["lines"]], lengths_to_bounds(counts["lines"])[line_bounds]
