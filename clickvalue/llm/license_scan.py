"""Detect license notices by classifying paragraphs and confirming predictions against templates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.llm.license_model import UNKNOWN, LicenseModel
from clickvalue.llm.license_templates import standard_templates
from clickvalue.llm.rows import compute_text_fields, unwrap_rows, wrap_rows
from clickvalue.llm.words import ALPHANUMERIC, Words, split_lines

_FINDING_ARROW_TYPE = pa.struct(
    {
        "line": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_FINDINGS_SCHEMA = (
    "array<struct<line: int, family: string, probability: double, similarity: double, "
    "confirmed: boolean>>"
)


def fit_license_model(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    max_background: int = 2000,
    max_background_chars: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train a model on ``(family, text)`` notices, using corpus lines as negative examples.

    ``notices`` defaults to the standard templates. The unknown class is learned from a sample of up
    to ``max_background`` lines, each at most ``max_background_chars`` long. If the corpus is empty,
    the model is trained on the notices alone.
    """
    # Sample documents first so that each partition does not produce a full sample of its own.
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), max(documents.count(), 1)
    )
    sampled_docs = documents.filter(hash_bucket < max_background)
    lines = sampled_docs.select(
        "doc_id", F.explode(F.split("text", "\n")).alias("line")
    )
    eligible_lines = lines.filter(F.length("line").between(1, max_background_chars))
    sample = eligible_lines.orderBy(F.xxhash64(F.lit(seed), "doc_id", "line")).limit(
        max_background
    )
    background = [row.line for row in sample.collect()]
    return LicenseModel.train(notices or standard_templates(), background, seed)


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add each document's ``findings``, confirmed ``licenses`` and most likely ``license``.

    A paragraph ends at a line that is blank or ends a sentence, so line-wrapped notices are not
    split. Each family predicted with at least ``min_probability`` produces a finding, whose
    ``line`` is the zero-based index of the paragraph's first line. A finding is ``confirmed`` if
    its ``TemplateIndex.compare`` score is at least ``min_similarity``. ``license`` is ``unknown``
    when no finding is confirmed, including for null or empty text. Probability ties are broken by
    the earliest line, then by family name in descending order.

    Every paragraph is scanned, regardless of text length. Rows are processed independently, so ids
    and duplicates have no effect, and empty input gives empty output. Existing columns with the
    same names are overwritten.
    """

    def scan_batch(texts: pa.Array) -> dict:
        lines, line_bounds = split_lines(texts)
        paragraph_bounds = _paragraph_bounds(lines, line_bounds)
        words = Words(lines, lower=True, alphabet=ALPHANUMERIC)
        features = model.templates.features(
            words.hashes(), words.bounds[paragraph_bounds]
        )
        family_probs = model.probabilities(features)[:, 1:]
        findings = [[] for _ in range(len(texts))]
        for paragraph_idx in np.flatnonzero(family_probs.max(1) >= min_probability):
            start, end = paragraph_bounds[paragraph_idx : paragraph_idx + 2]
            columns = features.columns[
                slice(*features.bounds[paragraph_idx : paragraph_idx + 2])
            ]
            paragraph = b" ".join(lines[start:end].to_pylist()).decode(errors="replace")
            similarities = model.templates.compare(paragraph, columns)
            text_idx = np.searchsorted(line_bounds, start, "right") - 1
            for family, probability in zip(
                model.classes[1:], family_probs[paragraph_idx]
            ):
                if probability >= min_probability:
                    match_result = (
                        similarities[family],
                        similarities[family] >= min_similarity,
                    )
                    findings[text_idx].append(
                        (
                            start - line_bounds[text_idx],
                            family,
                            probability,
                            *match_result,
                        )
                    )
        return {"findings": pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))}

    scanned = wrap_rows(
        documents,
        scan=compute_text_fields(scan_batch, {"findings": _FINDINGS_SCHEMA}, "text"),
    )
    scanned = scanned.withColumn(
        "confirmed", F.expr("filter(scan.findings, found -> found.confirmed)")
    )
    ranking_expr = "transform(confirmed, found -> struct(found.probability, -found.line, found.family))"
    return unwrap_rows(
        scanned,
        license=f"coalesce(array_max({ranking_expr}).family, '{UNKNOWN}')",
        licenses="array_sort(array_distinct(confirmed.family))",
        findings="scan.findings",
    )


def _paragraph_bounds(lines: pa.Array, line_bounds: np.ndarray) -> np.ndarray:
    last_chars = (line.rstrip()[-1:] for line in lines.to_numpy(zero_copy_only=False))
    is_paragraph_start = np.array([True, *(char in b".!?" for char in last_chars)])
    is_paragraph_start[line_bounds] = True
    return np.flatnonzero(is_paragraph_start)
