"""Detect benchmark contamination in training documents, allowing a few word substitutions.

A *spaced seed* hashes the words at the 1 positions of a mask and ignores those at the 0 positions.
Benchmark and document seeds are joined to find candidate matches, which are then verified word by
word. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm.probing import join_on_hash
from clickvalue.llm.rows import unwrap_rows, wrap_rows
from clickvalue.operators.joins import join_lookup
from clickvalue.sources.workspace import checkpoint

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and three ranges of Han.
_UNSPACED_SCRIPTS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
)

# Ignore case, punctuation and whitespace, which often change when a passage is quoted.
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"(?![\x00-/])(?:(?:[a-z0-9]++|[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPTS}]])++|[{_WORD_CHARS}])"


@dataclass(frozen=True)
class OverlapRule:
    """Define an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match over their full length, with the allowed substitutions
    scaled proportionally and rounded down. Short items are seeded with ``short_masks`` and all
    others with ``masks``. To avoid false negatives, the masks must leave at least one seed intact
    for every placement of the substitutions; otherwise ``ValueError`` is raised.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")
    short_masks: tuple[str, ...] = ("11011",)

    def __post_init__(self) -> None:
        for masks in (self.masks, self.short_masks):
            if len(set(map(len, masks))) != 1 or not all("1" in mask for mask in masks):
                raise ValueError("Masks must be equally long and each look at a word")
        for length in range(min(self.shortest, self.window), self.window + 1):
            seeds = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in (self.masks if length == self.window else self.short_masks)
                for start in range(length - len(mask) + 1)
            ]
            max_substitutions = length * self.substitutions // self.window
            for positions in itertools.combinations(range(length), max_substitutions):
                if not any(seed.isdisjoint(positions) for seed in seeds):
                    raise ValueError(
                        f"No seed survives changes at {positions} of {length} words"
                    )

    @property
    def shortest(self) -> int:
        """Minimum number of words an item needs in order to match inside a longer text."""
        return len(self.short_masks[0])


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching documents against a benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each overlap holds the item id and
    the zero-based ``start`` and ``stop`` word offsets in the document. Words are lowercased runs
    of letters and digits; in scripts without spaces, each letter is a word. Items shorter than a
    short mask often occur by chance, so they only match documents with no other words. Null items
    and items without words never match. Items with identical words are reported under their
    minimum id.

    Each row is evaluated on its full text only, so null ids, duplicate ids and duplicate rows are
    preserved and processed normally. Null or empty texts are never flagged, an empty benchmark
    flags nothing, and empty input gives empty output. Existing columns with the same names are
    overwritten.
    """
    items = benchmark.select("item_id", _tokenize("text").alias("words"))
    items = items.filter(F.size("words") > 0).groupBy("words")
    items = items.agg(*aliased_columns(item_id="min(item_id)"))
    items = checkpoint(
        items.selectExpr("*", "xxhash64(words) AS item", "size(words) AS length")
    )
    is_short = F.col("length") < rule.window
    long_seeds = _explode_seeds(items.filter(~is_short), rule.masks, "item", "length")
    short_seeds = _explode_seeds(
        items.filter(is_short), rule.short_masks, "item", "length"
    )
    item_seeds = long_seeds.union(short_seeds).withColumnRenamed("place", "item_place")
    masks = rule.masks + (() if items.filter(is_short).isEmpty() else rule.short_masks)

    texts = documents.select(_sha256("text").alias("digest"), "text")
    doc_seeds = _explode_seeds(
        texts.withColumn("words", _tokenize("text")), masks, "digest"
    )
    hits = join_on_hash(doc_seeds, item_seeds, "seed").selectExpr(
        "digest", "struct(item, length, place - item_place AS shift) AS alignment"
    )
    candidates = hits.groupBy("digest").agg(
        *aliased_columns(alignments="collect_set(alignment)")
    )

    # Deduplicate by digest so that each distinct text is verified only once.
    join_key = F.xxhash64("digest").alias("key")
    candidate_texts = join_on_hash(
        texts.select("*", join_key), candidates.select("*", join_key), "key", "digest"
    )
    verified = _verify_overlaps(candidate_texts.dropDuplicates(["digest"]), items, rule)
    overlaps = verified.groupBy("digest").agg(
        *aliased_columns(
            overlaps="sort_array(collect_set(struct(item_id, start, stop)))"
        )
    )
    return unwrap_rows(
        join_lookup(wrap_rows(documents, digest=_sha256("text")), overlaps, ["digest"]),
        contaminated="overlaps IS NOT NULL",
        overlaps="coalesce(overlaps, array())",
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)


def _sha256(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))


def _explode_seeds(
    texts: DataFrame, masks: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return one row per mask and position (``place``) in ``words``, with its ``seed`` hash.

    A text shorter than the mask still gets a seed at position 0, hashed from the available words.
    """
    num_positions = f"greatest(size(words) - {min(map(len, masks)) - 1}, 1)"
    offsets = range(max(map(len, masks)))
    slice_exprs = ", ".join(
        f"slice(words, {offset + 1}, {num_positions})" for offset in offsets
    )
    spans = texts.selectExpr(
        *keep_cols, f"posexplode(arrays_zip({slice_exprs})) AS (place, span)"
    )
    seeds = [
        F.xxhash64(
            F.lit(int(mask, 2)),
            *[F.col("span")[str(offset)] for offset in _mask_offsets(mask)],
        )
        for mask in masks
    ]
    return spans.select(*keep_cols, "place", F.explode(F.array(*seeds)).alias("seed"))


def _verify_overlaps(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compare each item with the text at its candidate alignments and return the matching spans."""
    aligned = texts.withColumn("words", _tokenize("text"))
    aligned = aligned.selectExpr("digest", "words", "inline(alignments)")
    aligned = aligned.filter(
        f"length >= {rule.shortest} OR length = size(words)"
    ).selectExpr(
        "digest",
        "item",
        "length",
        "greatest(shift, 0) AS offset",
        "greatest(-shift, 0) AS item_offset",
        "slice(words, offset + 1, length - item_offset) AS quoted",
    )
    compared = join_on_hash(aligned, items, "item", "length").selectExpr(
        "digest",
        "item_id",
        "offset",
        f"least(length, {rule.window}) AS window",
        f"int(least(length, {rule.window}) * {rule.substitutions} DIV {rule.window}) AS allowed",
        # Mismatch positions, padded with sentinels at both ends.
        """concat(
            array(-1),
            array_compact(
                transform(quoted, (word, i) -> if(word = words[item_offset + i], NULL, i))),
            array_repeat(size(quoted), allowed + 1)) AS fences""",
    )
    # Every maximal span with at most `allowed` mismatches is bounded by two entries of `fences`.
    spans_expr = """filter(
        transform(
            sequence(0, size(fences) - allowed - 2),
            i -> struct(fences[i] + 1 AS start, fences[i + allowed + 1] AS stop)),
        stretch -> stretch.stop - stretch.start >= window)"""
    with_spans = compared.selectExpr("*", f"{spans_expr} AS stretches")
    return with_spans.selectExpr(
        "digest",
        "item_id",
        "offset + array_min(stretches.start) AS start",
        "offset + array_max(stretches.stop) AS stop",
    ).filter("start IS NOT NULL")
