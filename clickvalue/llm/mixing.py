"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a deterministic sampling hash, ``draw``. A source whose target is 1.4 times its
token count is included once in full, plus the documents below the hash threshold that covers 0.4
of its tokens. The threshold is found from a histogram of token counts by hash, refining only the
bucket that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import as_column, aliased_columns, number_literal
from clickvalue.llm.rows import unwrap_rows, wrap_rows
from clickvalue.operators.joins import join_null_safe, join_lookup
from clickvalue.operators.ordering import with_row_number
from clickvalue.sources.workspace import checkpoint, materialize_as_parquet

_SAMPLING_HASH_BITS = 56
_BUCKET_BITS = 8


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, nulls last.
    """
    sources = documents.select("source").distinct()
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")])
    weights_sql = ", ".join(map(number_literal, cycle))
    return ranked.selectExpr(
        "source", f"array({weights_sql})[(position - 1) % {len(cycle)}] AS weight"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | str,
    budgets: Sequence[float],
    max_repeats: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix for each budget.

    A budget is a fraction of the total ``size`` of all documents. It is allocated in proportion to
    the ``weight`` of each ``source`` in ``weights``. Each target is capped at ``max_repeats`` times
    the source size, and the excess is redistributed to the other sources. Adds ``source_size`` and
    the arrays ``targets`` and ``copies`` (one element per budget), overwriting any existing columns
    with those names. Each source is within half a document of its target, the mix for a smaller
    budget is a subset of the mix for a larger one, and results are deterministic.

    A null source is treated like any other, and sources without a positive weight contribute
    nothing. A null or negative size counts as 0. Documents are never split, regardless of size.
    Rows with the same ``doc_id`` and size (including nulls) are all counted and are sampled
    together. Empty input gives empty output.
    """
    if not budgets or min(budgets) < 0 or max_repeats <= 0:
        raise ValueError("A mix needs budgets of 0 or more and a positive max_repeats")
    token_count = F.greatest(as_column(size).cast("long"), F.lit(0))
    rows = wrap_rows(documents, source="source", size=token_count)
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id", "size"), 64 - _SAMPLING_HASH_BITS
    )
    rows = rows.withColumn("draw", sampling_hash)
    doc_hashes = materialize_as_parquet(rows.drop("row"))

    targets = _compute_targets(doc_hashes, weights, budgets, max_repeats)
    cutoffs = join_null_safe(
        targets,
        _compute_sampling_thresholds(doc_hashes, targets),
        ["source", "budget"],
        "left",
    )
    cutoff_sql = "struct(budget, target, passes, coalesce(threshold, 0) AS threshold)"
    sampling_plans = cutoffs.groupBy("source", "source_size").agg(
        *aliased_columns(cuts=f"sort_array(collect_list({cutoff_sql}))")
    )
    return unwrap_rows(
        join_lookup(rows, sampling_plans, ["source"]),
        source_size="source_size",
        targets="cuts.target",
        copies="transform(cuts, cut -> cut.passes + if(draw < cut.threshold, 1, 0))",
    )


def repeat_rows(documents: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where it is 0 or null."""
    rows = wrap_rows(documents, copies=copies.cast("int"))
    return unwrap_rows(rows.selectExpr("row", "explode(array_repeat(0, copies))"))


def _compute_targets(
    doc_hashes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: float,
) -> DataFrame:
    """Compute the token ``target`` for each source and budget.

    Each target is also split into full ``passes`` over the source and a remainder, ``wanted``.
    """
    source_sizes = doc_hashes.groupBy("source").agg(
        *aliased_columns(source_size="sum(size)")
    )
    source_weights = weights.groupBy("source").agg(
        *aliased_columns(weight="CAST(max(weight) AS double)")
    )
    sources = checkpoint(
        join_null_safe(source_sizes, source_weights, ["source"], "left").withColumns(
            {
                "weight": F.expr("greatest(nanvl(weight, 0D), 0D)"),
                "cap": F.col("source_size") * float(max_repeats),
            }
        )
    )
    levels_sql = ", ".join(
        f"double('{_tokens_per_weight(sources, budget)}')" for budget in budgets
    )
    targets = sources.selectExpr(
        "*", f"posexplode(array({levels_sql})) AS (budget, level)"
    )
    return targets.selectExpr(
        "source",
        "source_size",
        "budget",
        "if(weight > 0, least(weight * level, cap), 0D) AS target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS passes",
        "target - passes * source_size AS wanted",
    )


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the tokens allocated per unit of weight by water-filling.

    The excess of capped sources is redistributed until no further source reaches its cap.
    """
    level = 0.0
    while True:
        is_capped_sql = f"weight > 0 AND weight * {number_literal(level)} >= cap"
        remaining_tokens, uncapped_weight = sources.selectExpr(
            f"sum(source_size) * {number_literal(budget)} - sum(if({is_capped_sql}, cap, 0D))",
            f"sum(if({is_capped_sql}, 0D, weight))",
        ).first()
        if not uncapped_weight:
            return float("inf")
        if remaining_tokens / uncapped_weight <= level * (1 + 1e-12):
            return level
        level = remaining_tokens / uncapped_weight


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source and budget, find the hash threshold that samples closest to ``wanted`` tokens."""
    pending_searches = targets.filter("wanted > 0").selectExpr(
        "source", "0L AS bucket", "budget", "wanted"
    )
    candidates = doc_hashes.filter("size > 0")
    threshold_dfs = []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        parent_buckets = pending_searches.groupBy(
            "source", F.col("bucket").alias("parent")
        )
        parent_buckets = parent_buckets.agg(
            *aliased_columns(searches="collect_list(struct(budget, wanted))")
        )
        bucket_rows = candidates.withColumn(
            "parent", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        bucket_rows = join_lookup(
            bucket_rows, parent_buckets, ["source", "parent"]
        ).filter("searches IS NOT NULL")
        # Few rows remain from the second level on, so checkpoint them as the next level's input.
        candidates = (
            checkpoint(bucket_rows.drop("searches"))
            if threshold_dfs
            else bucket_rows.drop("searches")
        )
        histogram = candidates.groupBy(
            "source", "parent", F.shiftright("draw", shift).alias("bucket")
        )
        histogram = histogram.agg(
            *aliased_columns(tokens="sum(size)", low="min(draw)", high="max(draw)")
        )

        # Each window partition is bounded: it holds one histogram with a fixed number of buckets.
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("source", "parent").orderBy("bucket")
        )
        histogram = histogram.withColumn("before", cumulative_tokens - F.col("tokens"))
        boundary_buckets = checkpoint(
            join_null_safe(histogram, parent_buckets, ["source", "parent"])
            .selectExpr(
                "source",
                "bucket",
                "tokens",
                "low",
                "high",
                "before",
                "inline(searches)",
            )
            .filter("before < wanted AND wanted <= before + tokens")
            .withColumn("wanted", F.expr("wanted - before"))
        )
        threshold_sql = "if(2 * wanted >= tokens, low + 1, low) AS threshold"
        threshold_dfs.append(
            boundary_buckets.filter("low = high").selectExpr(
                "source", "budget", threshold_sql
            )
        )
        pending_searches = boundary_buckets.filter("low < high")
        if pending_searches.isEmpty():
            break
    return reduce(DataFrame.union, threshold_dfs)
