"""Join a large set of probe hashes to a much smaller table using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.llm.groups import get_shuffle_partitions
from clickvalue.operators.joins import get_broadcast_threshold, estimate_table_bytes
from clickvalue.sources.workspace import checkpoint, materialize_as_parquet

# The Bloom filter has at most 2**21 blocks of 64 bits. With ten million hashes inserted, its false
# positive rate is about 1%.
SIEVE_CELL_BITS = 21
_BITS_PER_HASH = 4


def join_on_hash(
    probes: DataFrame, table: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Inner join on the 64-bit hash ``key`` and any ``extra_keys``.

    The table is broadcast if its estimated size is small enough. Otherwise, a fixed-size Bloom
    filter drops most non-matching probes before any shuffle, and skewed keys are salted. Identical
    probe rows may be deduplicated.
    """
    table = checkpoint(table)
    if estimate_table_bytes(table) <= get_broadcast_threshold(table):
        return probes.join(F.broadcast(table), [key, *extra_keys])
    candidates = materialize_as_parquet(
        bloom_filter_probes(probes, table, key).distinct()
    )
    candidates, table = salt_join_keys(candidates, table, key)
    return candidates.join(table.hint("merge"), [key, *extra_keys, "_lane"]).drop(
        "_lane"
    )


def bloom_filter_probes(probes: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter probes with a blocked Bloom filter built from the table's ``key`` column.

    Every matching probe is kept, along with a few false positives.
    """
    block_index = F.shiftrightunsigned(key, 64 - SIEVE_CELL_BITS).alias("_cell")
    bit_positions = (
        f"CAST(shiftright({key}, {6 * bit}) & 63 AS int)"
        for bit in range(_BITS_PER_HASH)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = table.groupBy(block_index).agg(F.bit_or(mask).alias("_bits"))
    joined = probes.select("*", block_index).join(F.broadcast(bloom_filter), "_cell")
    return joined.filter(F.col("_bits").bitwiseAND(mask) == mask).drop("_cell", "_bits")


def salt_join_keys(
    probes: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each distinct probe a salt (``_lane``) and replicate table rows across their key's salts."""
    rows_per_salt = max(math.ceil(probes.count() / get_shuffle_partitions(probes)), 1)
    salt_counts = probes.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_lanes")
    )
    # Safe to broadcast: there are fewer skewed keys than shuffle partitions.
    skewed_keys = F.broadcast(checkpoint(salt_counts.filter("_lanes > 1")))
    num_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, key, "left").withColumn("_lane", salt).drop("_lanes")
        )

    return (
        add_salt(probes, F.pmod(F.xxhash64(*probes.columns), num_salts)),
        add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
