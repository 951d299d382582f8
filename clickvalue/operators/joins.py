"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import quoted
from clickvalue.sources.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.clickvalue.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key with at least this fraction of the rows is hot, so at most 10,000 hot keys are broadcast.
HOT_SHARE = 1e-4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], co_partitioned: bool
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per key.

    If both are ``co_partitioned`` by the last key into partitions of bounded size, neither is
    shuffled or sorted. Spark would repartition by all equi-join keys, so the other keys are
    matched with range predicates.
    """
    if not co_partitioned:
        return df.join(lookup_df, list(keys), "left")
    right_keys = {key: f"_right_{key}" for key in keys}
    *range_key_pairs, partition_key_pair = [
        (quoted(key), quoted(right_key)) for key, right_key in right_keys.items()
    ]
    conditions = [
        " = ".join(partition_key_pair),
        *(
            f"{key} BETWEEN {right_key} AND {right_key}"
            for key, right_key in range_key_pairs
        ),
    ]
    build_side_df = lookup_df.withColumnsRenamed(right_keys).hint("shuffle_hash")
    return df.join(build_side_df, F.expr(" AND ".join(conditions)), "left").drop(
        *right_keys.values()
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum estimated table size, in bytes, to broadcast in this Spark session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Conservatively estimate the memory, in bytes, that a materialized table needs in a join."""
    return df.agg(_estimate_size_in_bytes(df)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is small, otherwise a sort-merge join."""
    df = checkpoint(df)
    size = estimate_table_bytes(df)
    return F.broadcast(df) if size <= get_broadcast_threshold(df) else df.hint("merge")


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per key, handling skewed keys.

    The lookup table is broadcast if its estimated size is small. Otherwise only its rows for the
    hot keys of ``df`` are broadcast, and the remaining rows use a sort-merge join.
    """
    lookup_df = checkpoint(lookup_df)
    return _join_with_skew_handling(
        df, lookup_df, keys, estimate_table_bytes(lookup_df), df
    )


def join_category_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    attributes: Sequence[str],
    value: str,
    suffix: str,
) -> DataFrame:
    """Look up several columns in one materialized table of ``(attribute, category, value)`` rows.

    Adds ``<attribute><suffix>`` for each attribute, choosing the join strategy as in
    ``join_lookup``.
    """
    lookup_df = lookup_df.filter(F.col("attribute").isin(*attributes)).select(
        "attribute", "category", value
    )
    bytes_by_attribute = dict(
        lookup_df.groupBy("attribute").agg(_estimate_size_in_bytes(lookup_df)).collect()
    )
    result_df = df
    for attribute in attributes:
        attribute_lookup_df = lookup_df.filter(
            F.col("attribute") == attribute
        ).selectExpr(
            f"category AS {quoted(attribute)}",
            f"{quoted(value)} AS {quoted(attribute + suffix)}",
        )
        result_df = _join_with_skew_handling(
            result_df,
            attribute_lookup_df,
            [attribute],
            bytes_by_attribute.get(attribute, 0),
            df,
        )
    return result_df


def _estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return a conservative size aggregate: 16 bytes per field plus any variable-length data."""
    length_exprs = [
        f"coalesce(octet_length(CAST({quoted(name)} AS string)), 0)"
        for name, data_type in df.dtypes
        if data_type in ("string", "binary") or "<" in data_type
    ]
    row_size_expr = " + ".join([f"{16 * (len(df.columns) + 1)}L", *length_exprs])
    return F.expr(f"coalesce(sum({row_size_expr}), 0)")


def _join_with_skew_handling(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: int,
    key_source_df: DataFrame,
) -> DataFrame:
    if size <= get_broadcast_threshold(df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, "left")

    value_columns = [name for name in lookup_df.columns if name not in keys]
    hot_names = {name: f"_hot_{name}" for name in value_columns}
    key_counts_df = key_source_df.groupBy(*keys).agg(F.count("*").alias("_hot_rows"))
    hot_keys_df = key_counts_df.filter(
        F.col("_hot_rows") >= HOT_SHARE * key_source_df.count()
    )
    hot_lookup_df = checkpoint(
        join_null_safe(
            hot_keys_df, lookup_df.withColumnsRenamed(hot_names), keys, "left"
        )
    )

    # Salt the hot-key rows, which the broadcast join already handles, with one ``_lane`` value per
    # input partition. This spreads them across the shuffle, where they match nothing.
    salted_df = join_null_safe(df, F.broadcast(hot_lookup_df), keys, "left").withColumn(
        "_lane", F.expr("if(_hot_rows IS NULL, 0, 1 + spark_partition_id())")
    )
    # Generate the 0 with explode: Catalyst would turn a literal into a filter, not a join key.
    salted_lookup_df = lookup_df.withColumn("_lane", F.explode(F.array(F.lit(0))))
    joined_df = join_null_safe(
        salted_df, salted_lookup_df.hint("merge"), [*keys, "_lane"], "left"
    )
    merged_df = joined_df.withColumns(
        {name: F.coalesce(hot_names[name], name) for name in value_columns}
    )
    return merged_df.drop("_hot_rows", "_lane", *hot_names.values())
