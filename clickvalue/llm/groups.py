"""Group aggregates and connected components for skewed data (a third of all rows in one group)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.sources.workspace import checkpoint

# An aggregate function and its input column. The function must also be able to merge its own
# partial results, as ``F.min`` can.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, key: str, salt: Column | str, **totals: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but salted to handle skew.

    Each group is split into buckets by ``salt`` so that it is not processed in a single task. Only
    one partial aggregate per bucket is shuffled for the final merge.
    """
    salt_bucket = F.pmod(F.xxhash64(salt), F.lit(get_shuffle_partitions(df)))
    salted = df.withColumn("_lane", salt_bucket).repartition(key, "_lane")
    partial_aggs = [
        agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()
    ]
    group_window = Window.partitionBy(key)
    bucket_totals = salted.groupBy(key, "_lane").agg(*partial_aggs)
    final_aggs = {
        name: agg_fn(name).over(group_window) for name, (agg_fn, _) in totals.items()
    }
    return salted.join(bucket_totals.withColumns(final_aggs), [key, "_lane"]).drop(
        "_lane"
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the minimum id in its component (``leader``), omitting the leaders.

    ``pairs`` is an edge list with two id columns. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., 2014), which takes few iterations even for long
    chains.
    """
    endpoints = pairs.toDF("a", "b").filter("a <> b")
    edges = endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    while True:
        edges = checkpoint(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            *aliased_columns(degree="count(*)", lowest="min(other)")
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return edges.toDF("doc_id", "leader")
        large_star = _with_min_neighbor(symmetric_edges).filter("other > node")
        large_star = large_star.selectExpr(
            "other AS node", "least(lowest, node) AS other"
        )
        edges = _with_min_neighbor(large_star).selectExpr(
            "if(other = lowest, node, other) AS node", "lowest AS other"
        )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", lowest=(F.min, "other"))
