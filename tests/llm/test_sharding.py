import bisect
import itertools
from collections import Counter

import pytest

from clickvalue.llm.sharding import HashRing, assign_shards, shard_capacities
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    values,
)


def keys(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def assert_shards_balanced_and_contiguous(result, num_rows, num_shards):
    capacities = enumerate(shard_capacities(num_rows, num_shards, 0))
    assert values(result, "shard", "slot") == [
        (shard, slot) for shard, n in capacities for slot in range(n)
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_arc_assignment_matches_per_key_ring_traversal(spark, slack):
    nodes = HashRing.of(7, 3).nodes
    rows = assign_shards(keys(spark, 500), 7, slack=slack, virtual_nodes=3)
    rows = rows.selectExpr("xxhash64(doc_id)", "shard").collect()
    actual = [
        (bisect.bisect_left(nodes, (key_hash,)) % len(nodes), shard)
        for key_hash, shard in rows
    ]
    remaining_capacity = shard_capacities(500, 7, slack)
    expected = []
    for arc, _ in sorted(actual, key=lambda row: nodes[row[0]][1:]):
        shard = next(
            node[2]
            for node in itertools.chain(nodes[arc:], nodes)
            if remaining_capacity[node[2]]
        )
        remaining_capacity[shard] -= 1
        expected.append((arc, shard))
    assert Counter(actual) == Counter(expected)
    assert any(shard != nodes[arc][2] for arc, shard in actual)


def test_adding_a_shard_reassigns_few_rows(spark):
    before_df, after_df = (
        assign_shards(keys(spark, 20_000), num_shards) for num_shards in (24, 25)
    )
    assert_shards_balanced_and_contiguous(before_df, 20_000, 24)
    reassigned = set(values(before_df, "doc_id", "shard")) - set(
        values(after_df, "doc_id", "shard")
    )
    assert 1 / 25 <= len(reassigned) / 20_000 < 2 / 25


def test_hot_key_overflow_is_independent_of_partitioning(spark, configure):
    skewed_df = spark.range(900).selectExpr(
        "if(id < 400, NULL, id) AS host", "id AS doc_id"
    )
    baseline_df = assign_shards(skewed_df, 6, key="host")
    assert_shards_balanced_and_contiguous(baseline_df, 900, 6)
    expected = values(baseline_df, "doc_id", "shard", "slot")
    configure("spark.sql.shuffle.partitions", "11")
    repartitioned_df = assign_shards(skewed_df.repartition(3), 6, key="host")
    assert values(repartitioned_df, "doc_id", "shard", "slot") == expected


def test_handles_edge_case_rows(spark):
    result = assign_shards(make_edge_case_documents(spark), 5)
    assert_preserves_columns(result, "shard")
    assert_shards_balanced_and_contiguous(result, len(EDGE_CASE_ROWS), 5)
    assert Counter(values(result, "doc_id", "text", "source")) == Counter(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
