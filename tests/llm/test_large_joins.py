"""Tests for the fallback join strategies used when a table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from clickvalue.llm import probing
from clickvalue.llm.corpus import Corpus
from clickvalue.llm.rows import unwrap_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    values,
)


def marks(spark, stop):
    return spark.range(0, stop, 2).selectExpr("id AS doc_id", "id * 10 AS mark")


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_corpus_is_bucketed_once_and_only_lookup_side_is_shuffled(
    spark, configure, limit, join
):
    configure("spark.clickvalue.broadcastBytes", str(limit))
    corpus = Corpus(documents(spark, [f"text {n}" for n in range(100)]))
    lookup_df = marks(spark, 100)
    matched_df = corpus.join_texts(lookup_df)
    unmatched_df = corpus.join_texts(lookup_df, "anti")
    for joined_df in (matched_df, unmatched_df, corpus.join_rows(lookup_df)):
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert join in plan and "Bucketed: true" in plan
        assert plan.count("ENSURE_REQUIREMENTS") == 1
        assert sorted(joined_df.inputFiles()) == sorted(matched_df.inputFiles())
    assert values(matched_df, "doc_id", "text") == [
        (n, f"text {n}") for n in range(0, 100, 2)
    ]
    assert values(unmatched_df, "doc_id", "text") == [
        (n, f"text {n}") for n in range(1, 100, 2)
    ]
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_bucketed_join_matches_broadcast_join_on_edge_case_rows(spark, configure):
    def run_join():
        return unwrap_rows(
            Corpus(make_edge_case_documents(spark)).join_rows(marks(spark, 8)),
            mark="mark",
        )

    expected = values(run_join(), "doc_id", "text", "mark")
    configure("spark.clickvalue.broadcastBytes", "0")
    result = run_join()
    assert_preserves_columns(result, "mark")
    assert values(result, "doc_id", "text", "mark") == expected
    assert [doc_id for doc_id, *_ in expected].count(None) == 2


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    # Shrink the Bloom filter to match the production load factor at ten million hashes.
    monkeypatch.setattr(probing, "SIEVE_CELL_BITS", 9)
    probes_df = spark.range(100_000).withColumn("key", F.xxhash64("id"))
    filtered_df = probing.bloom_filter_probes(
        probes_df, probes_df.filter("id < 2441").select("key"), "key"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 2441)", "count_if(id >= 2441)"
    ).first()
    assert true_positives == 2441 and false_positives < 1500


def test_salting_spreads_hot_key_without_losing_matches(spark, many_tasks):
    probes_df = spark.range(700).selectExpr("id", "xxhash64(least(id, 350)) AS key")
    lookup_df = spark.range(348, 352).selectExpr(
        "id AS item", "xxhash64(least(id, 350)) AS key"
    )
    salted_df, _ = probing.salt_join_keys(probes_df, lookup_df, "key")
    assert (
        salted_df.groupBy("key", "_lane").count().agg(F.max("count")).first()[0] < 120
    )
    expected = [(348, 348), (349, 349)]
    expected += [(probe, item) for probe in range(350, 700) for item in (350, 351)]
    assert (
        values(probing.join_on_hash(probes_df, lookup_df, "key"), "id", "item")
        == expected
    )
    assert probing.join_on_hash(probes_df.filter("false"), lookup_df, "key").isEmpty()
