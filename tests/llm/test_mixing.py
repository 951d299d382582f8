import itertools

import pytest
from pyspark.sql import functions as F

from clickvalue.llm.mixing import cyclic_weights, mix_sources, repeat_rows
from clickvalue.llm.queries import apply_production_mix, word_count
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_edge_case_documents,
    values,
)


def weights(spark, **weight_by_source):
    return spark.createDataFrame(weight_by_source.items(), "source string, weight long")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [("b",), (None,), ("é",), ("B",), ("a",), ("b",)], ["source"]
    )
    expected = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    assert dict(cyclic_weights(sources_df, (5, 2, 1)).collect()) == expected


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [(0, "tiny", 10), (1, "small", 300), (2, "large", 690), (3, "unweighted", 0)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix_df = mix_sources(
        docs_df, weights(spark, tiny=5, small=2, large=1), "size", [0.016, 1.5, 9], 2
    )
    assert values(mix_df, "doc_id", "targets") == [
        (0, [10, 20, 20]),
        (1, [4, 600, 600]),
        (2, [2, 880, 1380]),
        (3, [0, 0, 0]),
    ]


def test_threshold_samples_match_hash_order_and_are_nested_across_budgets(
    spark, many_tasks
):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "if(id % 10 < 8, 'hot', 'cold') AS source", "id % 97 AS size"
    )
    mix_df = mix_sources(
        docs_df, weights(spark, hot=3, cold=1), "size", [0.1, 0.7, 1.3], 2
    )
    sorted_df = mix_df.orderBy(
        "source", F.expr("shiftrightunsigned(xxhash64(0, doc_id, size), 8)")
    )
    for _, source_rows in itertools.groupby(
        sorted_df.filter("size > 0").collect(), lambda row: row.source
    ):
        source_rows = list(source_rows)
        assert all(row.copies == sorted(row.copies) for row in source_rows)
        for budget_index, target in enumerate(source_rows[0].targets):
            expected_copies = [0] * len(source_rows)
            sampled_size = 0
            for index, row in itertools.cycle(enumerate(source_rows)):
                if sampled_size + row.size / 2 > target:
                    break
                expected_copies[index] += 1
                sampled_size += row.size
            assert [row.copies[budget_index] for row in source_rows] == expected_copies


def test_handles_edge_case_rows(spark):
    mix_df = apply_production_mix(make_edge_case_documents(spark), word_count("text"))
    assert_preserves_columns(mix_df, "copies")
    assert mix_df.count() == len(EDGE_CASE_ROWS)
    assert dict(values(mix_df, "source", "source_size")) == {
        None: 0,
        "a": 30_123,
        "b": 30_121,
    }
    assert (
        len({copies[0] for (copies,) in values(mix_df.filter("doc_id = 5"), "copies")})
        == 1
    )
    n_copies = F.col("copies")[0]
    assert (
        repeat_rows(mix_df, n_copies).count() == mix_df.agg(F.sum(n_copies)).first()[0]
    )


def test_handles_empty_input(spark):
    assert (
        apply_production_mix(
            make_edge_case_documents(spark).limit(0), word_count("text")
        ).collect()
        == []
    )


def test_rejects_negative_budget(spark):
    with pytest.raises(ValueError, match="budgets"):
        mix_sources(
            make_edge_case_documents(spark), weights(spark, a=1), F.lit(1), [-1]
        )
