"""Test the operators that replace whole-group windows and naive joins on multi-partition data."""

import random
from bisect import bisect_left

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickvalue.operators import joins, ordering
from clickvalue.operators.reshape import count_distinct_by_key
from tests.builders import make_df
from tests.support import assert_same_rows, collect_column, collect_by_key

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = random.Random(3)
    return {
        "crowded": [0] * 300 + [rng.randint(-50, 900) for _ in range(600)],
        None: [rng.randint(0, 9) for _ in range(40)],
        "constant": [7] * 5,
        "single": [4],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (name, value)
        for name, group_values in groups.items()
        for value in [*group_values, None]
    ]
    return make_df(spark, "name string, value bigint", rows).repartition(5)


def test_summary_statistics_match_pandas(values, groups):
    counts_df = ordering.value_counts(values, ["name"])
    summaries = collect_by_key(
        ordering.summarize_value_counts(
            counts_df, ["name"], ordering.build_percentile_map([1, 50, 99])
        ),
        "name",
    )
    for name, group_values in groups.items():
        row = summaries[name]
        series = pd.Series(group_values)
        assert (row.n, row.distinct_values) == (len(group_values), series.nunique())
        assert [row.p01, row.p50, row.p99] == pytest.approx(
            np.percentile(group_values, [1, 50, 99])
        )
        assert (row.mean, row.population_std) == pytest.approx(
            (series.mean(), series.std(ddof=0))
        )
    assert summaries["crowded"].skewness == pytest.approx(
        pd.Series(groups["crowded"]).skew()
    )
    assert (summaries["constant"].std, summaries["constant"].skewness) == (0, None)
    assert summaries["single"].std is None


def test_quantile_boundaries_bin_by_fraction_of_smaller_values(values, groups):
    boundaries = dict(
        ordering.compute_quantile_boundaries(
            ordering.value_counts(values, ["name"]), ["name"], 5
        ).collect()
    )
    for name, group_values in groups.items():
        sorted_values = sorted(group_values)
        expected = [
            5 * bisect_left(sorted_values, value) // len(group_values)
            for value in group_values
        ]
        assert [
            bisect_left(boundaries[name], value) for value in group_values
        ] == expected


def test_row_numbers_are_consecutive_across_ties_and_partitions(spark):
    rows = [(f"{n:03d}", float(n % 3 > 0) * n) for n in range(300)]
    scores_df = make_df(spark, "id string, score double", rows)
    ranked_df = ordering.with_row_number(scores_df, [], [F.desc("score"), "id"])
    assert collect_column(ranked_df, "id", "position") == [
        row_id for row_id, _ in sorted(rows, key=lambda r: -r[1])
    ]
    assert collect_column(ranked_df, "position", "position") == list(range(1, 301))


def test_percentile_of_empty_input_is_none(values):
    assert ordering.percentile(values.where("value > 1e6"), "value", 0.5) is None


def test_distinct_counts_skip_nulls(values, groups):
    counts_df = count_distinct_by_key(
        values, ["name"], all="value", negative="if(value < 0, value, NULL)"
    )
    assert {
        name: row[1:] for name, row in collect_by_key(counts_df, "name").items()
    } == {
        name: (
            len(set(group_values)),
            len({value for value in group_values if value < 0}),
        )
        for name, group_values in groups.items()
    }


def test_large_lookup_matches_left_join_and_avoids_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    # One hot key has a match in the lookup table and the other does not.
    skewed_df = spark.range(0, 6000, 1, 30).selectExpr(
        "id", "element_at(array(0, -1, id), int(id % 3) + 1) key"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr(
        "id AS key", "concat('v', id) AS label"
    )
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"])
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select("id", "key", "label")
    )
    assert (
        max(collect_column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 2000
    )


def test_running_totals_span_batches_and_partitions_but_reset_per_group(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    keys = [(None, "a"), ("a", None), ("a", "a")]
    rows = [
        (*key, n, n or None, 1e-20**k) for k, key in enumerate(keys) for n in range(50)
    ]
    df = make_df(spark, "a string, b string, value int, n int, mass double", rows)
    totals = ordering.with_running_totals(
        df, ["a", "b"], [F.desc("value")], ["n", "mass"]
    ).collect()
    assert len(totals) == len(rows)
    for row in totals:
        assert (row.n_before, row.n_total) == (
            sum(range(row.value + 1, 50)),
            sum(range(50)),
        )
        assert row.mass_before / row.mass == pytest.approx(49 - row.value)
