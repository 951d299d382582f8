"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.catalog import JOBS
from clickvalue.operators.cleaning import preprocess
from clickvalue.operators.flatten import flatten_sessions, parse_apart
from clickvalue.operators.folds import build_time_folds
from clickvalue.operators.hits import funnel_sessions
from clickvalue.operators.ordering import with_running_totals
from clickvalue.sources.tables import read_stage, read_table
from tests.support import get_sample_data_dir


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "1000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, plan_of):
    return lambda name: plan_of(JOBS[name](spark, get_sample_data_dir("sf0.001")))


@pytest.fixture
def raw(spark) -> DataFrame:
    return read_table(spark, get_sample_data_dir("sf0.001"), "raw_sessions")


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("step", [preprocess, funnel_sessions])
def test_parsing_avoids_shuffle_and_passes_only_rejected_text_to_udf(
    raw, plan_of, step
):
    plan = plan_of(step(raw))
    assert not re.search("Exchange|BatchEvalPython", plan)
    udf_args = re.findall(r"_respell_all\((.{24})", plan)
    assert set(udf_args) == {"CASE WHEN isnull(_parsed"}


def test_cleaning_filters_do_not_reparse_json(raw, plan_of):
    baseline_plan = plan_of(flatten_sessions(raw).select("browser", "city", "revenue"))
    filtered_plan = plan_of(preprocess(raw).select("revenue"))
    assert filtered_plan.count("from_json") == baseline_plan.count("from_json") > 0
    assert get_scanned_columns(filtered_plan) == [{"device", "geo_network", "totals"}]


def test_activity_features_use_single_shuffle(job_plan):
    plan = job_plan("visitor_activity_features")
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_folds_avoid_range_join_and_push_down_date_filters(job_plan):
    plan = job_plan("fold_targets")
    assert not re.search("NestedLoop|Cartesian", plan)
    assert plan.count("LessThan(visit_date") == 2
    assert all(
        columns <= {"visitor_id", "visit_date", "revenue"}
        for columns in get_scanned_columns(plan)
    )


def test_top_k_limit_is_applied_before_shuffle(job_plan):
    assert re.search("WindowGroupLimit.*Partial", job_plan("top_dimension_values"))
    assert "TakeOrderedAndProject" in job_plan("top_revenue_sessions")


@pytest.mark.parametrize(
    "name", ["rank_customers", "describe_measures", "revenue_concentration"]
)
def test_exact_ranks_avoid_single_partition(job_plan, name):
    assert not re.search(r"SinglePartition|percentile\(", job_plan(name))


def test_approx_reach_does_not_shuffle_by_visitor_id(job_plan):
    assert not re.search("Exchange.*visitor_id", job_plan("approx_visitor_reach"))


def test_encoded_features_use_hash_aggregation(job_plan):
    aggregate_types = re.findall(
        r"(\w+Aggregate)\(key.*mean\(", job_plan("visitor_encoded_features")
    )
    assert aggregate_types == ["HashAggregate"] * 2


def test_fold_prunes_month_partitions(spark, plan_of, tmp_path):
    JOBS["clean_archive"](spark, get_sample_data_dir("sf0.001"), str(tmp_path))
    sessions = read_stage(spark, str(tmp_path), "train")
    folds = build_time_folds(sessions)
    pruned_df = folds.train_sessions(sessions)
    assert re.search(r"PartitionFilters: .*session_month#\d+ <= 20", plan_of(pruned_df))
    assert (
        pruned_df.count()
        == folds.train_sessions(sessions.drop("session_month")).count()
    )


def test_customer_ranking_scans_range_partitions_once(job_plan):
    plan = job_plan("rank_customers")
    assert len(re.findall(r"Scan ExistingRDD\[visitor_id", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == plan.count("Window ") == 1


def test_last_touch_adds_no_extra_scan_sort_or_join(job_plan):
    plan = job_plan("visitor_encoded_features")
    assert "SortAggregate" not in plan
    assert sum("start_time" in columns for columns in get_scanned_columns(plan)) == 1


def test_valid_rows_skip_python_udf_when_rejects_are_parsed_separately(raw, plan_of):
    non_json_df = raw.limit(1).withColumn(
        "totals", F.lit("{u'transactionRevenue': 0x10}")
    )
    valid_plan, rejected_plan = plan_of(
        funnel_sessions(raw.union(non_json_df), parse_apart)
    ).split("\n+- ")
    assert "isnull(_rejected" in valid_plan and not re.search(
        "Python|from_json", valid_plan
    )
    assert re.search(r"(?s)ArrowEvalPython.*Filter isnotnull\(_rejected", rejected_plan)


def test_running_totals_do_not_reshuffle_or_sort_range_partitions(spark, plan_of):
    counts_df = spark.range(99).selectExpr("id % 3 AS name", "id AS value", "1L AS n")
    plan = plan_of(with_running_totals(counts_df, ["name"], ["value"], ["n"]))
    assert not re.search("Exchange hash|Window|Sort", plan)
