"""Readers for the input tables in a data directory.

Each table may be Parquet, CSV with a header, or a stage written by an upstream job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickvalue.operators.traffic import filter_dated_sessions
from clickvalue.schemas import (
    AUDIENCE_SCHEMA,
    BACKTEST_SCORES_SCHEMA,
    FLAT_SESSIONS_SCHEMA,
    PLAYBOOK_SCHEMA,
    VISITOR_SCORES_SCHEMA,
)
from clickvalue.sources.csv_files import read_csv, read_sessions
from clickvalue.sources.tables import read_table, ensure_min_partitions
from clickvalue.sources.workspace import glob_paths


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical flattened sessions, before cleaning."""
    return _read_input(spark, data_dir, "flat_sessions", FLAT_SESSIONS_SCHEMA)


def read_dated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived sessions with a non-null ``visit_date``."""
    return filter_dated_sessions(archive(spark, data_dir))


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest raw export, partitioned so that parsing uses all cores."""
    if csv_paths := glob_paths(spark, data_dir, "raw_sessions.csv"):
        return ensure_min_partitions(read_sessions(spark, csv_paths[0]))
    return ensure_min_partitions(read_table(spark, data_dir, "raw_sessions"))


def audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer list, with each visitor's historical segment."""
    return _read_input(spark, data_dir, "audience", AUDIENCE_SCHEMA)


def visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current predictions, with each visitor's campaign tier."""
    return _read_input(spark, data_dir, "visitor_scores", VISITOR_SCORES_SCHEMA)


def read_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated backtest predictions and actuals, one row per visitor, fold and model run."""
    return _read_input(
        spark, data_dir, "backtest_scores", BACKTEST_SCORES_SCHEMA
    ).distinct()


def playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the marketing recommendations for each segment name."""
    return _read_input(spark, data_dir, "playbook", PLAYBOOK_SCHEMA)


def _read_input(
    spark: SparkSession, data_dir: str, table_name: str, schema: Mapping[str, str]
) -> DataFrame:
    if csv_paths := glob_paths(spark, data_dir, f"{table_name}.csv"):
        return read_csv(spark, csv_paths[0], schema)
    return read_table(spark, data_dir, table_name)
