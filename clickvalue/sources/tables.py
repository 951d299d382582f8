"""Read and write Parquet tables: job inputs and persisted pipeline stages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.functions.dates import format_month
from clickvalue.functions.expressions import quoted
from clickvalue.schemas import MONTH_PARTITION_COLUMN
from clickvalue.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    get_current_version_path,
    new_version_path,
)
from clickvalue.sources.workspace import glob_paths, new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<name>.parquet``, falling back to the stage with that name."""
    input_paths = glob_paths(spark, data_dir, f"{name}.parquet")
    return (
        spark.read.parquet(*input_paths)
        if input_paths
        else read_stage(spark, data_dir, name)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    Large inputs already have enough splits and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns into evenly sized tasks before a write.

    This stops every task from writing a small file to every partition directory. Skewed partitions
    are still split across tasks. That requires adaptive query execution, so this is a no-op without it.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    partition_cols = [F.col(quoted(name)) for name in partition_by]
    return (
        df.hint("rebalance", *partition_cols) if partition_cols and aqe_enabled else df
    )


def write_stage(
    df: DataFrame,
    output_dir: str | None,
    stage: str,
    partition_by: Sequence[str] = (),
    skip_rebalance: bool = False,
) -> DataFrame:
    """Write ``df`` as a new version of ``stage`` and return a DataFrame over the written files.

    The new version supersedes earlier ones; other stages are unaffected. Without ``output_dir``,
    the table is written to a new scratch path. Rows are first rebalanced by ``partition_by``; set
    ``skip_rebalance`` if they are already clustered by those columns.
    """
    spark = df.sparkSession
    output_df = df if skip_rebalance else rebalance_for_write(df, partition_by)
    path = new_version_path(spark, output_dir or new_scratch_path(spark), stage)
    output_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    if partition_by and not glob_paths(spark, path, "*=*"):
        # An empty partitioned write produces no data files, so add one that carries the schema.
        df.limit(0).write.parquet(path, mode="append")
    stored_df = spark.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def with_month_partition(sessions: DataFrame) -> DataFrame:
    """Add the month partition column used when writing sessions."""
    visit_date = (
        F.col("visit_date")
        if "visit_date" in sessions.columns
        else F.lit(None).cast("date")
    )
    return sessions.withColumn(
        MONTH_PARTITION_COLUMN, F.coalesce(format_month(visit_date), F.lit("undated"))
    )


def write_sessions(
    sessions: DataFrame, output_dir: str | None, stage: str
) -> DataFrame:
    """Write sessions as a stage partitioned by month, so time-range reads can prune partitions."""
    return write_stage(
        with_month_partition(sessions), output_dir, stage, [MONTH_PARTITION_COLUMN]
    )


def read_stage(spark: SparkSession, output_dir: str, stage: str) -> DataFrame:
    """Read the latest committed version of a stage written by ``write_stage``."""
    return spark.read.parquet(get_current_version_path(spark, output_dir, stage))


def read_and_union_parts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several Parquet batches and union them by column name.

    Missing columns are filled with nulls, and mismatched numeric types are widened.
    """
    batches = [spark.read.option("mergeSchema", True).parquet(path) for path in paths]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
