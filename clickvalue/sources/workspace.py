"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Everything here survives the loss of an executor. Nothing is ever deleted by the library: give
the folder a retention rule.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join path segments onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="clickvalue-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the scratch directory."""
    return join_path(get_app_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving its partitioning."""
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that reads of wide tables can prune columns.

    The result is bound to ``target_session``, if given.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize_as_parquet``, but bucket by ``key`` so joins on it do not reshuffle ``df``."""
    spark = df.sparkSession
    table_name = f"clickvalue_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    # The plan already holds the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Plan the scan now, without materializing it, so all later jobs use the same input splits.

    Otherwise Spark recomputes split sizes for each job from the cores available at the time.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match a glob pattern, on any Hadoop file system."""
    path = _to_hadoop_path(spark, join_path(base_dir, pattern))
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in matches or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a plain or compressed text file; return ``None`` if it is empty."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = _to_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        if (codec := codec_factory.getCodec(hadoop_path)) is not None:
            stream = codec.createInputStream(stream)
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        return getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file atomically, so readers never see a partial write."""
    target_path, temp_path = (
        _to_hadoop_path(spark, name) for name in (path, f"{path}.{uuid.uuid4().hex}")
    )
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    file_context = hadoop_fs.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    hadoop_fs.FileUtil.write(file_context, temp_path, text.encode())
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context.rename(temp_path, target_path, rename_options)


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
