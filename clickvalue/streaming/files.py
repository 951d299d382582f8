"""Checkpointed file-source streams over landing directories."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickvalue.concurrency import map_concurrently
from clickvalue.schemas import (
    EXPORT_COLUMN_MAPPING,
    FLAT_SESSIONS_SCHEMA,
    RAW_SESSIONS_SCHEMA,
    to_ddl,
)
from clickvalue.sources.csv_files import read_sessions
from clickvalue.sources.versions import get_stage_dir
from clickvalue.sources.workspace import first_line, escape_glob

# Maximum files per micro-batch. A backlog is split into batches that commit independently.
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def foreach_export_batch(
    spark: SparkSession,
    inbox: str,
    columns: Sequence[str],
    batch_handler: Callable[[DataFrame, int], None],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build a writer that calls ``batch_handler(df, batch_id)`` per batch of CSV exports in ``inbox``.

    The stream tracks only file paths, so each file is parsed using its own header. Headers may use
    the export's column names or this library's, in any order; only ``columns`` are selected. If a
    file lacks one of them, an error naming the file is raised before any of its batch is written.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark lists files twice when a name in the batch looks like a glob.
        paths = sorted({row.path for row in files_df.collect()})
        paths_by_header = defaultdict(list)
        for path, header in zip(
            paths, map_concurrently(spark, partial(first_line, spark), paths)
        ):
            if header is not None:
                _validate_header(path, header, columns)
                paths_by_header[header].append(escape_glob(path))
        dfs = [
            read_sessions(spark, path_group, columns)
            for path_group in paths_by_header.values()
        ]
        if dfs:
            batch_handler(reduce(DataFrame.unionByName, dfs), batch_id)

    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    path_stream = reader.schema(_BINARY_FILE_SCHEMA).load(inbox).select("path")
    return path_stream.writeStream.foreachBatch(process_batch)


def _validate_header(path: str, header: str, columns: Sequence[str]) -> None:
    fields = next(csv.reader([header.removeprefix("\ufeff")]))
    present_columns = {EXPORT_COLUMN_MAPPING.get(field, field) for field in fields}
    export_names = {name: field for field, name in EXPORT_COLUMN_MAPPING.items()}
    if missing := [
        export_names.get(name, name) for name in columns if name not in present_columns
    ]:
        raise ValueError(f"{path} lacks required headings: {', '.join(missing)}")


def create_empty_export(spark: SparkSession) -> DataFrame:
    """Create an empty raw export DataFrame, used to derive a job's output schema."""
    return spark.read.schema(to_ddl(RAW_SESSIONS_SCHEMA)).parquet()


def read_session_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream flattened sessions from the Parquet files arriving in ``inbox``."""
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch)
    return reader.schema(to_ddl(FLAT_SESSIONS_SCHEMA)).parquet(inbox)


def run_available_now(
    writer: DataStreamWriter, output_dir: str, table_name: str
) -> None:
    """Process all data that has arrived since the last run, then stop.

    The streaming checkpoint is stored next to its table so that the two stay together.
    """
    checkpoint_dir = get_stage_dir(output_dir, f"{table_name}-progress")
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
