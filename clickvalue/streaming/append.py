"""Exactly-once appends of micro-batches to a Parquet table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickvalue.sources.tables import rebalance_for_write
from clickvalue.sources.versions import SUCCESS_MARKER_OPTIONS, get_stage_dir
from clickvalue.sources.workspace import glob_paths, join_path


@dataclass(frozen=True)
class AppendTable:
    """An append-only stage of named parts. Each is written idempotently and visible once committed."""

    spark: SparkSession
    output_dir: str
    stage: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, part_id: str | int) -> None:
        """Append ``df`` as part ``part_id``, unless that part is already committed."""
        if not self._parts(part_id):
            path = join_path(self._folder, f"part={part_id}-{uuid.uuid4().hex}")
            writer = rebalance_for_write(df.to(self.schema), self.partition_by).write
            writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
                path, partitionBy=[*self.partition_by] or None
            )

    def read(self) -> DataFrame:
        """Read all committed parts, returning an empty DataFrame if there are none."""
        reader = self.spark.read.schema(self.schema).option("basePath", self._folder)
        return reader.parquet(*self._parts("*")).select(*self.schema.names)

    @property
    def _folder(self) -> str:
        return get_stage_dir(self.output_dir, self.stage)

    def _parts(self, part_id: str | int) -> list[str]:
        markers = glob_paths(self.spark, self._folder, f"part={part_id}-*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]
