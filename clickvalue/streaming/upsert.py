"""Exactly-once upserts of micro-batches into a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickvalue.operators.joins import broadcast_if_small
from clickvalue.operators.reshape import get_top_k_per_group
from clickvalue.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_versions,
    new_version_path,
)
from clickvalue.sources.workspace import materialize_as_parquet

# Compact once pending rows reach this fraction of the snapshot, or there are this many deltas.
COMPACTION_RATIO = 0.25
MAX_DELTAS = 20


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read stage with one current row per key. ``combine`` aggregates rows by key.

    A small batch writes only the changed rows, as a delta on top of the latest snapshot, so write
    cost scales with batch size rather than table size. Snapshots are hash-partitioned by key into
    ``buckets``, and a batch reads only the affected buckets. Files are never modified in place,
    so a failure at any point leaves the previous state readable.
    """

    spark: SparkSession
    output_dir: str
    stage: str
    schema: StructType
    keys: list[str]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = 1

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame before the first batch."""
        snapshot, *deltas = (
            layer.select(*self.schema.names) for layer in self._layers()
        )
        if not deltas:
            return snapshot
        updated_df = self._newest(deltas)
        return updated_df.unionByName(snapshot.join(updated_df, self.keys, "left_anti"))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table, skipping it if ``batch_id`` is already committed."""
        batch_tag = f"-batch{batch_id}-"
        if any(batch_tag in version.rsplit("/", 1)[1] for version in self._versions()):
            return
        changes = materialize_as_parquet(changes)
        snapshot, *deltas = self._layers()
        pending_df = reduce(DataFrame.unionByName, deltas, changes)
        path_prefix = (
            new_version_path(self.spark, self.output_dir, self.stage) + batch_tag
        )
        # The name encodes the bucket count, so a snapshot with another count is fully scanned, not mispruned.
        bucket_col = f"bucket_of_{self.buckets}"
        bucket_expr = F.pmod(F.xxhash64(*self.keys), self.buckets)
        if (
            len(deltas) >= MAX_DELTAS
            or pending_df.count() >= COMPACTION_RATIO * snapshot.count()
        ):
            merged_df = self.combine(self.read().unionByName(changes)).withColumn(
                bucket_col, bucket_expr
            )
            merged_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{path_prefix}whole", partitionBy=bucket_col
            )
            return
        if bucket_col in snapshot.columns:
            affected_buckets = changes.agg(F.collect_set(bucket_expr)).first()[0]
            snapshot = snapshot.filter(F.col(bucket_col).isin(affected_buckets))
        changed_keys = broadcast_if_small(changes.select(*self.keys))
        layers = snapshot.select(*self.schema.names), *deltas
        existing_df = self._newest(
            [layer.join(changed_keys, self.keys, "left_semi") for layer in layers]
        )
        merged_df = self.combine(existing_df.unionByName(changes))
        merged_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{path_prefix}update"
        )

    def _versions(self) -> list[str]:
        return list_committed_versions(self.spark, self.output_dir, self.stage)

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot (initially empty), followed by the deltas written since."""
        paths = []
        for version in self._versions():
            paths = [version] if version.endswith("-whole") else [*paths, version]
        reader = self.spark.read.schema(self.schema)
        return [reader.parquet(path) for path in paths] or [reader.parquet()]

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame:
        indexed_layers = [
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        ]
        union_df = reduce(DataFrame.unionByName, indexed_layers)
        return get_top_k_per_group(union_df, self.keys, [F.desc("_layer")], 1).select(
            *self.schema.names
        )
