"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup, Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring of 64-bit points. A key belongs to the *arc* that ends
at the next node clockwise. Keys are assigned arc by arc in a fixed order; if a key's shard is full,
it overflows clockwise to the first node whose shard has capacity. This requires only the key count
of each arc, so the rows themselves are shuffled once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import quoted
from clickvalue.llm.groups import get_shuffle_partitions
from clickvalue.llm.rows import unwrap_rows, wrap_rows
from clickvalue.sources.workspace import checkpoint

_HASH_RANGE = 1 << 62
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(["arc", "start", "stop", "shard", "first_slot"], pa.int64())
)


@dataclass(frozen=True)
class HashRing:
    """A ring of virtual nodes in clockwise order, each stored as ``(point, replica, shard)``."""

    nodes: list[tuple[int, int, int]]

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> HashRing:
        """Build a ring. Each point depends only on its node id, so adding a shard moves no node."""
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError(
                "A ring needs at least one shard and one virtual node for each"
            )
        node_ids = [
            (replica, shard)
            for replica in range(virtual_nodes)
            for shard in range(num_shards)
        ]
        return cls(
            sorted((_hash_virtual_node(*node_id), *node_id) for node_id in node_ids)
        )

    def arc(self, position: Column) -> Column:
        """Return the index of the first node at or after a 64-bit position."""
        points = np.array([point for point, _, _ in self.nodes])

        def find_arcs(positions: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(points, positions.to_numpy()) % len(points))

        # Mark as nondeterministic, or join-inferred filters are pushed down and run the UDF twice.
        return F.arrow_udf(find_arcs, "long").asNondeterministic()(position)

    def place(
        self, arc_counts: Mapping[int, int], capacities: Sequence[int]
    ) -> Iterator[dict]:
        """Yield runs that each assign an arc's keys ranked ``[start, stop)`` to a ``shard``.

        An arc is split only when a shard fills up, so the number of runs is at most the number of
        nodes plus the number of shards.
        """
        loads = [0] * len(capacities)
        for arc in sorted(arc_counts, key=lambda arc: self.nodes[arc][1:]):
            num_assigned, node_index = 0, arc
            while num_assigned < arc_counts[arc]:
                shard = self.nodes[node_index % len(self.nodes)][2]
                if run_length := min(
                    arc_counts[arc] - num_assigned, capacities[shard] - loads[shard]
                ):
                    run = {
                        "arc": arc,
                        "start": num_assigned,
                        "stop": num_assigned + run_length,
                    }
                    yield run | {"shard": shard, "first_slot": loads[shard]}
                    num_assigned += run_length
                    loads[shard] += run_length
                node_index += 1


def shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split ``1 + slack`` times the row count into shard capacities that differ by at most one."""
    if slack < 0:
        raise ValueError(f"The slack cannot be negative, got {slack}")
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when shards or rows are added. The result does not depend
    on the order or partitioning of the input, which is read twice and must not change in between.

    All rows are kept regardless of their text, and null is treated as an ordinary key. Rows with
    the same key are ordered by a hash of their primitive-typed columns and overflow to other shards
    if there are many; identical rows each get their own slot. Existing ``shard`` and ``slot``
    columns are replaced, and empty input gives empty output.
    """
    ring = HashRing.of(num_shards, virtual_nodes)
    primitive_columns = [
        name
        for name, dtype in documents.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    row_hash = F.pmod(
        F.xxhash64(F.lit("order"), *map(quoted, primitive_columns)), F.lit(_HASH_RANGE)
    )
    rows = wrap_rows(documents, arc=ring.arc(F.xxhash64(quoted(key))), draw=row_hash)

    # Salt each arc by row-hash range (the ``lane`` column) so a hot key does not skew the ranking.
    salt_width = math.ceil(_HASH_RANGE / get_shuffle_partitions(documents))
    rows = rows.withColumn("lane", F.expr(f"draw DIV {salt_width}"))
    salt_counts = rows.groupBy("arc", "lane").count()
    arc_window = Window.partitionBy("arc").orderBy("lane")
    salt_counts = checkpoint(
        salt_counts.withColumn(
            "before", F.sum("count").over(arc_window) - F.col("count")
        )
    )

    arc_counts = dict(salt_counts.groupBy("arc").sum("count").collect())
    assignments = ring.place(
        arc_counts, shard_capacities(sum(arc_counts.values()), num_shards, slack)
    )
    runs = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist([*assignments], _RUN_SCHEMA)
    )

    local_rank = F.row_number().over(Window.partitionBy("arc", "lane").orderBy("draw"))
    ranked = rows.withColumn("in_lane", local_rank).join(
        salt_counts.hint("merge"), ["arc", "lane"]
    )
    ranked = ranked.withColumn("rank", F.expr("before + in_lane - 1"))
    assigned = ranked.join(F.broadcast(runs), "arc").filter(
        "start <= rank AND rank < stop"
    )
    return unwrap_rows(
        assigned, shard="CAST(shard AS int)", slot="first_slot + rank - start"
    )


def _hash_virtual_node(replica: int, shard: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)
