"""Minimum-edit repair of conversation structure.

Spark sorts the turns, detects faults and applies the edits; ``edit_paths`` only receives a
one-letter code per turn. A conversation too large for one task is split into *parts*. Each part is
summarized, the summaries determine the state at every part boundary, and the parts are then
repaired independently, with the same result as repairing the unsplit conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm.edit_paths import (
    CLOSING_INSERTS,
    END_COSTS,
    START,
    Costs,
    find_min_cost_paths,
    crossings,
    link_parts,
    apply_edits,
)
from clickvalue.llm.groups import with_group_aggregates
from clickvalue.operators.joins import broadcast_if_small, join_null_safe, join_lookup
from clickvalue.operators.ordering import with_running_totals
from clickvalue.operators.reshape import with_expr_columns
from clickvalue.sources.workspace import materialize_as_parquet

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Memory overhead of a turn or a part summary, excluding its text.
ROW_OVERHEAD_BYTES = 256

_ORDER_COLUMNS = ["turn", "role", "text"]
_PART_KEYS = ["conv_id", "part"]
_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
_ROW_SIZE_SQL = f"{ROW_OVERHEAD_BYTES}L + coalesce(octet_length(role), 0) + coalesce(octet_length(text), 0)"


def repair_conversations(turns_df: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    Returns one row per ``conv_id`` and ``part`` with the repaired ``turns``, an ``audit`` of edits
    (Keep, Rerole, Delete, Insert), its ``cost`` and the fault counts. A conversation of up to
    ``part_bytes`` has a single part, flagged ``whole``. Across parts, counts are additive, and
    audits and turns concatenate in ``part`` order. Cost ties go to the first audit in ASCII order.

    Only a row's first fault is counted: ``blank`` (whitespace, empty or null), ``duplicate`` (same
    role and text as an earlier row, including exact duplicate rows) or ``truncated`` (not ending in
    ``.!?``). Blank and duplicate rows are always deleted; truncated rows cost extra to keep.
    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions between
    adjacent turns. Roles are identified by their first letter.

    Rows are ordered by turn, role and text, nulls first. A null role is never valid, and rows with
    a null ``conv_id`` form one conversation. Texts of any length are kept intact, extra columns are
    ignored regardless of name, and empty input produces no rows.
    """
    df = turns_df.selectExpr("conv_id", "CAST(turn AS bigint) AS turn", "role", "text")
    sizes_df = df.groupBy("conv_id").agg(*aliased_columns(size=f"sum({_ROW_SIZE_SQL})"))
    large_ids_df = broadcast_if_small(
        sizes_df.where(F.col("size") > part_bytes).select("conv_id")
    )
    if large_ids_df.isEmpty():
        return _repair_parts(_build_single_parts(df))
    single_part_df = _build_single_parts(
        join_null_safe(df, large_ids_df, ["conv_id"], "anti")
    )
    multi_part_df = _split_conversations(
        join_null_safe(df, large_ids_df, ["conv_id"], "semi"), part_bytes
    )
    return _repair_parts(single_part_df).unionByName(_repair_parts(multi_part_df))


def explode_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn, indexed by ``part`` and ``place``.

    Inserted turns have a null ``turn``.
    """
    exploded_df = repairs_df.select(
        *_PART_KEYS, F.posexplode("turns").alias("place", "repaired")
    )
    return exploded_df.select(*_PART_KEYS, "place", "repaired.*")


def summarize_repairs(repairs_df: DataFrame, conversations_df: DataFrame) -> DataFrame:
    """Return the counts, audit and ``repaired_sha256`` per ``conv_id`` in ``conversations_df``.

    The hash covers the repaired turns as ``role:text`` lines. A conversation missing from
    ``repairs_df`` gets zero counts and the hash of an empty string. SHA-256 cannot be parallelized,
    so the parts of a large conversation are streamed sequentially through a single task.
    """
    lines_sql = "transform(turns, turn -> concat(turn.role, ':', turn.text)) AS lines"
    parts_df = repairs_df.selectExpr(
        *_PART_KEYS, "whole", *COUNT_COLUMNS, "audit", lines_sql
    )
    digest_sql = r"sha2(array_join(lines, '\n'), 256) AS repaired_sha256"
    single_part_df = parts_df.where("whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", digest_sql
    )
    sorted_parts_df = (
        parts_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEYS)
    )
    summary_df = single_part_df.unionByName(
        sorted_parts_df.mapInArrow(_hash_parts, single_part_df.schema.toNullable())
    )
    joined_df = join_null_safe(
        conversations_df.select("conv_id").distinct(), summary_df, ["conv_id"], "left"
    )
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined_df.fillna(dict.fromkeys(COUNT_COLUMNS, 0) | defaults)


def _build_single_parts(df: DataFrame) -> DataFrame:
    indexed_df = with_expr_columns(
        df.repartition("conv_id"),
        repeats="row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1",
        position=f"row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(_ORDER_COLUMNS)})",
    )
    return with_expr_columns(
        _aggregate_parts(
            _with_adjacent_turn_checks(indexed_df, ["conv_id"], _ORDER_COLUMNS),
            ["conv_id"],
        ),
        part="0L",
        is_last="true",
        entry=F.lit(START),
        after=F.lit(list(END_COSTS)).cast("array<bigint>"),
    )


def _split_conversations(df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts and attach each part's boundary state.

    Part size and part count both grow with the square root of the conversation size.
    """
    # Salt the sort key with `lane` so that duplicate rows can span several range partitions.
    sized_df = with_expr_columns(df, bytes=_ROW_SIZE_SQL, lane="spark_partition_id()")
    indexed_df = with_expr_columns(
        with_running_totals(
            sized_df, ["conv_id"], [*_ORDER_COLUMNS, "lane"], ["bytes"]
        ),
        position="bytes_before",
        size=f"greatest({part_bytes:d}L, ceil(sqrt(bytes_total * {ROW_OVERHEAD_BYTES}D)))",
        content="sha2(to_json(struct(conv_id, role, hex(text))), 256)",
    )
    # Copy each part's last row into the next part so that lag() works across the boundary.
    overlapping_df = with_expr_columns(
        with_group_aggregates(
            indexed_df, "content", "position", first=(F.min, "position")
        ),
        repeats="position > first",
        part="explode(array_distinct(array(position DIV size, (position + bytes) DIV size)))",
    )
    checked_df = _with_adjacent_turn_checks(
        overlapping_df, _PART_KEYS, ["position"]
    ).where("part = position DIV size")
    parts_df = materialize_as_parquet(_aggregate_parts(checked_df, _PART_KEYS))

    part_summary = _memoized_udf(crossings, "array<array<bigint>>", "codes")
    summaries_df = parts_df.select(
        "conv_id", F.struct("part", part_summary.alias("ways")).alias("summary")
    )
    chains_df = summaries_df.groupBy("conv_id").agg(
        *aliased_columns(chain="sort_array(collect_list(summary))")
    )
    boundary_states = _memoized_udf(
        link_parts, "array<struct<entry int, after array<bigint>>>", "chain.ways"
    )
    boundaries_df = with_expr_columns(
        chains_df, links=boundary_states, part="chain.part", last="array_max(part)"
    ).selectExpr("conv_id", "last", "inline(arrays_zip(part, links))")
    return join_lookup(
        parts_df,
        boundaries_df.selectExpr(*_PART_KEYS, "part = last AS is_last", "links.*"),
        _PART_KEYS,
    )


def _with_adjacent_turn_checks(
    df: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    window_sql = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)})"
    return with_expr_columns(
        with_expr_columns(df, initial="coalesce(left(role, 1), '')"),
        step=f"try_subtract(turn, lag(turn) {window_sql})",
        is_illegal=f"concat(lag(initial) {window_sql}, initial) NOT IN ('su', 'ua', 'au')",
    )


def _aggregate_parts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the faults in each part and collect its rows and their codes in position order."""
    classified_df = with_expr_columns(
        df,
        ending=f"right(trim(TRAILING {_WHITE_SPACE} FROM coalesce(text, '')), 1)",
        fault="""CASE WHEN ending = '' THEN 'blank' WHEN repeats THEN 'duplicate'
                      WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END""",
        kind="if(initial IN ('s', 'u', 'a'), initial, 'o')",
        code="if(fault IS NULL, kind, if(fault = 'truncated', upper(kind), 'x'))",
    )
    parts_df = classified_df.groupBy(*group_cols).agg(
        *aliased_columns(
            gaps="coalesce(try_sum(greatest(step - 1, 0)), 0)",
            **{fault: f"count_if(fault = '{fault}')" for fault in FAULT_TYPES},
            illegal="count_if(is_illegal)",
            rows="sort_array(collect_list(struct(position, code, turn, role, text)))",
        )
    )
    return with_expr_columns(parts_df, codes="array_join(rows.code, '')")


def _repair_parts(parts_df: DataFrame) -> DataFrame:
    edits_schema = (
        "struct<audit string, cost bigint, turns array<struct<row int, role string>>>"
    )
    edits = _memoized_udf(
        _compute_edits, edits_schema, "codes", "entry", "after", "is_last"
    )
    turns_sql = """transform(edits.turns, new -> struct(
        rows[new.row].turn AS turn,
        coalesce(new.role, rows[new.row].role) AS role,
        coalesce(rows[new.row].text, '') AS text))"""
    return parts_df.withColumn("edits", edits).selectExpr(
        *_PART_KEYS,
        "part = 0 AND is_last AS whole",
        *COUNT_COLUMNS[:-1],
        "edits.cost",
        "edits.audit",
        f"{turns_sql} AS turns",
    )


def _compute_edits(codes: str, entry: int, after: Costs, is_last: bool) -> tuple:
    audit, cost, state = find_min_cost_paths(codes, after, [entry])[entry]
    if is_last:
        audit = audit + CLOSING_INSERTS[state]
        cost = cost + END_COSTS[state]
    return audit, cost, apply_edits(audit, codes, entry)


def _memoized_udf(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``func`` row by row as an Arrow UDF, evaluating each distinct input once per batch."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = list(zip(*(array.to_pylist() for array in arrays)))
        cache_keys = list(map(repr, rows))
        results = [func(*row) for row in dict(zip(cache_keys, rows)).values()]
        return pa.array(results, arrow_type).take(
            pa.array(cache_keys).dictionary_encode().indices
        )

    return F.arrow_udf(apply, data_type)(*columns)


def _hash_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for conv_id, parts in itertools.groupby(rows, lambda row: row["conv_id"][0]):
        counts, audits, hasher, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in parts:
            counts = {
                name: total + part[name][0].as_py() for name, total in counts.items()
            }
            audits.append(part["audit"][0].as_py())
            for line in part["lines"].flatten().cast(pa.binary()).to_pylist():
                hasher.update(separator + line)
                separator = b"\n"
        record = counts | {
            "audit": "".join(audits),
            "repaired_sha256": hasher.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([record]).add_column(
            0, "conv_id", pa.repeat(conv_id, 1)
        )
