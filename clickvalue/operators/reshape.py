"""General-purpose DataFrame transformations shared across operators."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import as_expr, constant, aliased_columns, quoted
from clickvalue.schemas import to_ddl
from clickvalue.sources.workspace import checkpoint

ALL = "ALL"


def with_expr_columns(df: DataFrame, /, **exprs: Column | str) -> DataFrame:
    """Add or replace columns in order, so that an expression can reference earlier ones.

    The exception is consecutive replacements of existing columns, which are applied together and
    therefore see each other's original values.
    """
    existing_columns = set(df.columns)
    for _, names in itertools.groupby(exprs, existing_columns.__contains__):
        df = df.withColumns({name: as_expr(exprs[name]) for name in names})
    return df


def select_columns(df: DataFrame, /, *columns: str) -> DataFrame:
    """Select columns by name; builds the plan much faster than ``select`` for many columns."""
    return df.selectExpr(*map(quoted, columns))


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that contain at least one null."""
    null_flags = df.selectExpr(
        *[f"bool_or({quoted(name)} IS NULL)" for name in columns]
    ).first()
    return [name for name, has_nulls in zip(columns, null_flags) if has_nulls]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions cheapest to evaluate at this point in the plan.

    Catalyst pushes a regular filter toward the scan and inlines its input expressions at every
    reference, so a predicate on parsed fields would parse each string many times. Wrapping the
    condition in a generator acts as an optimization barrier.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format, with one name-value row per input row and column."""
    return df.unpivot(list(map(quoted, keep)), list(map(quoted, columns)), name, value)


def inline_literal_rows(
    rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> Column:
    """Build a generator expression for a few literal rows, such as assumptions or parameters."""
    records = [dict(zip(schema, row)) for row in rows]
    return F.inline(constant(records, f"array<struct<{to_ddl(schema)}>>"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of literals that, unlike ``createDataFrame``, needs no Python worker."""
    return spark.range(1, numPartitions=1).select(inline_literal_rows(rows, schema))


def with_scenarios(
    df: DataFrame, param_grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Repeat each row of a summary for every combination of values in ``param_grid``."""
    schema = {
        name: "int" if all(isinstance(value, int) for value in values) else "double"
        for name, values in param_grid.items()
    }
    return df.select(
        "*", inline_literal_rows(itertools.product(*param_grid.values()), schema)
    )


def with_shares(summary_df: DataFrame, /, **amount_columns: str) -> DataFrame:
    """Add each row's fraction of a column's total, or null if the total is 0.

    Each keyword maps an output share column to the amount column it is computed from.
    """
    summary_df = checkpoint(summary_df)
    share_exprs = {
        share_column: F.try_divide(
            amount_column, summary_df.agg(F.sum(amount_column)).scalar()
        )
        for share_column, amount_column in amount_columns.items()
    }
    return summary_df.withColumns(share_exprs)


def expand_cube_totals(
    aggregated_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Replicate pre-aggregated rows with ``ALL`` substituted for every subset of ``dimensions``.

    Grouping the result yields a cube, but it expands only the aggregated rows rather than the raw
    input, and it preserves any partitioning on other columns. A category literally named ``ALL``
    is counted once, in the total.
    """
    for dimension in dimensions:
        grouping_values = F.array_distinct(F.array(dimension, F.lit(ALL)))
        aggregated_df = aggregated_df.withColumn(dimension, F.explode(grouping_values))
    return aggregated_df


def get_top_k(
    df: DataFrame, column: str, k: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``column`` with their ``position``; ``tiebreakers`` sort ascending."""
    top_k_df = (
        df.filter(F.col(column).isNotNull())
        .orderBy(F.desc(column), *tiebreakers)
        .limit(k)
    )
    sort_struct = F.struct(-F.col(column), *tiebreakers, F.struct("*").alias("row"))
    collected_df = top_k_df.agg(
        F.sort_array(F.collect_list(sort_struct)).alias("entries")
    )
    return collected_df.selectExpr("posexplode(entries.row)").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    For ``k`` up to 1,000, Spark applies the group limit within each partition before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k:d}")


def count_distinct_by_key(
    df: DataFrame, keys: Sequence[str], /, **exprs: str
) -> DataFrame:
    """Compute exact distinct non-null counts per key for several expressions at once.

    Rows are deduplicated on ``(key, value)`` first, so a skewed key is spread across all tasks and
    its set of values is never held in memory. Keys with only null values are omitted.
    """
    cast_exprs = ", ".join(f"CAST({expr} AS string)" for expr in exprs.values())
    exploded_df = df.selectExpr(
        *map(quoted, keys), f"posexplode(array({cast_exprs})) AS (_slot, _value)"
    )
    count_exprs = {
        name: f"count(_value) FILTER (WHERE _slot = {index})"
        for index, name in enumerate(exprs)
    }
    return (
        exploded_df.filter("_value IS NOT NULL")
        .distinct()
        .groupBy(*keys)
        .agg(*aliased_columns(**count_exprs))
    )
