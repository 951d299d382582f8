"""Exact running totals, ranks and percentiles for groups of any size.

A window over a whole group, like Spark's exact ``percentile``, processes the group in a single
task. These operators range-partition the rows instead: each partition sums its own rows and adds
the totals of the preceding partitions as an offset. The input is evaluated eagerly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns, number_literal, quoted
from clickvalue.operators.joins import join_lookup
from clickvalue.operators.reshape import with_expr_columns
from clickvalue.sources.workspace import checkpoint


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` (exclusive running sum) and ``<column>_total`` within each group.

    ``order_by`` should be unique within a group: aggregate ties first, or add an ID as a
    tiebreaker. Rows are shuffled once into sorted range partitions, summed locally, and then
    joined to their partition's offset.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    temp_columns = {
        "_range": "spark_partition_id()",
        "_within": _prefix_sums(df, by, sum_columns),
    }
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitions.
    partitioned_df = checkpoint(
        with_expr_columns(sorted_df, _table="0", **temp_columns)
    )
    join_keys = [*by, "_range"]
    subtotals_df = partitioned_df.groupBy("_table", *join_keys).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )

    # These windows run over one row per group and partition, not over the full input.
    group_window = Window.partitionBy("_table", *by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets, running_totals = {}, {}
    for name in sum_columns:
        offsets[f"{name}_before"] = F.coalesce(
            F.sum(name).over(preceding_window), F.lit(0)
        )
        offsets[f"{name}_total"] = F.sum(name).over(group_window)
        running_totals[f"{name}_before"] = (
            F.col(f"{name}_before") + F.col("_within")[name]
        )
    joined_df = join_lookup(
        partitioned_df,
        subtotals_df.select(*join_keys, *aliased_columns(**offsets)),
        join_keys,
    )
    return joined_df.withColumns(running_totals).drop("_table", *temp_columns)


def _prefix_sums(
    df: DataFrame, by: Sequence[str], sum_columns: Sequence[str]
) -> Column:
    """Return a struct of exclusive prefix sums per group within each sorted partition.

    A window would trigger another shuffle, as Spark cannot tell that its rows are co-located.
    """

    def accumulate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_group, group_totals = None, {}
        for batch in filter(len, batches):
            group_hashes = batch.field("_group").to_numpy()
            group_boundaries = np.flatnonzero(group_hashes[1:] != group_hashes[:-1]) + 1
            prefix_sums = {
                name: batch.field(name).to_numpy().copy() for name in sum_columns
            }
            for start, end in itertools.pairwise(
                [0, *group_boundaries, len(group_hashes)]
            ):
                if group_hashes[start] != current_group:
                    current_group = group_hashes[start]
                    group_totals = dict.fromkeys(sum_columns, 0)
                for name, values in prefix_sums.items():
                    cumulative = np.append(
                        group_totals[name], values[start:end]
                    ).cumsum()
                    values[start:end], group_totals[name] = (
                        cumulative[:-1],
                        cumulative[-1],
                    )
            yield pa.StructArray.from_arrays(
                list(prefix_sums.values()), list(prefix_sums)
            )

    value_columns = aliased_columns(
        **{name: f"coalesce({quoted(name)}, 0L)" for name in sum_columns}
    )
    hash_inputs = [expr for name in by for expr in (F.col(name), F.col(name).isNull())]
    prefix_sum_udf = F.arrow_udf(
        accumulate_batches, df.select(value_columns).schema.toNullable()
    ).asNondeterministic()
    return prefix_sum_udf(
        F.struct(F.xxhash64(F.lit(0), *hash_inputs).alias("_group"), *value_columns)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    Rows are shuffled once into sorted range partitions, then joined to their partition's offset.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    temp_columns = {
        "_range": "spark_partition_id()",
        "_row": "monotonically_increasing_id()",
    }
    partitioned_df = checkpoint(
        with_expr_columns(sorted_df, _table="0", **temp_columns)
    )
    join_keys = [*by, "_range"]
    partition_stats_df = partitioned_df.groupBy("_table", *join_keys).agg(
        *aliased_columns(_rows="count(*)", _last="max(_row)")
    )
    group_window = Window.partitionBy("_table", *by)
    offsets_df = partition_stats_df.select(
        *join_keys,
        (F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_last")).alias(
            "position"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    numbered_df = with_expr_columns(
        join_lookup(partitioned_df, offsets_df, join_keys), position="position + _row"
    )
    return numbered_df.drop("_table", *temp_columns)


def value_counts(
    df: DataFrame, by: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with their row count ``n``."""
    values_df = df.selectExpr(*map(quoted, by), f"{quoted(value)} AS value")
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(*aliased_columns(n="count(*)"))
    )


def percentile_expr(fraction: float) -> str:
    """Build a SQL aggregate for the linearly interpolated value at index ``fraction * (n - 1)``.

    It expects value counts with ``n_before`` and ``n_total`` computed in ascending value order.
    """
    position = f"({number_literal(fraction)} * (n_total - 1))"
    lower = f"CAST(max(value) FILTER (WHERE n_before <= floor({position})) AS double)"
    upper = f"CAST(max(value) FILTER (WHERE n_before <= ceil({position})) AS double)"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def build_percentile_map(percents: Sequence[int], prefix: str = "") -> dict[str, float]:
    """Build the ``{"p05": 0.05, ...}`` mapping that ``summarize_value_counts`` expects."""
    return {f"{prefix}p{percent:02d}": percent / 100 for percent in percents}


def summarize_value_counts(
    counts: DataFrame,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Compute exact summary statistics per group from the output of ``value_counts``.

    Returns ``n``, ``distinct_values``, ``minimum``, ``maximum``, ``mean``, the sample ``std``,
    ``population_std``, the sample ``skewness``, the named ``percentiles`` and any ``extra_aggs``
    evaluated over the rows of ``counts``. Undefined statistics are null.
    """
    cumulative_df = with_running_totals(
        with_expr_columns(counts, mass="CAST(value AS double) * n"),
        by,
        ["value"],
        ["n", "mass"],
    )
    centered_df = with_expr_columns(
        cumulative_df, deviation="value - mass_total / n_total"
    )
    sample_size = "CAST(sum(n) AS double)"
    sum_of_squares = "if(count(*) = 1, 0D, sum(n * deviation * deviation))"
    sum_of_cubes = "sum(n * deviation * deviation * deviation)"
    bias_correction = (
        f"try_divide({sample_size} * sqrt({sample_size} - 1), {sample_size} - 2)"
    )
    agg_exprs = aliased_columns(
        n="coalesce(sum(n), 0)",
        distinct_values="count(*)",
        minimum="min(value)",
        maximum="max(value)",
        mean="sum(mass) / sum(n)",
        std=f"sqrt(try_divide({sum_of_squares}, {sample_size} - 1))",
        population_std=f"sqrt({sum_of_squares} / {sample_size})",
        skewness=f"try_divide({sum_of_cubes}, pow({sum_of_squares}, 1.5)) * {bias_correction}",
        **{
            name: percentile_expr(fraction)
            for name, fraction in (percentiles or {}).items()
        },
        **extra_aggs,
    )
    return centered_df.groupBy(*by).agg(*agg_exprs)


def percentile(df: DataFrame, column: str, fraction: float) -> float | None:
    """Return an exact, interpolated percentile of a column, or ``None`` if it has no values."""
    cumulative_df = with_running_totals(
        value_counts(df, value=column), [], ["value"], ["n"]
    )
    return cumulative_df.selectExpr(percentile_expr(fraction)).first()[0]


def compute_quantile_boundaries(
    counts: DataFrame, by: Sequence[str], bins: Column | int
) -> DataFrame:
    """Compute the per-group ``cuts`` that split ``value_counts`` into roughly equal-frequency bins.

    A value's bin, ``floor(bins * share of rows strictly below it)``, is the number of cuts it
    exceeds, so equal values always fall in the same bin.
    """
    cumulative_df = with_running_totals(counts, by, ["value"], ["n"]).withColumn(
        "_bins", F.lit(bins)
    )
    boundaries_crossed = "least(_bins * (n_before + n) DIV n_total, _bins - 1) - _bins * n_before DIV n_total"
    cuts_df = with_expr_columns(
        cumulative_df,
        cut=f"explode(array_repeat(value, CAST({boundaries_crossed} AS int)))",
    )
    return cuts_df.groupBy(*by).agg(
        *aliased_columns(cuts="sort_array(collect_list(cut))")
    )


def fast_round_expr(value: str, decimals: int) -> str:
    """Build SQL that rounds the expression ``value`` to ``decimals``, much faster than ``round``.

    Rounding is needed so that derived ratios differing only by floating-point error count as ties.
    """
    return f"rint({value} * 1e{decimals:d}) / 1e{decimals}"
