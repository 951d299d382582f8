"""Distributions of numeric columns: summary statistics, histograms and kernel density estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns, number_literal
from clickvalue.operators.joins import join_lookup
from clickvalue.operators.ordering import (
    build_percentile_map,
    summarize_value_counts,
    value_counts,
)
from clickvalue.operators.reshape import with_expr_columns, melt, select_columns
from clickvalue.sources.workspace import checkpoint

SUMMARY_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000

NEGLIGIBLE_DENSITY = 1e-12


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    by: str | None = None,
    percents: Sequence[int] = SUMMARY_PERCENTILES,
) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact percentiles per column in one scan.

    If ``by`` is given, return rows for each group plus overall rows labelled ``all``.
    """
    group_cols = [by] if by else []
    keys = [*group_cols, "measure"]
    counts = value_counts(melt(df, columns, group_cols), keys)
    if by:
        counts = counts.withColumn(
            by, F.explode(F.array(F.col(by).cast("string"), F.lit("all")))
        )
        counts = counts.groupBy(*keys, "value").agg(*aliased_columns(n="sum(n)"))
    percentiles = build_percentile_map(percents)
    summary = summarize_value_counts(
        with_expr_columns(counts, value="CAST(value AS double)"), keys, percentiles
    )
    return select_columns(
        summary, *keys, "n", "mean", "std", "minimum", *percentiles, "maximum"
    )


def compute_approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles with mergeable sketches: one pass, no sort, at most 0.02% rank error."""
    fractions = [percent / 100 for percent in percents]
    percentile_aggs = {
        name: F.percentile_approx(name, fractions, SKETCH_ACCURACY) for name in columns
    }
    aggregated_df = df.groupBy(*by).agg(
        *aliased_columns(n="count(*)", **percentile_aggs)
    )
    estimates = melt(aggregated_df, columns, keep=[*by, "n"]).select(
        *by, "measure", "n", F.posexplode("value").alias("index", "estimate")
    )
    labeled_estimates = estimates.withColumn(
        "pct", F.get(F.lit(list(percents)), "index")
    )
    return select_columns(labeled_estimates, *by, "measure", "pct", "n", "estimate")


def compute_histogram(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 50,
    clip: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute counts and densities per column in equal-width bins, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. Values outside
    ``clip`` are clamped to it. If all values are equal, the range is widened by 0.5 on each side.
    """
    values = with_expr_columns(
        melt(df, columns).filter("value IS NOT NULL"), value="CAST(value AS double)"
    )
    if clip:
        clip_min, clip_max = map(number_literal, clip)
        values = with_expr_columns(
            values, value=f"least(greatest(value, {clip_min}), {clip_max})"
        )
    counts = checkpoint(value_counts(values, ["measure"]))
    padding = "if(min(value) = max(value), 0.5D, 0)"
    ranges = counts.groupBy("measure").agg(
        *aliased_columns(
            low=f"min(value) - {padding}",
            high=f"max(value) + {padding}",
            total="sum(n)",
        )
    )

    def edge_expr(index: str) -> str:
        return f"if({index} = {num_bins:d}, high, low + ({index}) * ((high - low) / {num_bins}))"

    # Floating-point division can pick an adjacent bin, so correct the index against the bin edges.
    binned_counts = with_expr_columns(
        counts.join(F.broadcast(ranges), "measure"),
        guess=f"least(CAST((value - low) / (high - low) * {num_bins} AS int), {num_bins} - 1)",
        bin=f"""CASE WHEN value < {edge_expr("guess")} THEN guess
                     WHEN value >= {edge_expr("guess + 1")} THEN least(guess + 2, {num_bins})
                     ELSE guess + 1 END""",
    )
    all_bins = with_expr_columns(ranges, bin=f"explode(sequence(1, {num_bins}))")
    histogram = (
        binned_counts.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*all_bins.columns)
        .agg(*aliased_columns(n="coalesce(sum(n), 0)"))
    )
    return histogram.selectExpr(
        "measure",
        "bin",
        f"{edge_expr('bin - 1')} AS lower_edge",
        f"{edge_expr('bin')} AS upper_edge",
        "n",
        f"n / (total * (high - low) / {num_bins}) AS density",
    )


def estimate_kernel_density(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    grid_points: int = 200,
    bandwidth: float | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per column and group.

    The grid extends three bandwidths beyond the data, and the bandwidth defaults to Scott's rule.
    Kernels are evaluated per distinct value rather than per row. Groups with fewer than two
    distinct values are omitted.
    """
    keys = ["measure", *by]
    counts = checkpoint(value_counts(melt(df, columns, by), keys))
    kde_params = (
        summarize_value_counts(counts, keys)
        .filter("distinct_values > 1")
        .select(
            *keys,
            "minimum",
            "maximum",
            *aliased_columns(
                bandwidth=(
                    F.lit(float(bandwidth)) if bandwidth else "std * pow(n, -0.2D)"
                )
            ),
        )
    )
    grid = with_expr_columns(
        join_lookup(counts, kde_params, keys).filter("bandwidth IS NOT NULL"),
        grid_point=f"explode(sequence(0, {grid_points - 1}))",
    )
    kernels = with_expr_columns(
        grid,
        step=f"(maximum - minimum + 6 * bandwidth) / {grid_points - 1}",
        x="minimum - 3 * bandwidth + grid_point * step",
        height="exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))",
    )
    estimates = kernels.groupBy(*keys, "grid_point", "x", "bandwidth").agg(
        *aliased_columns(density="sum(n * height) / sum(n)")
    )
    return with_expr_columns(
        estimates, density=f"if(density < {NEGLIGIBLE_DENSITY}, 0D, density)"
    )
