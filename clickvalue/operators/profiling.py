"""Data quality profiling for session tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns, quoted, text_literal
from clickvalue.functions.traffic import JUNK_RULES, JunkRule, is_junk
from clickvalue.operators.ordering import build_percentile_map, summarize_value_counts
from clickvalue.operators.reshape import (
    with_expr_columns,
    melt,
    select_columns,
    get_top_k_per_group,
)
from clickvalue.schemas import get_string_columns
from clickvalue.sources.workspace import checkpoint

# Columns that downstream steps require even when they are constant.
PROTECTED_COLUMNS = ("bounces", "new_visits", "revenue")


def profile_columns(
    df: DataFrame, protected_columns: Sequence[str] = PROTECTED_COLUMNS
) -> DataFrame:
    """Return one row per column with its null count, constant flag and JSON-like value count."""
    # Compare strings with the first row's value, since min() would force a sort-based aggregate.
    string_columns = get_string_columns(df)
    reference_values = dict(
        zip(
            string_columns,
            select_columns(df, *string_columns).first() or [None] * len(string_columns),
        )
    )

    def build_stats_expr(name: str) -> str:
        column = quoted(name)
        is_constant = f"min({column}) <=> max({column})"
        json_like_count = "0L"
        if name in reference_values:
            is_constant = (
                f"bool_and({column} <=> {text_literal(reference_values[name])})"
            )
            json_like_count = (
                f"count_if(startswith({column}, '{{') OR startswith({column}, '['))"
            )
        return f"struct(count({column}) AS filled, {is_constant} AS uniform, {json_like_count} AS nested)"

    totals_df = df.agg(
        *aliased_columns(
            _rows="count(*)", **{name: build_stats_expr(name) for name in df.columns}
        )
    )
    profile_df = with_expr_columns(
        melt(totals_df, df.columns, keep=["_rows"], name="column_name"),
        null_count="_rows - value.filled",
        null_share="try_divide(null_count, _rows)",
        is_all_null="value.filled = 0",
        is_constant="null_count = 0 AND NOT is_all_null AND value.uniform",
        droppable=F.expr("is_all_null OR is_constant")
        & ~F.col("column_name").isin(*protected_columns),
        json_like_count="value.nested",
    )
    return profile_df.drop("_rows", "value")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ordered by descending null count."""
    null_count_exprs = {
        name: f"count_if({quoted(name)} IS NULL)" for name in df.columns
    }
    totals_df = df.agg(*aliased_columns(_rows="count(*)", **null_count_exprs))
    null_counts_df = melt(
        totals_df, df.columns, keep=["_rows"], name="column_name", value="null_count"
    )
    null_shares_df = with_expr_columns(
        null_counts_df.filter("null_count > 0"), null_share="null_count / _rows"
    )
    return null_shares_df.drop("_rows").orderBy(F.desc("null_count"), "column_name")


def find_json_like_columns(df: DataFrame) -> list[str]:
    """Return the string columns in which any value starts with ``{`` or ``[``."""
    return _collect_matching_columns(profile_columns(df), "json_like_count > 0")


def drop_constant_columns(
    df: DataFrame, protected_columns: Sequence[str] = PROTECTED_COLUMNS
) -> DataFrame:
    """Drop constant and all-null columns, except those in ``protected_columns``."""
    return df.drop(
        *_collect_matching_columns(profile_columns(df, protected_columns), "droppable")
    )


def _collect_matching_columns(profile_df: DataFrame, condition: str) -> list[str]:
    return [row.column_name for row in profile_df.filter(condition).collect()]


def profile_cardinality(
    df: DataFrame, columns: Sequence[str], min_count: int = 1700
) -> DataFrame:
    """Return each string column's cardinality and the share of rows in its top categories.

    A major category covers at least 1% of the non-null rows, so all major categories are in the
    top 100 and a full ranking is never needed.
    """
    melted_df = melt(df, columns, name="column_name")
    counts_df = checkpoint(
        melted_df.groupBy("column_name", "value").agg(
            *aliased_columns(n="count(value)")
        )
    )
    over_min_column = f"over_{min_count:d}"
    totals_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(
            filled="sum(n)",
            categories="count(value)",
            **{over_min_column: f"count_if(n > {min_count})"},
        )
    )
    top_categories_df = (
        get_top_k_per_group(
            counts_df.filter("n > 0"), ["column_name"], [F.desc("n"), "value"], 100
        )
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                top_value="min_by(value, position)",
                top="sort_array(collect_list(n), false)",
            )
        )
    )
    share_exprs = {
        f"top{k}_share": f"aggregate(slice(top, 1, {k}), 0L, (total, n) -> total + n) / filled"
        for k in (1, 5, 10)
    }
    profile_df = with_expr_columns(
        totals_df.join(top_categories_df, "column_name", "left"),
        major_categories="coalesce(array_size(filter(top, n -> 100 * n >= filled)), 0L)",
        minor_categories="categories - major_categories",
        **share_exprs,
    )
    count_columns = (
        "categories",
        "major_categories",
        "minor_categories",
        over_min_column,
    )
    return select_columns(
        profile_df, "column_name", *count_columns, "top_value", *share_exprs
    )


def audit_revenue_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each revenue column: null, zero and negative counts, spread, and raw and log skewness."""
    amounts_df = melt(df, columns, name="column_name", value="amount")
    series_df = (
        amounts_df.groupBy("column_name", "amount")
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr(
            "column_name",
            "n",
            "amount",
            """explode(map(
                'missing', if(amount IS NULL, 0D, NULL),
                'filled', CAST(amount AS double),
                'positive', if(amount > 0, amount, NULL),
                'logged', if(amount > 0, log1p(amount), NULL))) AS (series, value)""",
        )
        .filter("value IS NOT NULL")
    )
    stats_df = summarize_value_counts(
        series_df,
        ["column_name", "series"],
        {"median": 0.5},
        negative="sum(if(value < 0, n, 0))",
        smallest="min(amount)",
        largest="max(amount)",
    )

    def select_stat(series_name: str, statistic: str) -> str:
        return f"max({statistic}) FILTER (WHERE series = '{series_name}')"

    row_count = "sum(n) FILTER (WHERE series IN ('missing', 'filled'))"
    positive_count = f"coalesce({select_stat('positive', 'n')}, 0)"
    negative_count = f"coalesce({select_stat('filled', 'negative')}, 0)"
    zero_count = f"({row_count} - {positive_count} - {negative_count})"
    return stats_df.groupBy("column_name").agg(
        *aliased_columns(
            n=row_count,
            n_missing=f"coalesce({select_stat('missing', 'n')}, 0)",
            n_zero=zero_count,
            n_positive=positive_count,
            n_negative=negative_count,
            zero_rate=f"{zero_count} / {row_count}",
            positive_rate=f"{positive_count} / {row_count}",
            negative_rate=f"{negative_count} / {row_count}",
            minimum=select_stat("filled", "smallest"),
            maximum=select_stat("filled", "largest"),
            mean=select_stat("filled", "mean"),
            median=select_stat("filled", "median"),
            std=select_stat("filled", "std"),
            distinct_values=f"coalesce({select_stat('filled', 'distinct_values')}, 0)",
            skew_positive=select_stat("positive", "skewness"),
            skew_log_positive=select_stat("logged", "skewness"),
        )
    )


def compare_columns(df: DataFrame, first_column: str, second_column: str) -> DataFrame:
    """Return one row summarizing mismatches between two columns and their ratio when both are positive."""
    pairs_df = df.select(
        *aliased_columns(a=quoted(first_column), b=quoted(second_column))
    )
    counts_df = checkpoint(
        pairs_df.groupBy("a", "b").agg(*aliased_columns(n="count(*)"))
    )
    ratios_df = (
        counts_df.filter("a > 0 AND b > 0")
        .groupBy(*aliased_columns(value="a / b"))
        .agg(*aliased_columns(n="sum(n)"))
    )
    percentiles = build_percentile_map([1, 5, 50, 95, 99], "ratio_")
    ratio_stats_df = summarize_value_counts(ratios_df, percentiles=percentiles).select(
        F.struct(
            *aliased_columns(ratio_mean="mean", ratio_std="std", ratio_min="minimum"),
            *percentiles,
            *aliased_columns(ratio_max="maximum"),
        )
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    mismatch_stats_df = counts_df.agg(
        *aliased_columns(
            n=count_where("true"),
            differing=count_where("NOT a <=> b"),
            max_abs_difference="max(abs(a - b))",
            only_first_positive=count_where("a > 0 AND coalesce(b, 0) <= 0"),
            only_second_positive=count_where("b > 0 AND coalesce(a, 0) <= 0"),
            both_positive=count_where("a > 0 AND b > 0"),
        )
    )
    return mismatch_stats_df.withColumn("ratio", ratio_stats_df.scalar()).select(
        *mismatch_stats_df.columns, "ratio.*"
    )


def audit_invalid_traffic(
    sessions_df: DataFrame, rules: Sequence[JunkRule] = JUNK_RULES
) -> DataFrame:
    """Summarize sessions and revenue per invalid traffic class, plus ``any`` and ``clean`` totals."""
    class_conditions = {
        name: is_junk(
            [rule for rule in rules if rule.junk_class == name], sessions_df.columns
        )
        for name in dict.fromkeys(rule.junk_class for rule in rules)
    }
    class_conditions["any"] = is_junk(rules, sessions_df.columns)
    class_conditions["clean"] = ~class_conditions["any"]
    agg_exprs = {
        name: f"""named_struct(
            'sessions', count_if({quoted(name)}),
            'session_share', try_divide(count_if({quoted(name)}), count(*)),
            'revenue_sum', coalesce(sum(revenue) FILTER (WHERE {quoted(name)}), 0),
            'revenue_mean', avg(revenue) FILTER (WHERE {quoted(name)}),
            'revenue_max', max(revenue) FILTER (WHERE {quoted(name)}))"""
        for name in class_conditions
    }
    totals_df = sessions_df.select("revenue", *aliased_columns(**class_conditions)).agg(
        *aliased_columns(**agg_exprs)
    )
    return melt(totals_df, list(class_conditions), name="junk_class").select(
        "junk_class", "value.*"
    )


def compute_class_balance(
    sessions_df: DataFrame, rules: Sequence[JunkRule] = JUNK_RULES
) -> DataFrame:
    """Compute purchase class imbalance at session and visitor grain, with and without invalid traffic."""
    flagged_df = with_expr_columns(
        sessions_df, raw="true", clean=~is_junk(rules, sessions_df.columns)
    )
    visitor_aggs, row_exprs = {}, []
    for stage in ("raw", "clean"):
        sessions_column = f"{stage}_sessions"
        purchases_column = f"{stage}_purchases"
        visitor_aggs[sessions_column] = f"count_if({stage})"
        visitor_aggs[purchases_column] = f"count_if({stage} AND revenue > 0)"
        row_exprs += [
            f"('{stage}', 'session', coalesce(sum({sessions_column}), 0), coalesce(sum({purchases_column}), 0))",
            f"('{stage}', 'visitor', count_if({sessions_column} > 0), count_if({purchases_column} > 0))",
        ]
    visitors_df = flagged_df.groupBy("visitor_id").agg(*aliased_columns(**visitor_aggs))
    totals_df = visitors_df.agg(
        *aliased_columns(counts=f"array({', '.join(row_exprs)})")
    )
    return with_expr_columns(
        totals_df.selectExpr("inline(counts) AS (stage, grain, total, positives)"),
        negatives="total - positives",
        positive_rate="try_divide(positives, total)",
        imbalance="try_divide(negatives, positives)",
    )
