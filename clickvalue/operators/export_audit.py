"""Data quality checks for a raw export's nested columns, whose errors flattening silently ignores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.functions.traffic import PLACEHOLDERS
from clickvalue.operators.flatten import EXPORT_FIELDS, parse_nested_columns
from clickvalue.operators.reshape import with_expr_columns, melt
from clickvalue.sources.workspace import checkpoint

OBJECT_COLUMNS = tuple(EXPORT_FIELDS)
LIST_COLUMNS = ("custom_dimensions", "hit_list")


def audit_nested_parsing(
    raw: DataFrame,
    object_cols: Sequence[str] = OBJECT_COLUMNS,
    list_cols: Sequence[str] = LIST_COLUMNS,
) -> DataFrame:
    """Count the missing, empty, readable and unreadable values in each nested column.

    A value of the wrong type, such as a list where an object is expected, counts as unreadable.
    """
    melted_df = melt(raw, [*object_cols, *list_cols], name="column_name")
    flagged_df = with_expr_columns(
        melted_df,
        is_missing="coalesce(value, '') = ''",
        is_list=F.col("column_name").isin(list(list_cols)),
    )
    parsed_df = with_expr_columns(
        parse_nested_columns(flagged_df, ["value"]),
        entries="""if(is_list,
            array_size(try_cast(value AS array<variant>)),
            array_size(map_keys(try_cast(value AS map<string, variant>))))""",
    )
    unreadable_count = "count_if(entries IS NULL AND NOT is_missing)"
    return parsed_df.groupBy("column_name").agg(
        *aliased_columns(
            missing="count_if(is_missing)",
            empty="count_if(entries = 0)",
            readable="count_if(entries > 0)",
            unreadable=unreadable_count,
            unreadable_share=f"{unreadable_count} / count(*)",
        )
    )


def profile_nested_keys(
    raw: DataFrame,
    object_cols: Sequence[str] = OBJECT_COLUMNS,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Count present, non-placeholder and distinct values for each leaf key path, at any depth.

    The export is scanned once. Each deeper level is parsed from its parent level's value counts.
    """
    parsed_df = parse_nested_columns(
        melt(raw, object_cols, name="column_name"), ["value"]
    )
    levels = [
        _explode_objects(
            with_expr_columns(parsed_df, key_path="CAST(NULL AS string)", n="1L")
        )
    ]
    while not (nested_objects := levels[-1].filter("is_object")).isEmpty():
        levels.append(
            _explode_objects(
                with_expr_columns(nested_objects, value="parse_json(text)")
            )
        )

    leaves = reduce(DataFrame.unionByName, levels).filter(
        "NOT is_object AND text IS NOT NULL"
    )
    return (
        with_expr_columns(
            leaves, is_informative=~F.col("text").isin(list(placeholders))
        )
        .groupBy("column_name", "key_path")
        .agg(
            *aliased_columns(
                present="sum(n)",
                informative="sum(if(is_informative, n, 0))",
                distinct_values="count(DISTINCT if(is_informative, text, NULL))",
                is_useless="NOT bool_or(is_informative)",
            )
        )
    )


def _explode_objects(df: DataFrame) -> DataFrame:
    """Explode the objects in ``value`` and count their members by key path and string value."""
    members = df.selectExpr(
        "column_name",
        "key_path",
        "n",
        "explode(try_cast(value AS map<string, variant>)) AS (key, member)",
    )
    annotated_members = with_expr_columns(
        members,
        key_path="concat_ws('.', key_path, key)",
        text="CAST(member AS string)",
        is_object="startswith(text, '{') AND startswith(to_json(member), '{')",
    )
    grouped_members = annotated_members.groupBy(
        "column_name", "key_path", "is_object", "text"
    )
    return checkpoint(grouped_members.agg(*aliased_columns(n="sum(n)")))
