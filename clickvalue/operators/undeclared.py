"""Flatten an export without a declared schema, creating a column for every discovered key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickvalue.functions.expressions import quoted, text_literal
from clickvalue.functions.nested import quote_floats, unquote_floats
from clickvalue.functions.traffic import PLACEHOLDERS
from clickvalue.operators.flatten import EXPORT_FIELDS, FieldMapping, parse_apart
from clickvalue.operators.reshape import with_expr_columns
from clickvalue.schemas import get_existing_columns, get_string_columns
from clickvalue.sources.workspace import materialize_as_parquet

# Exceeding this limit means the keys hold data, such as IDs, and the table would be too wide.
MAX_FIELDS = 10_000

_ENTRIES = "_entries"


def with_field_entries(
    raw: DataFrame, nested_columns: Sequence[str] = tuple(EXPORT_FIELDS)
) -> DataFrame:
    """Replace ``nested_columns`` with one array of field/text entries and materialize the result.

    Field names combine the source column and key path, e.g.
    ``traffic_source_adwordsClickInfo.page``. The export is parsed once; objects nested more than
    two levels deep are expanded from the materialized rows.
    """
    nested_columns = get_existing_columns(raw, nested_columns)
    if not nested_columns:
        raise ValueError("The export has none of the nested objects to flatten")
    passthrough_columns = [name for name in raw.columns if name not in nested_columns]
    column_exprs = [
        _object_entries_expr(quoted(name), text_literal(f"{name}_"))
        for name in nested_columns
    ]
    top_level_expr = f"flatten(array_compact(array({', '.join(column_exprs)})))"
    child_expr = _object_entries_expr("parse_json(entry.text)", "entry.field || '.'")
    expand_template = f"flatten(transform(%s, entry -> if(entry.is_object, {child_expr}, array(entry))))"

    def extract_entries(parsed: DataFrame) -> DataFrame:
        return with_expr_columns(parsed, **{_ENTRIES: expand_template % top_level_expr})

    quoted_float_exprs = {
        name: quote_floats(name)
        for name in get_string_columns(raw)
        if name in nested_columns
    }
    entries = parse_apart(
        with_expr_columns(raw, **quoted_float_exprs),
        nested_columns,
        extract_entries,
        [*passthrough_columns, _ENTRIES],
    )
    while not entries.filter(f"array_contains({_ENTRIES}.is_object, true)").isEmpty():
        entries = materialize_as_parquet(
            with_expr_columns(
                entries, **{_ENTRIES: expand_template % (expand_template % _ENTRIES)}
            )
        )
    return entries


def _object_entries_expr(value: str, prefix: str) -> str:
    """Build a SQL expression that returns a variant's entries, or null if it is not an object."""
    text_expr = "CAST(member.value AS string)"
    return f"""transform(map_entries(try_cast({value} AS map<string, variant>)), member -> struct(
        concat({prefix}, member.key) AS field,
        {text_expr} AS text,
        startswith({text_expr}, '{{') AND startswith(to_json(member.value), '{{') AS is_object))"""


def discover_fields(entries: DataFrame) -> list[str]:
    """Return the sorted, case-sensitive names of all fields that are non-null in at least one row."""
    non_null_entries = entries.selectExpr(f"inline({_ENTRIES})").filter(
        "text IS NOT NULL"
    )
    field_rows = (
        non_null_entries.select("field")
        .distinct()
        .orderBy("field")
        .take(MAX_FIELDS + 1)
    )
    if len(field_rows) > MAX_FIELDS:
        raise ValueError(f"The export has more than {MAX_FIELDS} fields")
    return [row.field for row in field_rows]


def pivot_entries(
    entries: DataFrame,
    fields: Sequence[str],
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Pivot the entries into one string column per field.

    Numbers keep their original formatting, arrays become JSON and placeholders become null.
    """
    placeholder_literals = ", ".join(map(text_literal, placeholders))
    has_value_expr = (
        f"entry.text NOT IN ({placeholder_literals})"
        if placeholders
        else "entry.text IS NOT NULL"
    )
    filtered_entries = with_expr_columns(
        entries,
        _known=f"filter({_ENTRIES}, entry -> {has_value_expr})",
        _fields="_known.field",
        _texts=f"transform(_known, entry -> {unquote_floats('entry.text')})",
    )
    field_exprs = [
        f"get(_texts, int(array_position(_fields, {text_literal(field)})) - 1) AS {quoted(field)}"
        for field in fields
    ]
    return filtered_entries.selectExpr(
        *map(quoted, entries.drop(_ENTRIES).columns), *field_exprs
    )


def unpivot_fields(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot ``fields`` into one ``field``/``value`` row per non-null value.

    An input row with no non-null values yields a single row with both columns null.
    """
    struct_exprs = ", ".join(
        f"struct({text_literal(field)} AS field, {quoted(field)} AS value)"
        for field in fields
    )
    array_expr = (
        f"CAST(array({struct_exprs}) AS array<struct<field string, value string>>)"
    )
    explode_expr = f"inline_outer(filter({array_expr}, pair -> pair.value IS NOT NULL))"
    return df.selectExpr(*map(quoted, keys), explode_expr)


def find_undeclared_fields(
    fields: Sequence[str], field_mapping: FieldMapping = EXPORT_FIELDS
) -> list[str]:
    """Return the ``fields`` missing from ``field_mapping``, which flattening with it would drop."""
    declared_fields = {
        f"{source}_{key}"
        for source, keys in field_mapping.items()
        for key in keys.values()
    }
    return [field for field in fields if field not in declared_fields]
