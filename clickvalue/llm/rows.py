"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns, quoted
from clickvalue.llm.words import text_chunks
from clickvalue.operators.joins import broadcast_if_small


def wrap_rows(documents: DataFrame, /, **temp_columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without collisions."""
    return documents.select(
        F.struct("*").alias("row"), *aliased_columns(**temp_columns)
    )


def unwrap_rows(wrapped: DataFrame, /, **result_columns: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    names = wrapped.schema["row"].dataType.names
    columns = {name.lower(): F.col(f"row.{quoted(name)}") for name in names}
    return wrapped.select(
        *(
            columns | dict(zip(result_columns, aliased_columns(**result_columns)))
        ).values()
    )


def compute_text_fields(
    compute_fn: Callable[..., dict],
    fields: dict[str, str],
    text_column: str,
    *extra_columns: str,
) -> Column:
    """Return a struct column of the ``fields`` that ``compute_fn`` derives from Arrow arrays.

    ``compute_fn`` receives a few megabytes of complete texts per call, along with the matching
    slices of any ``extra_columns``.
    """

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in text_chunks(columns[0]):
            values = compute_fn(*[column[row_slice] for column in columns])
            results.append(
                pa.record_batch(
                    {name: values[name] for name in fields}
                ).to_struct_array()
            )
        return pa.concat_arrays(results)

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    fields_udf = F.arrow_udf(compute_in_chunks, f"struct<{schema}>")
    # Mark as nondeterministic, or a filter on one field would be pushed down and run the UDF twice.
    return fields_udf.asNondeterministic()(text_column, *extra_columns)


def with_text_fields(
    documents: DataFrame, compute_fn: Callable[[pa.Array], dict], fields: dict[str, str]
) -> DataFrame:
    """Add the ``fields`` that ``compute_fn`` derives from each text, without a shuffle."""
    wrapped = wrap_rows(
        documents, found=compute_text_fields(compute_fn, fields, "text")
    )
    return unwrap_rows(wrapped, **{name: f"found.{name}" for name in fields})


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``: the one whose text sorts first, with nulls last.

    Rows with a null id are all kept. Only rows with duplicate ids are shuffled.
    """
    id_counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = broadcast_if_small(id_counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    rows = wrap_rows(documents, doc_id="doc_id")
    min_row_expr = "min_by(row, struct(row.text IS NULL, row.text, to_json(row)))"
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(*aliased_columns(row=min_row_expr))
    )
    return unwrap_rows(
        rows.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)
    )
