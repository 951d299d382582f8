"""Read source exports and write dashboard extracts as CSV files with a header row.

Quotes are escaped by doubling. An empty field is null and ``""`` is an empty string, so every
value round-trips unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.functions.expressions import quoted
from clickvalue.reporting import LOG
from clickvalue.schemas import (
    EXPORT_COLUMN_MAPPING,
    RAW_SESSIONS_SCHEMA,
    to_ddl,
    get_existing_columns,
    require_columns,
)
from clickvalue.sources.csv_records import (
    FILE_ID,
    detect_csv_layout,
    is_in_file_ids,
    read_lines,
)
from clickvalue.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_versions,
    new_version_path,
    get_stage_dir,
)
from clickvalue.sources.workspace import (
    glob_paths,
    join_path,
    escape_glob,
    new_scratch_path,
    write_text_atomic,
)

# Stored in an extract's directory; lists the CSV files of the latest complete write, one per line.
MANIFEST_FILE = "manifest.txt"

_CSV_DIALECT = {"header": True, "escape": '"'}

_READ_OPTIONS = {
    **_CSV_DIALECT,
    # Fail on records with too few or too many fields. Detecting them requires parsing every column.
    "mode": "FAILFAST",
    "columnPruning": False,
    # By default, quoted empty strings are also read as null. A custom null marker prevents that.
    "nullValue": "\0",
    # Fail if a file's header does not match the schema, rather than populate the wrong columns.
    "enforceSchema": False,
}

_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    **SUCCESS_MARKER_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    column_types: Mapping[str, str],
    required_columns: Iterable[str] = (),
) -> DataFrame:
    """Read CSV files with the given ``column_types``, taking the column order from the header.

    Undeclared columns are read as strings; there is no schema inference. Quoted values may contain
    newlines. Large files are still split across tasks, after an extra pass to count their quotes.
    """
    header_df = spark.read.options(**_READ_OPTIONS).csv(path)
    require_columns(header_df, required_columns)
    schema = to_ddl(
        {name: column_types.get(name, "string") for name in header_df.columns}
    )

    def read(multi_line: bool) -> DataFrame:
        return (
            spark.read.options(**_READ_OPTIONS, multiLine=multi_line)
            .schema(schema)
            .csv(path)
        )

    unsplit_df = read(multi_line=True)
    lines_df = read_lines(spark, path)
    if lines_df.rdd.getNumPartitions() <= unsplit_df.rdd.getNumPartitions():
        return unsplit_df
    layout = detect_csv_layout(lines_df, header_df.columns)
    if layout.whole:
        LOG.warning(
            "%d CSV files are irregular, so one task reads each", len(layout.whole)
        )
    parsed_df = read(multi_line=False).filter(is_in_file_ids(FILE_ID, layout.by_line))
    parsed_df = parsed_df.union(
        unsplit_df.filter(is_in_file_ids(FILE_ID, layout.whole))
    )
    if layout.records is None:
        return parsed_df
    options = {
        name: str(value) for name, value in _READ_OPTIONS.items() if name != "header"
    }
    # Wrap from_csv in a generator so that a pushed-down filter cannot parse the record twice.
    fields = F.inline(F.array(F.from_csv("record", schema, options)))
    return parsed_df.union(layout.records.select(fields))


def read_sessions(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a raw session CSV export, optionally selecting columns or limiting rows for a preview.

    The header may use this library's column names or those in ``EXPORT_COLUMN_MAPPING``.
    """
    column_types = RAW_SESSIONS_SCHEMA | {
        export_name: RAW_SESSIONS_SCHEMA[name]
        for export_name, name in EXPORT_COLUMN_MAPPING.items()
    }
    raw_df = read_csv(spark, path, column_types)
    sessions_df = raw_df.withColumnsRenamed(EXPORT_COLUMN_MAPPING)
    require_columns(sessions_df, columns or ["visitor_id"])
    if columns:
        sessions_df = sessions_df.select(*columns)
    return sessions_df if limit is None else sessions_df.limit(limit)


def export_csv(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
    append: bool = False,
) -> str:
    """Write the extract ``name`` as a directory of CSV files with headers, and return its path.

    Requested columns missing from ``df`` are skipped, and complex types are serialised as JSON.
    With ``order_by``, rows are sorted across files in file name order. The extract replaces any
    previous version of the same name, or is added to it if ``append`` is set. Once the write
    completes, the ``MANIFEST_FILE`` in ``<output_dir>/<name>`` lists its files.
    """
    column_types = dict(df.dtypes)
    select_exprs = [
        (
            f"to_json({quoted(column)}) AS {quoted(column)}"
            if "<" in column_types[column]
            else quoted(column)
        )
        for column in get_existing_columns(df, columns or df.columns)
    ]
    output_df = df.orderBy(*order_by) if order_by else df
    spark = df.sparkSession
    base_dir = output_dir or new_scratch_path(spark)
    existing_versions = list_committed_versions(spark, base_dir, name) if append else []
    path = (
        existing_versions[-1]
        if existing_versions
        else new_version_path(spark, base_dir, name)
    )
    writer = output_df.selectExpr(*select_exprs).write.options(**_WRITE_OPTIONS)
    writer.csv(path, mode="append" if existing_versions else "error")
    manifest_path = join_path(get_stage_dir(base_dir, name), MANIFEST_FILE)
    files = sorted(glob_paths(spark, path, "*.csv"))
    write_text_atomic(spark, manifest_path, "".join(f"{file}\n" for file in files))
    LOG.info("Extract %s is now at %s, as %s says", name, path, manifest_path)
    return path


def read_extract(
    spark: SparkSession,
    output_dir: str,
    name: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the files currently listed in an extract's ``MANIFEST_FILE``, as a dashboard would."""
    manifest_rows = spark.read.text(
        join_path(get_stage_dir(output_dir, name), MANIFEST_FILE)
    ).collect()
    return read_csv(
        spark, [escape_glob(row.value) for row in manifest_rows], column_types or {}
    )
