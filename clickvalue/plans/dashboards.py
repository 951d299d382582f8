"""Jobs that refresh the dashboard extracts at stable paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.concurrency import map_concurrently
from clickvalue.operators import churn, cohorts, traffic
from clickvalue.operators.flatten import flatten_sessions, parse_apart
from clickvalue.operators.reshape import select_columns
from clickvalue.plans import inputs
from clickvalue.schemas import SESSION_MEASURES
from clickvalue.sources.csv_files import export_csv, read_extract
from clickvalue.sources.workspace import new_scratch_path

EXTRACTS = {
    "cohorts": cohorts.user_cohort_rfm,
    "churn": lambda sessions: churn.compute_buyer_churn(
        sessions, churn.lapse_days(sessions)
    ),
    "traffic": traffic.daily_traffic,
}

# The summary schema shared by all extracts, and each extract's source columns in the same order.
_FIGURES = {
    "row_id": "string",
    "revenue": "bigint",
    "purchases": "bigint",
    "recency_days": "int",
    "flag": "int",
}
_FIGURE_COLUMNS = {
    "cohorts": (
        "visitor_id",
        "monetary",
        "purchase_sessions",
        "recency_days",
        "is_returning",
    ),
    "churn": ("visitor_id", "purchase_revenue", "purchases", "recency_days", "churned"),
    "traffic": ("visit_date", "revenue", "purchases", "NULL", "NULL"),
}

_IDS = ("visitor_id", "visit_id", "visit_number")
_COLUMNS = (*_IDS, "start_time", "visit_date", *SESSION_MEASURES)


def publish_dashboards(
    spark: SparkSession,
    archive_dir: str,
    dashboard_dir: str,
    export_dir: str | None = None,
) -> DataFrame:
    """Publish the cohort, churn and traffic extracts, then read back and return their key metrics.

    The extracts cover the archive in ``archive_dir`` and, if given, the raw export in
    ``export_dir``, with no cleaning applied. ``<dashboard_dir>/<extract>/manifest.txt`` lists the
    latest complete files of each extract.
    """
    sessions = select_columns(inputs.archive(spark, archive_dir), *_COLUMNS)
    if export_dir:
        raw_export = inputs.read_raw_export(spark, export_dir)
        pruned_export = select_columns(
            raw_export, *_IDS, "visit_start_time", "visit_date", "totals"
        )
        sessions = sessions.union(
            parse_apart(pruned_export, ["totals"], flatten_sessions, _COLUMNS)
        )

    def publish_extract(name: str) -> DataFrame:
        export_csv(EXTRACTS[name](sessions), dashboard_dir, name)
        cast_exprs = [
            f"CAST({source_column} AS {data_type}) AS {alias}"
            for source_column, (alias, data_type) in zip(
                _FIGURE_COLUMNS[name], _FIGURES.items()
            )
        ]
        published = read_extract(spark, dashboard_dir, name)
        return published.selectExpr(f"'{name}' AS extract_name", *cast_exprs)

    return reduce(DataFrame.union, map_concurrently(spark, publish_extract, EXTRACTS))


def refresh_dashboard_extracts(
    spark: SparkSession, data_dir: str, dashboard_dir: str | None = None
) -> DataFrame:
    """Publish the extracts from the archive, then again with the export; return both refreshes."""
    target_dir = dashboard_dir or new_scratch_path(spark)
    first_refresh, second_refresh = (
        publish_dashboards(spark, data_dir, target_dir, export_dir).select(
            F.lit(refresh_number).alias("refresh_number"), "*"
        )
        for refresh_number, export_dir in enumerate([None, data_dir], 1)
    )
    return first_refresh.union(second_refresh)
