"""Logging helpers for small summary DataFrames."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

LOG = logging.getLogger("clickvalue")


def log_summary(title: str, summary_df: DataFrame) -> list[Row]:
    """Collect a summary to the driver, then log and return its rows.

    Use only when the job configuration bounds the row count, such as one row per split, model
    run, cluster or scenario. Never use it for per-visitor data.
    """
    rows = summary_df.collect()
    for row in rows:
        LOG.info(
            "%s: %s", title, ", ".join(_cell(*item) for item in row.asDict().items())
        )
    return rows


def _cell(name: str, value: object) -> str:
    return f"{name}={value:.6g}" if isinstance(value, float) else f"{name}={value}"
