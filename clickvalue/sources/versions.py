"""Versioned output directories that replace a table without deleting data.

Each write goes to a new numbered directory, such as ``<output_dir>/<stage>/v000001``, and is
committed once Spark writes its ``_SUCCESS`` marker. Readers use the latest committed version, so
a rerun replaces the output atomically and a failed run leaves the previous version intact.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from clickvalue.sources.workspace import glob_paths, join_path

# Writers pass this option in case _SUCCESS markers are disabled on the cluster.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_GLOB = "v[0-9]*"


def get_stage_dir(output_dir: str, stage: str) -> str:
    """Return the directory of a stage, validating its name to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", stage):
        raise ValueError(
            f"A stage name consists of letters, digits, '_' and '-', got {stage!r}"
        )
    return join_path(output_dir, stage)


def new_version_path(spark: SparkSession, output_dir: str, stage: str) -> str:
    """Return the path for the next version of a stage."""
    stage_dir = get_stage_dir(output_dir, stage)
    latest_version = max(
        map(_parse_version_number, glob_paths(spark, stage_dir, _VERSION_GLOB)),
        default=0,
    )
    return join_path(stage_dir, f"v{latest_version + 1:06d}")


def list_committed_versions(
    spark: SparkSession, output_dir: str, stage: str
) -> list[str]:
    """Return the paths of a stage's committed versions, oldest first."""
    markers = glob_paths(
        spark, get_stage_dir(output_dir, stage), f"{_VERSION_GLOB}/_SUCCESS"
    )
    return sorted(
        (marker.removesuffix("/_SUCCESS") for marker in markers),
        key=_parse_version_number,
    )


def get_current_version_path(spark: SparkSession, output_dir: str, stage: str) -> str:
    """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
    versions = list_committed_versions(spark, output_dir, stage)
    if not versions:
        raise FileNotFoundError(f"Found no {stage} in {output_dir}")
    return versions[-1]


def _parse_version_number(version: str) -> int:
    return int(re.search(r"/v(\d+)[^/]*$", version)[1])
