"""Build a sharded training corpus from raw documents in five persisted stages.

Each stage takes the Spark session, the previous stage's output and the data directory, which
contains ``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the input
columns, regardless of their names. Texts are never truncated, and every stage returns an empty
table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.llm.decontamination import flag_contamination
from clickvalue.llm.jaccard_join import similarity_components
from clickvalue.llm.mixing import repeat_rows
from clickvalue.llm.queries import (
    SHARDS,
    apply_production_mix,
    apply_production_rules,
    word_count,
)
from clickvalue.llm.rows import unwrap_rows, wrap_rows
from clickvalue.llm.sharding import assign_shards
from clickvalue.sources.tables import read_table, ensure_min_partitions, write_stage
from clickvalue.sources.workspace import new_scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, too short, too repetitive or mostly boilerplate.

    The line model is trained on the labelled documents in ``sf_dir``. Duplicate rows and rows with
    a null id are evaluated like any other row.
    """
    return unwrap_rows(
        apply_production_rules(
            wrap_rows(ensure_min_partitions(docs), text="text"), sf_dir
        ).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Rows that share an id are deduplicated. Rows with a null id or no words are all kept.
    """
    clustered_df = similarity_components(wrap_rows(docs, doc_id="doc_id", text="text"))
    return unwrap_rows(clustered_df.filter("component_id <=> doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, even if their id is null. Null texts are kept."""
    flagged_df = flag_contamination(
        wrap_rows(docs, text="text"), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged_df.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that sources match their target weights.

    Upsampled copies keep their id. Null is treated as a separate source, and duplicate rows get
    the same sampling decision.
    """
    sized_df = wrap_rows(
        docs, doc_id="doc_id", source="source", size=word_count("text")
    )
    return unwrap_rows(
        repeat_rows(apply_production_mix(sized_df, "size"), F.col("copies")[0])
    )


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, overwriting those columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_to_weights),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each as Parquet under its stage name."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = write_stage(transform(spark, docs, sf_dir), output_dir, stage_name)
    return docs
