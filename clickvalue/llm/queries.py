"""Queries that run each operator with production settings on the full ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm import quality_ranking
from clickvalue.llm.decontamination import flag_contamination
from clickvalue.llm.jaccard_join import similarity_components
from clickvalue.llm.license_scan import fit_license_model, scan_licenses
from clickvalue.llm.line_dedup import remove_repeated_lines
from clickvalue.llm.mixing import cyclic_weights, mix_sources
from clickvalue.llm.quality_rules import (
    PRIOR_MODEL,
    apply_quality_rules,
    fit_line_model,
)
from clickvalue.llm.sharding import assign_shards
from clickvalue.llm.substring_dedup import remove_repeated_spans
from clickvalue.llm.token_alignment import (
    TokenizerPair,
    encode_documents,
    link_counts,
    score_links,
)
from clickvalue.llm.token_counts import SingleTokenLookup, count_tokens
from clickvalue.llm.toxicity import fit_toxicity, score_toxicity
from clickvalue.llm.words import WORD
from clickvalue.reporting import LOG
from clickvalue.sources.tables import read_table, ensure_min_partitions
from clickvalue.sources.workspace import materialize_as_parquet

SHARDS = 24

# Source weights cycle through 5, 2, 1. The budget is 1.5x the corpus, using a source at most twice.
WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# The second tokenizer for token alignment, compared against TOKENIZER_FILE.
OTHER_TOKENIZER_FILE = "byte_bpe_50k.json"


def word_count(text: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apply_production_rules(documents: DataFrame, data_dir: str) -> DataFrame:
    """Run ``apply_quality_rules`` with a line model trained on the labelled data in ``data_dir``.

    If there is no ``labels`` table, log a warning and fall back to the prior model.
    """
    spark = documents.sparkSession
    try:
        labels = read_table(spark, data_dir, "labels")
    except FileNotFoundError:
        LOG.warning(
            "Found no labels in %s, so the line model stays at its prior", data_dir
        )
        return apply_quality_rules(documents, PRIOR_MODEL)
    model = fit_line_model(read_table(spark, data_dir, "documents"), labels)
    return apply_quality_rules(documents, model)


def apply_production_mix(documents: DataFrame, size: Column | str) -> DataFrame:
    """Run ``mix_sources`` with the production weights and a single budget."""
    weights = cyclic_weights(documents, WEIGHT_CYCLE)
    return mix_sources(documents, weights, size, [MIX_BUDGET], MAX_REPEATS)


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. A document's
    shard therefore depends on the other rows, so ``grown_shard`` cannot be derived from the id
    alone and is null.
    """
    manifest = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(materialize_as_parquet(manifest), SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, including repeats."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize_as_parquet(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return apply_production_mix(doc_sizes, "size").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "targets[0] AS target",
        "size * copies[0] AS taken",
        "source",
        "copies[0] AS copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the model's context length."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        _read_texts(spark, data_dir), SingleTokenLookup.prove(model_path)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_whole_tokens",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier, and return a SHA-256 of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on two thirds of the labels."""
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 3 = 1")
    texts = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    weights = quality_ranking.fit_ranker(
        texts, quality_ranking.preferences_from_labels(labels)
    )
    ranked = materialize_as_parquet(
        quality_ranking.rank_documents(texts, weights).drop("text")
    )
    quantile = quality_ranking.find_best_quantile(ranked, labels)
    return quality_ranking.threshold_at_quantile(ranked, quantile).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return similarity_components(_read_texts(spark, data_dir)).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps an item in the ``benchmark`` table."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document's paragraphs."""
    texts = _read_texts(spark, data_dir)
    return scan_licenses(texts, fit_license_model(texts)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on its text statistics and its fraction of words in content lines."""
    return apply_production_rules(_read_texts(spark, data_dir), data_dir).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 = 0")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), labels)
    return score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        *aliased_columns(score="toxicity", predicted="CAST(toxicity >= 0.5 AS int)"),
        "toxic_spans",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score links by corpus frequency."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (
        os.path.join(resolved_dir, name)
        for name in (OTHER_TOKENIZER_FILE, TOKENIZER_FILE)
    )
    tokenizers = TokenizerPair.load(spark, *paths)
    encoded = materialize_as_parquet(
        encode_documents(_read_texts(spark, data_dir), tokenizers).drop("text")
    )
    return score_links(
        encoded, tokenizers, link_counts(encoded, tokenizers)
    ).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_links AS n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "if(n_links = 0, '', sha2(notation, 256)) AS groups_sha256",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
