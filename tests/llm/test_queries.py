"""Tests for the production queries on the sample corpus."""

import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickvalue.llm import queries, queries_sql
from clickvalue.sources.tables import read_table
from tests.llm.alignments import libraries, reference_alignment_scores
from tests.llm.corpora import values
from tests.support import assert_same_rows, connect_duckdb, get_sample_data_dir

# Required output columns of each query, in addition to doc_id.
EXPECTED_SCHEMAS = {
    queries.ring_shards: (
        "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.source_mix: "size bigint, source_size bigint, target double, taken bigint",
    queries.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.substring_dedup: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.jaccard_components: "n_shingles bigint, component_id bigint",
    queries.line_dedup: "text string",
    queries.benchmark_overlaps: "contaminated boolean",
    queries.license_families: "licenses array<string>",
    queries.quality_verdicts: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    queries.token_alignment: (
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string"
    ),
}


@pytest.fixture
def sample() -> str:
    return get_sample_data_dir("sf0.01")


def join_query_with_table(spark, data_dir, query, table_name):
    return query(spark, data_dir).join(
        read_table(spark, data_dir, table_name), "doc_id"
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["substring_dedup", "jaccard_components"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    connection = connect_duckdb(sample)
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    assert_same_rows(query(spark, sample), connection.sql(sql).to_arrow_table())


def test_quality_scores_have_high_recall_on_held_out_labels(spark, sample):
    held_out_df = join_query_with_table(
        spark, sample, queries.quality_scores, "labels"
    ).filter("held_out")
    recall_df = held_out_df.groupBy("quality").agg(
        F.expr("avg(int(predicted = quality)) AS recall")
    )
    assert [recall > 0.9 for (recall,) in values(recall_df, "recall")] == [True, True]


def test_quality_verdicts_keep_good_documents_and_drop_bad_ones(spark, sample):
    verdicts_df = join_query_with_table(
        spark, sample, queries.quality_verdicts, "labels"
    ).filter("NOT base_failed")
    keep_rates = dict(
        verdicts_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99


def test_benchmark_overlaps_flags_exactly_the_contaminated_documents(spark, sample):
    benchmark_texts = [
        row.text for row in read_table(spark, sample, "benchmark").collect()
    ]
    rows = join_query_with_table(
        spark, sample, queries.benchmark_overlaps, "documents"
    ).collect()
    assert any(row.contaminated for row in rows)
    assert all(
        row.contaminated == any(text in row.text for text in benchmark_texts)
        for row in rows
    )


def test_license_families_match_declared_licenses(spark, sample):
    license_markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    for row in join_query_with_table(
        spark, sample, queries.license_families, "documents"
    ).collect():
        assert row.licenses == [
            family for family, marker in license_markers.items() if marker in row.text
        ]


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample):
    by_source = queries.source_mix(spark, sample).groupBy(
        "source", "source_size", "target"
    )
    rows = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in rows) == pytest.approx(
        1.5 * sum(row[1] for row in rows)
    )
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in rows)


def test_toxicity_scores_are_accurate_on_held_out_labels(spark):
    scored_df = join_query_with_table(
        spark, get_sample_data_dir("sf0.1"), queries.toxicity_scores, "labels"
    )
    flag_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[0] < 0.03 and flag_rates[1] > 0.9


def test_token_alignment_matches_reference_tokenizers(spark, sample):
    rows = join_query_with_table(
        spark, sample, queries.token_alignment, "documents"
    ).collect()
    for row, (*counts, notation) in zip(
        rows, reference_alignment_scores([row.text for row in rows])[1]
    ):
        assert [row.n_a, row.n_b, row.n_groups, row.n_best, row.count_sum] == counts
        assert row.groups_sha256 == (
            notation and hashlib.sha256(notation.encode()).hexdigest()
        )


def test_token_counts_and_limit_flag_match_reference_tokenizer(spark, sample):
    rows = join_query_with_table(
        spark, sample, queries.token_counts, "documents"
    ).collect()
    counts = map(len, libraries()[1].encode([row.text for row in rows]))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (n, n > 4096) for n in counts
    ]
    assert any(row.over_limit for row in rows)


def test_ring_shards_reports_sizes_and_checksums_and_balances_rows(spark, sample):
    sharded_df = join_query_with_table(spark, sample, queries.ring_shards, "documents")
    for row in sharded_df.collect():
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "rows",
        )
    counts = [count for _, count in sharded_df.groupBy("shard").count().collect()]
    assert len(counts) == queries.SHARDS and max(counts) - min(counts) <= 1


@pytest.mark.skipif(
    not Path(get_sample_data_dir("odd")).exists(), reason="no odd tables"
)
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_one_row_per_edge_case_document(spark, query):
    result = query(spark, get_sample_data_dir("odd"))
    assert set(result.dtypes) >= {
        tuple(column.split()) for column in EXPECTED_SCHEMAS[query].split(", ")
    }
    doc_ids = sorted((row.doc_id,) for row in result.collect())
    assert doc_ids == values(
        read_table(spark, get_sample_data_dir("odd"), "documents"), "doc_id"
    )
