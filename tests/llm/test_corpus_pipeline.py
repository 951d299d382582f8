import random
from collections import Counter

import pytest

import corpus_pipeline
from clickvalue.sources.tables import read_stage
from tests.llm.corpora import (
    assert_preserves_columns,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    values,
)
from tests.support import collect_column, get_sample_data_dir


def test_each_stage_removes_its_injected_bad_documents(spark, tmp_path):
    rng = random.Random(14)
    clean_texts = [
        f"{generate_text(rng, 100)}.\n{generate_text(rng, 100)}." for _ in range(60)
    ]
    benchmark_item = generate_text(rng, 25)
    bad_texts = [
        *(None, "too short", " | ".join(generate_text(rng, 50).split())),
        *(clean_texts[0], apply_random_edits(rng, clean_texts[1], 2)),
        f"{generate_text(rng, 90)} {benchmark_item}.",
    ]
    rows = [
        (doc_id, text, f"source {doc_id % 3}")
        for doc_id, text in enumerate(clean_texts + bad_texts)
    ]
    tables = {
        "documents": spark.createDataFrame(
            rows, "doc_id long, text string, source string"
        ),
        "labels": spark.createDataFrame([(0, 1), (62, 0)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    output_dir = str(tmp_path / "output")
    result = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    ids_by_stage = [
        sorted(collect_column(read_stage(spark, output_dir, name), "doc_id"))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert ids_by_stage[:3] == [
        [*range(60), 63, 64, 65],
        [*range(60), 65],
        [*range(60)],
    ]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3]) == {0: 40, 1: 33, 2: 17}
    assert ids_by_stage[4] == ids_by_stage[3]
    assert set(Counter(collect_column(result, "shard")).values()) == {3, 4}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_quality, [None, -5, 4, 5, 5, 2**62]),
        (corpus_pipeline.drop_near_duplicates, [None, None, -5, 1, 2, 3, 4, 6]),
        (
            corpus_pipeline.decontaminate,
            [None, None, -5, 1, 2, 3, 4, 5, 5, 6, 6, 2**62],
        ),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, stage, kept):
    result = stage(
        spark, make_edge_case_documents(spark), get_sample_data_dir("sf0.001")
    )
    assert result.columns == make_edge_case_documents(spark).columns
    assert_preserves_columns(result)
    assert values(result, "doc_id") == [(doc_id,) for doc_id in kept]


def test_quality_filter_falls_back_to_prior_model_without_labels(
    spark, tmp_path, caplog
):
    assert (
        corpus_pipeline.keep_quality(
            spark, make_edge_case_documents(spark), str(tmp_path)
        ).count()
        == 6
    )
    assert "Found no labels" in caplog.text


def test_mixing_repeats_edge_case_rows_unchanged(spark):
    docs_df = make_edge_case_documents(spark)
    input_counts = Counter(docs_df.collect())
    output_counts = Counter(
        corpus_pipeline.mix_to_weights(
            spark, docs_df, get_sample_data_dir("sf0.001")
        ).collect()
    )
    assert output_counts and all(
        n in (input_counts[row], 2 * input_counts[row])
        for row, n in output_counts.items()
    )


def test_every_stage_handles_empty_input(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark,
                make_edge_case_documents(spark).limit(0),
                get_sample_data_dir("sf0.001"),
            ).collect()
            == []
        )
