import itertools
import random
import re

import pytest

from clickvalue.llm.decontamination import OverlapRule, flag_contamination
from tests.llm.corpora import (
    LONG_TEXT,
    SAMPLE_TEXT,
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    generate_text,
    values,
)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"\w+", raw_text.lower()) for raw_text in (text, item)
    )
    window = min(len(item_words), 13)
    max_mismatches = 2 * window // 13
    return (window >= 5 or len(doc_words) == window) and any(
        sum(
            a != b
            for a, b in zip(doc_words[start : start + window], item_words[item_start:])
        )
        <= max_mismatches
        for start in range(len(doc_words) - window + 1)
        for item_start in range(len(item_words) - window + 1)
    )


def test_flags_match_brute_force(spark, any_limits):
    rng = random.Random(7)
    items = [generate_text(rng, length) for length in (1, 3, 5, 7, 8, 12, 13, 14, 30)]
    items.append(generate_text(rng, 20, 2))
    texts = [generate_text(rng, 30, 2) for _ in range(20)]
    for item in items * 25:
        perturbed_words = [
            word if rng.random() < 0.88 else "other" for word in item.split()
        ]
        excerpt = ",\n".join(perturbed_words[rng.choice([0, 0, 1, 9]) :]).upper()
        prefix, suffix = (generate_text(rng, rng.randrange(3)) for _ in range(2))
        texts.append(f"{prefix} “{excerpt}” {suffix}")
    result = flag_contamination(documents(spark, texts), benchmark(spark, items))
    matched_ids = [
        {hit.item_id for hit in hits}
        for _, hits in values(result, "doc_id", "overlaps")
    ]
    for text, item_ids in zip(texts, matched_ids, strict=True):
        assert item_ids == {
            item_id for item_id, item in enumerate(items) if overlaps(text, item)
        }
    assert 40 < sum(map(bool, matched_ids)) < len(texts) - 40


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item_words = generate_text(random.Random(8), 13).split()
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join(
            [
                "lead",
                *("x" if i in positions else word for i, word in enumerate(item_words)),
            ]
        )
        for positions in substitutions
    ]
    result = flag_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(item_words)])
    )
    expected = [
        [(0, 1, 14)] if len(positions) == 2 else [] for positions in substitutions
    ]
    assert [hits for _, hits in values(result, "doc_id", "overlaps")] == expected


def test_detects_short_questions_and_cjk_text(spark):
    # The questions are synthetic.
    items = [
        "Which river flows through the old town?",
        "How many apples does the farmer have left after the market?",
        "哪条河流经老城，它有多长？",
        "Blue",
    ]
    texts = [
        f"Quiz: {items[0]} Think hard.",
        items[1].replace("apples", "pears"),
        f"请问{items[2]}谢谢",
        "blue!",
        "The sky is blue.",
    ]
    result = flag_contamination(documents(spark, texts), benchmark(spark, items))
    expected = [[(0, 1, 8)], [(1, 0, 11)], [(2, 2, 13)], [(3, 0, 1)], []]
    assert [hits for _, hits in values(result, "doc_id", "overlaps")] == expected


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No seed survives"):
        OverlapRule(masks=("111111",))


def test_handles_edge_case_rows(spark):
    items = [
        (None, SAMPLE_TEXT),
        (None, SAMPLE_TEXT),
        (1, None),
        (2, ""),
        (3, " ".join(LONG_TEXT.split()[-20:])),
    ]
    result = flag_contamination(
        make_edge_case_documents(spark),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert_preserves_columns(result, "contaminated")
    flagged_ids = values(result.filter("contaminated"), "doc_id")
    assert flagged_ids == [(None,), (-5,), (4,), (5,), (5,), (2**62,)]
    assert result.filter("NOT contaminated").count() == 6


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, [SAMPLE_TEXT])
        ).collect()
        == []
    )
    assert (
        not flag_contamination(documents(spark, [SAMPLE_TEXT]), benchmark(spark, []))
        .first()
        .overlaps
    )
