import random

import pytest

from clickvalue.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    LONG_TEXT,
    SAMPLE_TEXT,
    ascii_lower,
    assert_preserves_columns,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    values,
    words_of,
)


def corpus() -> list[str]:
    rng = random.Random(4)
    lines = ["", "", " \t", "Home", "HOME\r", "a b c", "c b a d", "d c b a a"] + [
        "Sign in"
    ] * 40
    for length, n_copies in [
        (4, 10),
        (12, 60),
        (55, 15),
        (62, 15),
        (120, 10),
        (2200, 4),
    ]:
        original = generate_text(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randrange(length // 3 + 2))
            for _ in range(n_copies)
        ]
    lines += [
        generate_text(rng, rng.randrange(1, 12), vocabulary=12) for _ in range(150)
    ]
    lines += [generate_text(rng, rng.randrange(1, 90)) for _ in range(60)]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


def brute_force_line_dedup(texts, threshold_percent):
    seen_token_sets = []
    for doc_id, text in enumerate(texts):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            tokens = set(words_of(ascii_lower(line)))
            matches = (
                100 * len(tokens & seen) >= threshold_percent * len(tokens | seen)
                for seen in seen_token_sets
            )
            if tokens and any(matches):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        yield doc_id, "\n".join(kept_lines), removed_indices


@pytest.mark.parametrize("percent", [75, 50])
def test_removed_lines_match_brute_force(spark, any_limits, percent):
    result = remove_repeated_lines(
        documents(spark, corpus()), percent / 100, counter_bits=14
    )
    assert values(result, "doc_id", "text", "removed_lines") == list(
        brute_force_line_dedup(corpus(), percent)
    )


def test_handles_edge_case_rows(spark):
    result = remove_repeated_lines(make_edge_case_documents(spark))
    assert_preserves_columns(result, "n_removed")
    assert values(result, "doc_id", "text", "n_lines", "n_removed") == [
        *[
            (None, None, 0, 0),
            (None, SAMPLE_TEXT, 1, 0),
            (-5, SAMPLE_TEXT, 1, 0),
            (1, None, 0, 0),
        ],
        *[(2, "", 1, 0), (3, " \t\r\n\n", 3, 0), (4, LONG_TEXT, 1, 0), (5, "", 1, 1)],
        *[(6, "aardvark", 1, 0), (2**62, "", 1, 1)],
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
