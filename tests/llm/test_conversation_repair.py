"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from clickvalue.llm.conversation_repair import (
    repair_conversations,
    summarize_repairs,
    explode_repaired_turns,
)
from clickvalue.llm.edit_paths import (
    CLOSING_INSERTS,
    END_COSTS,
    START,
    find_min_cost_paths,
    apply_edits,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, LONG_TEXT, values
from tests.llm.dialogues import reference_repair

ROLES = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "agent", "", None]
EDGE_CASE_MESSAGES = [
    None,
    "",
    " \t\v\n",
    "Again.",
    "Again.",
    "cut of",
    "Done!\r\n",
    "é?",
    "wide. ",
]


def table(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def generate_conversation(rng: random.Random, n_turns: int) -> list:
    return [
        (
            None if rng.random() < 0.05 else rng.randrange(2 * n_turns),
            rng.choice(ROLES),
            (
                rng.choice(EDGE_CASE_MESSAGES)
                if rng.random() < 0.3
                else f"Line {rng.random()}."
            ),
        )
        for _ in range(n_turns)
    ]


def compute_digests(turns_df, **options) -> dict:
    rows = summarize_repairs(
        repair_conversations(turns_df, **options), turns_df
    ).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: row[1:] for row in rows}


def test_short_sequences_get_lexicographically_smallest_min_cost_audit():
    for n_turns in range(5):
        for codes in map("".join, itertools.product("suaoUAx", repeat=n_turns)):
            texts = [
                f"{n}{'.' * code.islower()}" * (code != "x")
                for n, code in enumerate(codes)
            ]
            *_, cost, audit, _ = reference_repair(
                list(zip(range(n_turns), codes.lower(), texts))
            )
            (path,) = find_min_cost_paths(codes, END_COSTS, [START]).values()
            assert path.audit + CLOSING_INSERTS[path.state] == audit
            assert path.cost + END_COSTS[path.state] == cost


def test_checkpointing_bounds_peak_memory():
    codes = "".join(random.Random(1).choices("uaoUx", k=10_000))
    tracemalloc.start()
    find_min_cost_paths(codes, END_COSTS, [START])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(codes)


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi."),
        (5, "user", " "),
    ]
    repairs_df = repair_conversations(table(spark, {7: turns}))
    summary_columns = (
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
    )
    assert values(repairs_df, *summary_columns) == [(2, 1, 1, 0, 3, 5, "KKDRD")]
    assert values(
        explode_repaired_turns(repairs_df), "place", "turn", "role", "text"
    ) == [
        (0, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (2, 2, "assistant", "Hi."),
    ]


def test_inserted_turn_has_no_source_index():
    assert apply_edits("KIK", "uu", START) == [
        (0, None),
        (None, "assistant"),
        (1, None),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 2000, 1])
def test_repairs_match_reference_for_any_part_size(spark, many_tasks, part_bytes):
    rng = random.Random(2)
    conversations = {
        conv_id: generate_conversation(rng, rng.randint(1, 12))
        for conv_id in range(150)
    }
    conversations[-1] = generate_conversation(rng, 500)
    conversations[-2] = [(3, "user", "Copy.")] * 200 + [(4, "assistant", "Yes.")]
    conversations[None] = generate_conversation(rng, 40) + [
        (9, "user", LONG_TEXT),
        (9, "assistant", LONG_TEXT),
    ]
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    assert (
        compute_digests(table(spark, conversations), part_bytes=part_bytes) == expected
    )


def test_large_conversation_is_split_into_bounded_parts(spark):
    turns = [(n, ["user", "assistant"][n % 2], f"Line {n}.") for n in range(2500)]
    parts = repair_conversations(table(spark, {1: turns}), part_bytes=1000).collect()
    assert 40 < len(parts) < 60 and max(len(part.turns) for part in parts) < 60
    assert sum(len(part.turns) for part in parts) == 2500 and not any(
        part.whole for part in parts
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_extra_columns_are_ignored(spark, part_bytes):
    turns = generate_conversation(random.Random(3), 9)
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "part",
        "position",
        "audit",
        "cost",
        "rows",
        "code",
    ]
    wide_df = table(spark, {1: turns}).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )
    assert compute_digests(wide_df, part_bytes=part_bytes) == {
        1: reference_repair(turns)
    }


def test_summary_handles_empty_input_and_zero_fills_missing_conversations(spark):
    empty_df = table(spark, {})
    assert compute_digests(empty_df) == {}
    summary_df = summarize_repairs(
        repair_conversations(empty_df), table(spark, {4: [(0, "user", "Hi.")]})
    )
    assert summary_df.collect() == [
        (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
