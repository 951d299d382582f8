"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "digest",
    "size",
    "draw",
    "count",
    "group",
    "lane",
    "_lane",
    "words",
    "lines",
    "n_words",
    "n_removed",
    "Shard",
    "kept",
    "copies",
    "component_id",
    "strength",
    "license",
    "contaminated",
    "n_tokens",
    "odd.`name",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a single line of random synthetic words."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wu", "zi"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a shuffled, multi-partition DataFrame of the texts with ids 0, 1, and so on."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string")


SAMPLE_TEXT = generate_text(random.Random(1), 60) + "."
LONG_TEXT = generate_text(random.Random(2), 30_000, 10**6) + " " + "x" * 100_000 + "."

EDGE_CASE_ROWS = [
    (-5, SAMPLE_TEXT, "a"),
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\n", None),
    (4, LONG_TEXT, "b"),
    (5, SAMPLE_TEXT, "b"),
    (5, SAMPLE_TEXT, "b"),
    (6, "zebra", "a"),
    (6, "aardvark", "a"),
    (None, SAMPLE_TEXT, "a"),
    (None, None, None),
    (2**62, LONG_TEXT, "a"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicate rows and ids, and conflicting columns."""
    df = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id long, text string, source string"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_preserves_columns(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and passthrough columns, except ``overwritten``, are unchanged."""
    column_names = [name.lower() for name in result.columns]
    assert len(column_names) == len(set(column_names))
    row = result.first()
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
