import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickvalue.llm.groups import connected_components, with_group_aggregates
from clickvalue.llm.optimize import minimize
from clickvalue.llm.rarity import count_token_hashes, sort_by_rarity, rarity_levels
from clickvalue.llm.words import Words
from tests.llm.corpora import documents, values, words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é\xa0\x1c \t\n\x0b\r", max_size=40)))
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words(pa.array(variants)).hashes())) == 41


def test_tokens_are_counted_across_documents_and_sorted_by_rarity(spark):
    docs_df = documents(spark, ["common common middling"] * 50 + ["rare"])
    counts = count_token_hashes(docs_df, lambda chunk: Words(chunk).hashes(), 16)
    assert sorted(counts[counts > 0]) == [1, 50, 100]
    words = Words(pa.array(["common rare middling common"]))
    sorted_hashes, _ = sort_by_rarity(
        words.hashes(), words.bounds, rarity_levels(counts)
    )
    assert (sorted_hashes << 8).tolist() == (words.hashes()[[1, 2, 0]] << 8).tolist()


def test_salted_aggregates_cover_entire_group(spark, many_tasks):
    skewed_df = spark.range(300).selectExpr("id", "least(id, 2) AS key")
    result = with_group_aggregates(
        skewed_df, "key", "id", n=(F.sum, F.lit(1)), top=(F.max, "id")
    )
    assert (
        values(result, "key", "n", "top")
        == [(0, 1, 0), (1, 1, 1)] + [(2, 298, 299)] * 298
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (7, 7),
        (300, 300),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 40)]
    expected += [(node, 100) for node in [*range(101, 130), 200]]
    assert values(result, "doc_id", "leader") == expected


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 6)
    optimum = np.arange(6.0)
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(6)
    )
    assert np.allclose(solution, optimum, atol=1e-4)
