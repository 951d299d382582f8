import ast
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickvalue.functions.nested import parse_nested
from clickvalue.operators.cleaning import preprocess
from clickvalue.operators.flatten import parse_nested_columns, parse_apart, parse_inline
from clickvalue.operators.hits import hit_summary
from tests.builders import make_df, make_raw_session, raw_sessions
from tests.support import assert_same_rows, collect_column

# Fragments that resemble JSON or Python syntax, mixed with arbitrary characters.
FRAGMENTS = st.sampled_from(
    [
        "True",
        "': None",
        "null",
        "'",
        '"',
        "\\",
        "\\x41",
        "\xa0",
        "\U000e0001",
        ", ]",
        "(",
        "/",
        "\n",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=5).map("".join)
NESTED_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | TEXTS,
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(TEXTS, children, max_size=4),
    max_leaves=12,
)

UNPARSEABLE = object()


def parse_texts(spark, texts, jvm_only=False):
    df = make_df(spark, "text string", [(text,) for text in texts])
    jvm_parsed_df = df.withColumn("text", parse_nested("text"))
    parsed_df = jvm_parsed_df if jvm_only else parse_nested_columns(df, ["text"])
    json_rows = parsed_df.select(F.to_json("text")).collect()
    return [UNPARSEABLE if text is None else json.loads(text) for (text,) in json_rows]


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(TEXTS, NESTED_VALUES, max_size=3), min_size=15, max_size=15
    )
)
def test_values_round_trip_through_repr_and_json(spark, values):
    texts = [*map(repr, values), *map(json.dumps, values)]
    assert parse_texts(spark, texts, jvm_only=True) == values * 2


def test_python_literal_parsing_matches_literal_eval(spark):
    texts = [
        "[{'name': \"Men's True Tee\", 'ok': True}, None, 0, 'lost']",
        """{'a': "it's': True", 'b': False}""",
        r"{'path': 'C:\\x41', 'space': '\xa0', 'tag': '\U000e0001', 'bell': '\a\101\0'}",
        "{'trailing': [1, ], }",
        "{'word': 'true or null', 'tab': 'a\tb'}",
        " [ ] ",
    ]
    assert parse_texts(spark, texts, jvm_only=True) == [
        ast.literal_eval(text) for text in texts
    ]


def test_parses_uncommon_literal_syntax_regardless_of_session_config(spark, configure):
    configure("spark.sql.variant.allowDuplicateKeys", "false")
    expected = {
        "{u'browser': u'Chrome'}": {"browser": "Chrome"},
        "[.5, 5., +5, 1_000, 0x10]": [0.5, 5, 5, 1000, 16],
        "{1: 'one', None: 2, (3, 4): 5}": {"1": "one", "None": 2, "(3, 4)": 5},
        "{'set': {2, 1}, 'bytes': b'raw'}": {"set": [1, 2], "bytes": "raw"},
        "{'browser': ('A'), 'joined': 'a' 'b'}  # note": {
            "browser": "A",
            "joined": "ab",
        },
        r"{'raw': r'\n'}": {"raw": "\\n"},
        '{"browser":"A","browser":"B"}': {"browser": "B"},
        "{'browser': 'A', 'browser': 'B'}": {"browser": "B"},
    }
    assert parse_texts(spark, expected) == list(expected.values())


def test_preserves_revenue_when_totals_use_uncommon_literal_syntax(spark):
    totals = ["{u'transactionRevenue': u'9000000', u'pageviews': 4}"]
    totals += ["{'transactionRevenue': 9000000, 'pageviews': 4, 'share': .5}"]
    raw_df = raw_sessions(spark, *(make_raw_session(totals=text) for text in totals))
    assert collect_column(preprocess(raw_df), "revenue") == [9_000_000] * 2


def test_hit_summary_counts_only_digit_only_times(spark):
    hits = [{"time": time} for time in (5.0, "5.0", 1e3, True, -1, None, 20, "300")]
    row = hit_summary(raw_sessions(spark, make_raw_session(hit_list=hits))).first()
    assert (row.total_time, row.max_time) == (320, 300)


def test_nested_tuples_parse_as_lists(spark):
    assert parse_texts(spark, ["{'pair': (1, '(2)')}", "(1, 2)"]) == [
        {"pair": [1, "(2)"]},
        UNPARSEABLE,
    ]


def test_malformed_text_is_not_partially_parsed(spark):
    # All of these inputs are intentionally malformed.
    texts = [
        None,
        "",
        "export error 17",
        "[{'a': 1}, {'b'",
        '{"a": 1',
        '{"a": 1} and more',
        '{"a": 1}}',
        "[1], [2]",
        "[1]]",
        "{'mixed': true}",
        '{"mixed": null, "with": True}',
        "{'a': Truest}",
        r"{'a': '\xZZ'}",
    ]
    assert parse_texts(spark, texts) == [UNPARSEABLE] * len(texts)


def test_parses_long_lists_without_truncation(spark):
    hits = [
        {"n": n, "name": "Kid's 9\" None\xa0Lamp", "exit": n % 2 == 0}
        for n in range(20_000)
    ]
    assert parse_texts(spark, [repr(hits), repr([None, *hits])]) == [
        hits,
        [None, *hits],
    ]


def test_parsing_rejected_rows_separately_matches_inline_parsing(spark):
    # The last four texts are synthetic malformed inputs.
    uncommon_literals = [
        "{u'a': 1}",
        " ([.5]) ",
        "[0x10] # note",
        "# note\n[1]",
        "\xa0[+1]\u3000",
    ]
    texts = [
        *uncommon_literals,
        "[1]",
        "",
        None,
        "[{}",
        "error [5]",
        "{'a': ",
        "[1] 2]",
    ]
    df = make_df(spark, "a string, b string", [(a, b) for a in texts for b in texts])

    def serialize_to_json(parsed_df):
        return parsed_df.withColumns({"a": F.to_json("a"), "b": F.to_json("b")})

    result_df = parse_apart(df, ["a", "b"], serialize_to_json)
    assert_same_rows(result_df, parse_inline(df, ["a", "b"], serialize_to_json))
    assert result_df.dropna().count() == (len(uncommon_literals) + 1) ** 2
