import pandas as pd
import pytest

from clickvalue.operators import segments
from tests.builders import make_df, generate_sessions, session, sessions
from tests.support import collect_column, collect_by_key


def test_every_segment_name_is_reachable(spark):
    # Each digit is a median score, in the order r, f, m, l, e, b, q, d.
    buyers = {
        "High-Value Engaged Buyers": ("14433111", 0.9),
        "High-Value Buyers with Friction": ("13313521", 0.9),
        "Recent Quality Buyers": ("42321433", 0.1),
        "Recent Occasional Buyers": ("42331433", 0.1),
        "At-Risk Low-Activity Buyers": ("22322111", 0.1),
        "At-Risk High-Value Buyers": ("14433111", 0.5),
        "Engaged Low-Spend Buyers": ("33314113", 0.1),
        "New Low-Value Buyers": ("42221111", 0.1),
        "Loyal Buyers": ("33333331", 0.9),
        "Regular Buyers": ("31111111", 0.9),
    }
    non_buyers = {
        "Hot Prospects": ("41014444", 0),
        "Warm Prospects": ("41011131", 0),
        "New Low-Intent Visitors": ("41012522", 0),
        "Dormant Engaged Non-Buyers": ("21013453", 0),
        "Dormant High-Quality Researchers": ("21012443", 0),
        "Browsers with Friction": ("31014512", 0),
        "Dormant Low-Intent Non-Buyers": ("25012522", 0),
        "Persistent Non-Buyers": ("31031111", 0),
        "General Non-Buyers": ("32021111", 0),
    }
    rows = [
        (buyer_flag, cluster_id, name, 0.5, revenue_share, *map(float, medians), 5.0)
        for buyer_flag, examples in enumerate([non_buyers, buyers])
        for cluster_id, (name, (medians, revenue_share)) in enumerate(examples.items())
    ]
    numeric_columns = [
        "customer_share",
        "revenue_share",
        *segments.MEDIAN_SCORE_ALIASES.values(),
    ]
    schema = "buyer_flag int, cluster_id int, expected string," + ",".join(
        f"{column} double" for column in numeric_columns
    )
    segments_df = segments.assign_segment_names(make_df(spark, schema, rows))
    assert collect_column(segments_df, "segment_name") == collect_column(
        segments_df, "expected"
    )

    overridden_df = segments.assign_segment_names(
        make_df(spark, schema, rows), overrides={"Buyer_0": "Whales"}
    )
    assert (
        collect_by_key(overridden_df, "final_cluster")["Buyer_0"].segment_name
        == "Whales"
    )


def test_history_join_matches_exact_string_ids_without_duplicating_rows(spark):
    current_df = make_df(spark, "visitor_id string", [("042",), ("42",)])
    history_df = make_df(spark, "visitor_id string", [("042",), ("042",), ("7",)])
    tagged_df = segments.tag_visitor_type(current_df, history_df)
    assert sorted(tagged_df.collect()) == [("042", "Returning"), ("42", "New")]
