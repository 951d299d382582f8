import pytest
from pyspark.sql import functions as F

from clickvalue.operators import funnel, hits
from clickvalue.plans.funnels import funnel_from_csv_export
from clickvalue.sources.csv_files import export_csv, read_csv
from tests.builders import actions, make_raw_session, raw_sessions
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_by_key,
    get_latest_stage_path,
)

EDGE_CASE_HITS = [
    None,
    {
        "type": "PAGE",
        "time": "10",
        "page": {"pagePath": "/Basket"},
        "product": [
            {"v2ProductName": "Men's True Tee", "v2ProductCategory": "(not set)"},
            None,
        ],
        "transaction": {},
    },
    "lost",
    {
        "type": "event",
        "time": 32,
        "page": "no object",
        "eCommerceAction": {"action_type": 3},
    },
    {
        "time": "-40",
        "eCommerceAction": {"action_type": "n/a"},
        "product": None,
        "transaction": None,
    },
    {
        "time": "12.5",
        "product": [{"v2ProductName": "Men's True Tee"}],
        "transaction": "",
    },
]


@pytest.fixture(scope="module")
def busy_shop(spark):
    """Return 244,965 product-view sessions over 638 days: 79,263 add to cart and 15,344 purchase."""
    return spark.range(244_965).selectExpr(
        "1 AS has_product_view",
        "if(id < 79263, 1, 0) AS has_add_to_cart",
        "if(id BETWEEN 64390 AND 79733, 1, 0) AS has_purchase",
        "if(id = 64390, 1951343380000, 0) AS revenue",
        "date_from_unix_date(CAST(id % 638 AS int)) AS visit_date",
    )


def test_hit_sequences_skip_nulls_and_non_objects(spark):
    row = hits.funnel_sessions(
        raw_sessions(spark, make_raw_session(hit_list=EDGE_CASE_HITS))
    ).first()
    assert (row.n_hits, row.actions, row.hit_types) == (
        6,
        [0, 3, 0, 0],
        ["PAGE", "event"],
    )
    assert (row.page_paths, row.has_cart_page) == (["/Basket"], 1)
    assert (row.product_names, row.n_unique_product_names) == (
        ["Men's True Tee"] * 2,
        1,
    )
    assert row.product_categories == ["(not set)"]


def test_hit_summary_counts_only_unsigned_integer_times_and_non_empty_transactions(
    spark,
):
    hit_lists = [EDGE_CASE_HITS, [{"type": "EVENT", "transaction": {"id": None}}], None]
    summary_df = hits.hit_summary(
        raw_sessions(spark, *(make_raw_session(hit_list=x) for x in hit_lists))
    )
    assert [row[-7:] for row in summary_df.collect()] == [
        (6, None, 0, 1, 0, 42, 32),
        (1, "EVENT", 1, 0, 1, 0, 0),
        (0, None, 0, 0, 0, 0, 0),
    ]


def test_abandonment_ignores_step_order(spark):
    raw_df = raw_sessions(
        spark, *(make_raw_session(hit_list=actions(*x)) for x in ([2, 3, 5], [6, 3]))
    )
    flags_df = hits.funnel_sessions(raw_df).select(
        "cart_abandonment", "checkout_abandonment"
    )
    assert flags_df.collect() == [(1, 1), (0, 0)]


def test_skipped_step_produces_negative_dropoff(spark):
    raw_df = raw_sessions(
        spark, *(make_raw_session(hit_list=actions(*x)) for x in ([1, 2], [2], [6]))
    )
    dropoff_df = funnel.compute_funnel_dropoff(hits.funnel_sessions(raw_df))
    assert collect_column(dropoff_df, "dropoff", "step") == [-1, 1, None, None, None]


def test_baseline_uplift_and_profit_match_worked_example(busy_shop):
    baseline = funnel.compute_funnel_baseline(busy_shop).first()
    rates = (
        baseline.view_to_cart_rate,
        baseline.cart_to_purchase_rate,
        baseline.aov_usd,
    )
    assert rates == pytest.approx((0.3236, 0.1876, 127.17), rel=3e-4)

    uplift_df = funnel.compute_min_detectable_uplift(busy_shop, [14, 28, 42, 84])
    assert collect_column(uplift_df, "uplift_points", "duration_days") == [
        3.7,
        2.6,
        2.1,
        1.5,
    ]

    scenarios = collect_by_key(
        funnel.estimate_funnel_profit(busy_shop), *funnel.PROFIT_SCENARIOS
    )
    assert scenarios[260, 0, 500, 30].profit_usd == pytest.approx(45_095.48, abs=0.01)


def test_funnel_from_csv_matches_in_memory_result_and_writes_extract(spark, tmp_path):
    raw_df = raw_sessions(
        spark,
        make_raw_session("007", channel="", hit_list=EDGE_CASE_HITS),
        make_raw_session("7"),
    )
    result_df = funnel_from_csv_export(
        spark, export_csv(raw_df, str(tmp_path), "raw"), str(tmp_path)
    )
    assert_same_rows(result_df, hits.funnel_sessions(raw_df))
    extract_df = read_csv(
        spark, str(get_latest_stage_path(tmp_path, "funnel_sessions_csv")), {}
    )
    parsed_df = extract_df.withColumn("actions", F.from_json("actions", "array<int>"))
    assert collect_column(parsed_df, "actions", "visitor_id") == [[0, 3, 0, 0], []]


def test_product_page_metrics_match_hand_computed_values(spark):
    def make_hit(hit_type, time, action, *product_names):
        products = [{"v2ProductName": name} for name in product_names]
        ecommerce_fields = {
            "eCommerceAction": {"action_type": action},
            "product": products,
        }
        return {"type": hit_type, "time": time, **ecommerce_fields}

    timed_hits = [
        make_hit("PAGE", "1000", "2", "Cap", "Cap", "Mug"),
        "lost",
        make_hit("EVENT", 1500, 3, "Cap"),
    ]
    timed_hits += [
        make_hit("PAGE", 4000, 2, "Cap", None),
        make_hit("PAGE", "04000", 5, "Cap", "Mug", "Pen"),
    ]
    untimed_hits = [
        make_hit("EVENT", 0, 6, "Mug"),
        make_hit("PAGE", 9, 2, "Mug"),
        make_hit("PAGE", 8, 2, "Mug"),
    ]
    untimed_hits += [
        make_hit("PAGE", 20.0, 5, "Mug"),
        make_hit("PAGE", 30, 2, "Tee"),
        make_hit("page", 40, 0),
    ]
    raw_df = raw_sessions(
        spark, *(make_raw_session(hit_list=x) for x in (timed_hits, untimed_hits, None))
    )
    assert sorted(
        funnel.compute_product_page_metrics(hits.product_visits(raw_df)).collect()
    ) == [
        ("Cap", 1, 1, 1.0, 1, 0, 0.0, 2, 1.5),
        ("Mug", 2, 0, 0.0, 2, 1, 0.5, 1, 3.0),
        ("Tee", 1, 0, 0.0, 0, 0, None, 0, None),
    ]
