import math

import pytest
from clickvalue.plans import campaigns as jobs
from clickvalue.schemas import AUDIENCE_SCHEMA
from clickvalue.sources.csv_files import export_csv
from tests.builders import make_df, save_table
from tests.support import get_latest_stage_path

AUDIENCE_DDL = """segment_name string, buyer_flag int, revenue_sum bigint, transactions_sum bigint,
             predicted_probability double"""


def test_rejects_audience_with_missing_required_column(spark, tmp_path):
    audience_df = make_df(spark, AUDIENCE_DDL, [("Hot", 0, 0, 0, 0.1)]).drop(
        "transactions_sum"
    )
    with pytest.raises(ValueError, match="transactions_sum"):
        jobs.plan_segment_campaigns(
            spark, export_csv(audience_df, str(tmp_path), "audience")
        )


def test_predicted_value_export_is_sorted_and_skips_missing_columns(spark, tmp_path):
    data_dir = save_table(
        tmp_path,
        "audience",
        [{"visitor_id": "007", "segment_name": "Hot"}],
        AUDIENCE_SCHEMA,
    )
    rows = [(0.1, "7", 10.0), (0.0, "8", 20.0), (0.5, "007", 10.0)]
    scores_path = export_csv(
        make_df(spark, "p_buy double, visitor_id string, e_revenue double", rows),
        data_dir,
        "in",
    )
    for _ in range(2):
        jobs.export_predicted_value(spark, scores_path, data_dir, data_dir)
    (csv_path,) = get_latest_stage_path(tmp_path, "predicted_value_csv").glob("*.csv")
    assert [line.split(",")[:-1] for line in csv_path.read_text().splitlines()] == [
        [
            "visitor_id",
            "visitor_type",
            "segment_name",
            "p_buy",
            "e_revenue",
            "final_score",
        ],
        ["007", "Returning", "Hot", "0.5", "10.0", "5.0"],
        ["7", "New", "", "0.1", "10.0", "1.0"],
        ["8", "New", "", "0.0", "20.0", "0.0"],
    ]
