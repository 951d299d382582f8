"""Jobs that plan campaigns and A/B tests from segments and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.operators import campaigns, scenarios
from clickvalue.operators.reshape import select_columns
from clickvalue.operators.segments import tag_visitor_type, with_predicted_value
from clickvalue.plans import inputs
from clickvalue.reporting import log_summary
from clickvalue.schemas import (
    AUDIENCE_SCHEMA,
    VISITOR_SCORES_SCHEMA,
    get_existing_columns,
)
from clickvalue.sources.csv_files import export_csv, read_csv
from clickvalue.sources.workspace import checkpoint

DASHBOARD_COLUMNS = (
    "visitor_id",
    "tier",
    "visitor_type",
    "segment_name",
    "p_buy",
    "e_revenue",
    "final_score",
    "expected_revenue_usd",
    "has_purchased",
    "hibernation_flag",
)


def export_predicted_value(
    spark: SparkSession,
    predictions_csv: str,
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert CSV predictions to USD and export them in descending score order.

    Each visitor is tagged as new or returning. Returning visitors get their segment from the
    audience table in ``data_dir``.
    """
    required_columns = ["visitor_id", "p_buy", "e_revenue"]
    scores = read_csv(spark, predictions_csv, VISITOR_SCORES_SCHEMA, required_columns)
    tagged_scores = tag_visitor_type(
        with_predicted_value(scores), inputs.audience(spark, data_dir), ["segment_name"]
    )
    result = checkpoint(
        select_columns(
            tagged_scores, *get_existing_columns(tagged_scores, DASHBOARD_COLUMNS)
        )
    )
    export_csv(
        result,
        output_dir,
        "predicted_value_csv",
        order_by=[F.desc("final_score"), "visitor_id"],
    )
    return result


def plan_segment_campaigns(spark: SparkSession, audience_csv: str) -> DataFrame:
    """Determine which segments in an audience CSV justify a paid campaign, based on ROMI."""
    return campaigns.segment_romi(
        read_csv(spark, audience_csv, AUDIENCE_SCHEMA, campaigns.AUDIENCE_COLUMNS)
    )


def breakeven_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's break-even conversion rate for every margin and cost per visitor."""
    return campaigns.breakeven_pivot(inputs.audience(spark, data_dir))


def segment_test_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the A/B test sample size and duration for each high-potential non-buyer segment."""
    return campaigns.segment_test_design(inputs.audience(spark, data_dir))


def export_tier_scenarios(
    spark: SparkSession,
    predictions_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each tier's profit by acquisition cost, response rate and margin from CSV predictions."""
    required_columns = ["tier", "p_buy", "e_revenue"]
    scores = read_csv(spark, predictions_csv, VISITOR_SCORES_SCHEMA, required_columns)
    scenario_grid = checkpoint(scenarios.clv_sensitivity(scores))
    export_csv(scenario_grid, output_dir, "tier_scenarios_csv")
    return scenario_grid


def best_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's top five profitable scenarios by ROI and log the profitable share."""
    scenario_grid = checkpoint(
        scenarios.clv_sensitivity(inputs.visitor_scores(spark, data_dir))
    )
    log_summary("Profitable scenarios", scenarios.profitable_shares(scenario_grid))
    return scenarios.best_scenarios(scenario_grid)


def experiment_feasibility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each campaign as profitable at baseline, testable with an A/B test, or infeasible."""
    scenario_grid = scenarios.clv_sensitivity(inputs.visitor_scores(spark, data_dir))
    feasibility = checkpoint(scenarios.experiment_feasibility(scenario_grid))
    export_csv(feasibility, output_dir, "experiment_feasibility_csv")
    log_summary("Scenarios", feasibility.groupBy("tier", "feasibility").count())
    return feasibility
