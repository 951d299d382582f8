"""Jobs that split the archive into time-based folds and build revenue and churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.operators import churn, folds
from clickvalue.operators.folds import FoldSchedule, build_time_folds
from clickvalue.plans import inputs
from clickvalue.reporting import LOG
from clickvalue.sources.csv_files import export_csv
from clickvalue.sources.tables import write_stage
from clickvalue.sources.workspace import checkpoint


def fold_calendar(
    spark: SparkSession,
    data_dir: str,
    feature_days: int = FoldSchedule.feature_days,
    target_days: int = FoldSchedule.target_days,
    step_days: int = FoldSchedule.step_days,
) -> DataFrame:
    """Build the training, validation and test folds, and count the sessions in each window."""
    sessions = inputs.archive(spark, data_dir)
    schedule = FoldSchedule(feature_days, target_days, step_days)
    return folds.build_fold_calendar(sessions, build_time_folds(sessions, schedule))


def fold_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visitor in a feature window with their revenue in the following target window."""
    sessions = inputs.archive(spark, data_dir)
    return folds.fold_targets(sessions, build_time_folds(sessions))


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's size, class balance and positive class (buyer) weight."""
    return folds.summarize_folds(fold_targets(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors and buyers shared between the training, validation and test splits."""
    return folds.count_split_overlap(fold_targets(spark, data_dir))


def export_visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitor overlap between the export and the archive used to train the model."""
    overlap_df = folds.count_id_overlap(
        inputs.archive(spark, data_dir), inputs.read_raw_export(spark, data_dir)
    )
    return overlap_df.toDF(
        "in_archive", "in_export", "in_both", "only_archive", "only_export"
    )


def inter_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each buyer's consecutive purchases."""
    return churn.inter_purchase_times(inputs.archive(spark, data_dir))


def lapse_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn threshold: days without a purchase after which a buyer counts as churned."""
    return churn.compute_churn_threshold(inter_purchase_gaps(spark, data_dir))


def churn_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each buyer as churned or active in every time fold, and write the labels."""
    return write_stage(
        _build_churn_labels(inputs.archive(spark, data_dir)), output_dir, "churn_labels"
    )


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buyer churn rate for each fold."""
    return churn.summarize_churn(_build_churn_labels(inputs.archive(spark, data_dir)))


def buyer_churn_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each buyer's purchase cadence and current churn status as CSV."""
    sessions = inputs.archive(spark, data_dir)
    buyers_df = checkpoint(
        churn.compute_buyer_churn(sessions, _compute_and_log_churn_threshold(sessions))
    )
    export_csv(buyers_df, output_dir, "buyer_churn_csv")
    return buyers_df


def _build_churn_labels(sessions: DataFrame) -> DataFrame:
    time_folds = build_time_folds(
        sessions, time_column="start_time", inclusive_end=True, at_least=0
    )
    return churn.churn_labels(
        sessions, time_folds, _compute_and_log_churn_threshold(sessions)
    )


def _compute_and_log_churn_threshold(sessions: DataFrame) -> float | None:
    threshold_days = churn.lapse_days(sessions)
    LOG.info(
        "Lapse point: %s",
        "undefined" if threshold_days is None else f"{threshold_days:.1f} days",
    )
    return threshold_days
