"""Jobs that build visitor feature groups and the model training and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvalue.functions.lifetime import RepeatModel, SpendModel
from clickvalue.models.artifacts import FeatureArtifacts, fold_features, user_features
from clickvalue.models.lifetime import Fit, fit_bgnbd, fit_gamma_gamma
from clickvalue.operators import encoding, features
from clickvalue.operators.baseline import fold_baseline_features
from clickvalue.operators.folds import Folds, build_time_folds
from clickvalue.operators.reshape import create_literal_df
from clickvalue.operators.traffic import (
    aggregate_category_traffic,
    filter_dated_sessions,
)
from clickvalue.plans import ingestion, inputs
from clickvalue.sources.tables import read_stage, write_stage
from clickvalue.sources.workspace import checkpoint, new_scratch_path

# Default parameters, used until models are fitted on the store's data. ``gamma`` is in micro-units.
GIVEN_REPEAT_MODEL = RepeatModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
GIVEN_SPEND_MODEL = SpendModel(p=6, q=4, gamma=15_000_000)

TRAINING_TABLE = "fold_features"
SCORING_TABLE = "scoring_features"


def category_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the categories to keep for each high-cardinality attribute using the elbow method."""
    category_traffic = aggregate_category_traffic(
        inputs.archive(spark, data_dir), encoding.GROUPED_ATTRIBUTES
    )
    return encoding.gini_elbow(checkpoint(category_traffic))


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a target encoding that maps each category to its mean session revenue."""
    return encoding.target_encodings(inputs.archive(spark, data_dir))


def visitor_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each visitor's sessions into volume, engagement, spend and timing features."""
    return features.build_activity_features(inputs.read_dated_archive(spark, data_dir))


def visitor_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each visitor's encoded categories and their location and device diversity."""
    sessions = inputs.archive(spark, data_dir)
    return features.build_encoded_features(
        filter_dated_sessions(sessions), encoding.CategoryEncoder.fit(sessions)
    )


def visitor_recency_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's recency and activity velocity features."""
    return features.build_recency_velocity_features(
        inputs.read_dated_archive(spark, data_dir)
    )


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's frequency, recency, age and monetary value for the lifetime models."""
    sessions = inputs.read_dated_archive(spark, data_dir)
    return features.summarize_purchases(
        sessions, features.get_full_history_window(sessions).end
    )


def fit_repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/NBD model of repeat purchase frequency and buyer dropout."""
    return _model_fit_to_df(
        spark, fit_bgnbd(purchase_summary(spark, data_dir)), "buyers", RepeatModel
    )


def fit_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma-Gamma model of repeat buyers' spend per purchase day."""
    fit = fit_gamma_gamma(purchase_summary(spark, data_dir))
    return _model_fit_to_df(spark, fit, "repeat_buyers", SpendModel)


def _model_fit_to_df(
    spark: SparkSession,
    fit: Fit,
    counted: str,
    kind: type[RepeatModel] | type[SpendModel],
) -> DataFrame:
    parameters = fit.model or [None] * len(kind._fields)
    column_types = {counted: "bigint"} | dict.fromkeys(
        [*kind._fields, "objective"], "double"
    )
    return create_literal_df(
        spark, [(fit.buyers, *parameters, fit.objective)], column_types
    )


def buyer_lifetime_value(
    spark: SparkSession, data_dir: str, artifacts_dir: str | None = None
) -> DataFrame:
    """Predict each buyer's probability of being active, expected purchases and expected order value.

    Uses the fitted models in ``artifacts_dir`` if provided, otherwise the default parameters.
    """
    repeat_model = GIVEN_REPEAT_MODEL
    spend_model = GIVEN_SPEND_MODEL
    if artifacts_dir is not None:
        artifacts = FeatureArtifacts.load(spark, artifacts_dir)
        repeat_model = artifacts.repeat
        spend_model = artifacts.spend
    return features.predict_lifetime_value(
        purchase_summary(spark, data_dir), repeat_model, spend_model
    )


def baseline_fold_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline model's features: basic aggregates and last-touch attributes per fold."""
    sessions = inputs.archive(spark, data_dir)
    baseline_features = fold_baseline_features(sessions, build_time_folds(sessions))
    return write_stage(baseline_features, output_dir, "baseline_features")


def fit_feature_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature artifacts on training sessions only, save them and describe the saved copy."""
    _, _, artifacts = _fit_and_save_artifacts(
        spark, data_dir, output_dir or new_scratch_path(spark)
    )
    return artifacts.describe()


def fold_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 66 model features and the labels for each fold's visitors, and save the artifacts."""
    target_dir = output_dir or new_scratch_path(spark)
    sessions, folds, artifacts = _fit_and_save_artifacts(spark, data_dir, target_dir)
    return write_stage(
        fold_features(sessions, folds, artifacts), target_dir, TRAINING_TABLE
    )


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts_dir: str | None = None,
) -> DataFrame:
    """Write the 66 model features for the export's visitors, treating the export as one window.

    Loads the artifacts from ``artifacts_dir`` if provided, otherwise fits them on the archive first.
    """
    target_dir = output_dir or new_scratch_path(spark)
    if artifacts_dir is None:
        _, _, artifacts = _fit_and_save_artifacts(spark, data_dir, target_dir)
    else:
        artifacts = FeatureArtifacts.load(spark, artifacts_dir)
    sessions = filter_dated_sessions(
        ingestion.preprocess_export(spark, data_dir, target_dir)
    )
    return write_stage(user_features(sessions, artifacts), target_dir, SCORING_TABLE)


def _fit_and_save_artifacts(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, Folds, FeatureArtifacts]:
    """Clean the archive, fit the artifacts on its training sessions and save them to ``folder``.

    Returns the cleaned sessions that have a visit date, their folds and the reloaded artifacts.
    """
    ingestion.clean_archive(spark, data_dir, folder)
    sessions = filter_dated_sessions(read_stage(spark, folder, ingestion.ARCHIVE_STAGE))
    folds = build_time_folds(sessions)
    FeatureArtifacts.fit(folds.train_sessions(sessions)).save(folder)
    return sessions, folds, FeatureArtifacts.load(spark, folder)
