"""Jobs that select features, train the revenue models and score visitors."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.concurrency import run_concurrently, map_concurrently
from clickvalue.functions.expressions import aliased_columns
from clickvalue.models import forest, selection
from clickvalue.models.artifacts import MODEL_FEATURES, FeatureArtifacts
from clickvalue.models.hurdle import RUNS, HurdleModel
from clickvalue.models.scorer import Scorer, store_features
from clickvalue.models.selection import FeatureLists
from clickvalue.models.tree_counts import tree_counts
from clickvalue.operators import baseline, encoding, metrics, screening
from clickvalue.operators.folds import (
    FOLD_KEYS,
    LABEL_COLUMNS,
    build_time_folds,
    with_targets,
)
from clickvalue.operators.gathering import by_visitor
from clickvalue.operators.reshape import with_expr_columns, select_columns
from clickvalue.plans import features, ingestion, inputs
from clickvalue.reporting import LOG, log_summary
from clickvalue.sources.tables import read_stage, write_stage
from clickvalue.sources.versions import get_current_version_path
from clickvalue.sources.workspace import (
    checkpoint,
    new_scratch_path,
    materialize_as_parquet,
)

CODED_ATTRIBUTES = (
    "channel",
    "browser",
    "is_mobile",
    "country",
    "city",
    "network_domain",
    "keyword",
    "referral_path",
    "ad_click_id",
)
PREDICTION_COLUMNS = (
    "visitor_id",
    "has_purchased",
    "p_buy",
    "e_revenue",
    "final_score",
    "expected_revenue_usd",
    "top_decile",
)
BATCH_COLUMNS = (
    "visitor_id",
    "sessions",
    "recency_days",
    "has_purchased",
    "hibernation_flag",
    "p_buy",
    "e_revenue",
    "final_score",
    "expected_revenue_usd",
)

SELECTED_TABLE = "selected_features"
ARCHIVE_FEATURES_TABLE = "archive_features"
PREDICTIONS_TABLE = "predictions"


class _TrainingResult(NamedTuple):
    """The ``model`` refit on the full fold ``table``, and ``on_train``, fit on TRAIN only."""

    model: HurdleModel
    on_train: HurdleModel
    table: DataFrame

    def validate(self) -> float | None:
        """Log metrics for the validation fold and return its buyer rate."""
        return _report_validation(_score_validation_fold(self.on_train, self.table))


def variance_correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag baseline features with low variance or high correlation with an earlier feature."""
    train_df = _build_train_statistics(spark, data_dir)
    return screening.variance_correlation_filter(train_df, baseline.BASELINE_STATISTICS)


def mutual_information_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline features by mutual information with the log revenue target."""
    train_df = checkpoint(_build_train_statistics(spark, data_dir))
    return screening.mutual_info_filter(
        train_df, baseline.BASELINE_STATISTICS, "target_log_revenue"
    )


def _build_train_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = inputs.archive(spark, data_dir)
    folds = build_time_folds(sessions)

    def build_labeled_statistics(subset_df: DataFrame, all_small: bool) -> DataFrame:
        train_df = folds.feature_sessions(subset_df).filter(
            folds.split_type() == "TRAIN"
        )
        statistics_df = baseline.measure_statistics(
            train_df, FOLD_KEYS, all_small=all_small
        )
        return with_targets(statistics_df, subset_df, folds, all_small)

    return select_columns(
        by_visitor(sessions, build_labeled_statistics),
        *baseline.BASELINE_STATISTICS,
        "target_log_revenue",
    )


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the last-touch categorical columns, fitting on training rows only."""
    sessions = inputs.archive(spark, data_dir)
    folds = build_time_folds(sessions)
    last_touch_df = baseline.last_touch(
        folds.feature_sessions(sessions), FOLD_KEYS, CODED_ATTRIBUTES
    )
    fold_df = materialize_as_parquet(
        last_touch_df.withColumn("split_type", folds.split_type())
    )
    return encoding.ordinal_codes(
        fold_df.filter("split_type = 'TRAIN'"), fold_df, CODED_ATTRIBUTES
    )


def baseline_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the single-stage random forest, write its predictions and log regression metrics."""
    folder = output_dir or new_scratch_path(spark)
    predictions = forest.baseline_forest(
        features.baseline_fold_table(spark, data_dir, folder)
    )
    saved_df = write_stage(predictions, folder, "baseline_predictions")
    log_summary(
        "Baseline forest", metrics.build_regression_report(saved_df, ["split_type"])
    )
    return select_columns(
        saved_df,
        *FOLD_KEYS,
        "split_type",
        "target_log_revenue",
        "prediction",
        "residual",
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features for both model stages and report why each excluded feature was dropped.

    Saves the feature lists as JSON and writes the keys, labels and selected features, partitioned
    by split. Pass the output directory to the modeling jobs as ``stages_dir`` to reuse these
    outputs instead of rebuilding them.
    """
    folder = output_dir or new_scratch_path(spark)
    return _write_feature_selection(
        features.fold_training_table(spark, data_dir, folder), folder
    )


def _write_feature_selection(fold_df: DataFrame, folder: str) -> DataFrame:
    feature_lists, selection_report = selection.select_features(fold_df, MODEL_FEATURES)
    feature_lists.save(fold_df.sparkSession, folder)
    selected_df = select_columns(
        fold_df, *FOLD_KEYS, *LABEL_COLUMNS, *feature_lists.union
    )
    write_stage(selected_df, folder, SELECTED_TABLE, partition_by=["split_type"])
    return selection_report


def _build_stages(spark: SparkSession, data_dir: str, folder: str) -> str:
    select_features(spark, data_dir, folder)
    return folder


def choose_tree_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = RUNS,
    stages_dir: str | None = None,
) -> DataFrame:
    """Tune each boosted model's tree count using early stopping with patience.

    The result includes each model's learning curve. For ``stages_dir``, see ``select_features``.
    """
    stages = stages_dir or _build_stages(
        spark, data_dir, output_dir or new_scratch_path(spark)
    )
    fold_df = read_stage(spark, stages, SELECTED_TABLE)
    tree_counts_df = tree_counts(fold_df, FeatureLists.load(spark, stages), runs)
    summary_aggs = aliased_columns(
        mean="avg(best_metric)", std="stddev_pop(best_metric)"
    )
    log_summary(
        "Best metric", tree_counts_df.groupBy("stage", "baseline").agg(*summary_aggs)
    )
    return tree_counts_df


def validate_hurdle_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = RUNS,
    stages_dir: str | None = None,
) -> DataFrame:
    """Train the two-stage model on the training folds and evaluate it on the validation fold.

    Per-run predictions are written to ``backtest_scores``, which the evaluation jobs read. For
    ``stages_dir``, see ``select_features``.
    """
    folder = output_dir or new_scratch_path(spark)
    stages = stages_dir or _build_stages(spark, data_dir, folder)
    fold_df = read_stage(spark, stages, SELECTED_TABLE)
    model = HurdleModel.fit(fold_df, FeatureLists.load(spark, stages), runs)
    scored_df = _score_validation_fold(model, fold_df)
    run_concurrently(
        spark,
        [
            lambda: write_stage(_explode_by_run(scored_df), folder, "backtest_scores"),
            lambda: _report_validation(scored_df),
            lambda: log_summary(
                "Best F2 threshold", metrics.find_best_fbeta_threshold(scored_df)
            ),
            lambda: log_summary("Top decile", metrics.compute_lift_capture(scored_df)),
        ],
    )
    return scored_df.drop("fold", "runs")


def score_new_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = RUNS,
    stages_dir: str | None = None,
    prepare_archive: bool = False,
) -> DataFrame:
    """Train on all labeled history, then write a prediction for every visitor in the export.

    The model is saved to ``output_dir`` for use by ``score_sessions``. If ``prepare_archive`` is
    set, visitor features for the cleaned archive are also precomputed, so ``score_sessions`` does
    not have to build them. For ``stages_dir``, see ``select_features``.
    """
    folder = output_dir or new_scratch_path(spark)
    stages = stages_dir or folder
    all_features_df = (
        None if stages_dir else features.fold_training_table(spark, data_dir, stages)
    )

    def select_and_train() -> _TrainingResult:
        if all_features_df is not None:
            _write_feature_selection(all_features_df, stages)
        return _train(
            spark, get_current_version_path(spark, stages, SELECTED_TABLE), stages, runs
        )

    def build_export_features() -> DataFrame:
        return features.scoring_features(spark, data_dir, folder, artifacts_dir=stages)

    def precompute_archive_features() -> dict[str, str]:
        if not prepare_archive:
            return {}
        archive_path = get_current_version_path(spark, stages, ingestion.ARCHIVE_STAGE)
        artifacts = FeatureArtifacts.load(spark, stages)
        return store_features(
            spark, archive_path, artifacts, folder, ARCHIVE_FEATURES_TABLE
        )

    # Build features during selection: its one long fit leaves cores idle, unlike training.
    tasks = [select_and_train, build_export_features, precompute_archive_features]
    training_result, visitors, stored_features = run_concurrently(spark, tasks)

    def save_scorer(model: HurdleModel) -> None:
        Scorer(FeatureArtifacts.load(spark, stages), model, stored_features).save(
            spark, folder
        )

    return select_columns(
        _validate_and_predict(training_result, visitors, folder, save_scorer),
        *PREDICTION_COLUMNS,
    )


def score_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = RUNS,
    stages_dir: str | None = None,
) -> DataFrame:
    """Train and save the model, then reload it to score the cleaned archive and export.

    A visitor present in both datasets gets one row per ``batch``. For ``stages_dir``,
    see ``select_features``.
    """
    folder = output_dir or new_scratch_path(spark)
    stages = stages_dir or _build_stages(spark, data_dir, folder)
    run_concurrently(
        spark,
        [
            lambda: _train_and_save(spark, stages, folder, runs),
            lambda: ingestion.preprocess_export(spark, data_dir, folder),
        ],
    )
    batch_paths = {
        "archive": get_current_version_path(spark, stages, ingestion.ARCHIVE_STAGE),
        "export": get_current_version_path(spark, folder, ingestion.EXPORT_STAGE),
    }
    archive_predictions, export_predictions = map_concurrently(
        spark,
        lambda batch: score_sessions(spark, folder, batch_paths[batch], folder, batch),
        batch_paths,
    )
    return archive_predictions.unionByName(export_predictions)


def score_sessions(
    spark: SparkSession,
    model_dir: str,
    sessions_path: str,
    output_dir: str | None = None,
    batch: str = "export",
) -> DataFrame:
    """Score the visitors in a cleaned session table with a saved model, without refitting.

    All sessions are treated as a single feature window. The result is written to
    ``<batch>_predictions``, so other batches' predictions are not overwritten.
    """
    scored_df = Scorer.load(spark, model_dir).score_stored(spark, sessions_path)
    predictions = scored_df.select(F.lit(batch).alias("batch"), *BATCH_COLUMNS)
    return write_stage(predictions, output_dir, f"{batch}_{PREDICTIONS_TABLE}")


def train_and_predict(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    feature_lists_dir: str,
    output_dir: str | None = None,
    runs: int = RUNS,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate, refit on all rows and predict, using saved feature tables and feature lists.

    Writes the predictions with their features. Also saves the model if ``model_dir`` is given,
    which must be a new directory.
    """

    def save_model(model: HurdleModel) -> None:
        if model_dir:
            model.save(spark, model_dir)

    training_result = _train(spark, training_path, feature_lists_dir, runs)
    return _validate_and_predict(
        training_result, spark.read.parquet(scoring_path), output_dir, save_model
    )


def predict_with_saved_model(
    spark: SparkSession,
    scoring_path: str,
    model_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a stored feature table with the model saved by ``train_and_predict``."""
    model = HurdleModel.load(spark, model_dir)
    predictions, _ = _predict(model, spark.read.parquet(scoring_path), output_dir)
    return predictions


def _train(
    spark: SparkSession, training_path: str, feature_lists_dir: str, runs: int
) -> _TrainingResult:
    fold_df = spark.read.parquet(training_path)
    feature_lists = FeatureLists.load(spark, feature_lists_dir)
    train_split_model = HurdleModel.fit(
        fold_df, feature_lists, runs, prepare_refit=True
    )
    return _TrainingResult(train_split_model.refit(fold_df), train_split_model, fold_df)


def _train_and_save(
    spark: SparkSession, stages: str, model_dir: str, runs: int
) -> None:
    training_result = _train(
        spark, get_current_version_path(spark, stages, SELECTED_TABLE), stages, runs
    )
    scorer = Scorer(FeatureArtifacts.load(spark, stages), training_result.model)
    run_concurrently(
        spark, [lambda: scorer.save(spark, model_dir), training_result.validate]
    )


def _validate_and_predict(
    training_result: _TrainingResult,
    visitors: DataFrame,
    output_dir: str | None,
    save: Callable[[HurdleModel], None],
) -> DataFrame:
    """Concurrently write predictions, log validation metrics and call ``save`` on the model.

    Warns if the mean predicted ``p_buy`` is far from the validation fold's buyer rate.
    """
    (predictions, mean_p_buy), buyer_rate, _ = run_concurrently(
        visitors.sparkSession,
        [
            lambda: _predict(training_result.model, visitors, output_dir),
            training_result.validate,
            lambda: save(training_result.model),
        ],
    )
    _check_calibration(
        "export", mean_p_buy, buyer_rate, metrics.CALIBRATION_BANDS["fair"]
    )
    return predictions


def _predict(
    model: HurdleModel, visitors: DataFrame, output_dir: str | None
) -> tuple[DataFrame, float | None]:
    """Write the predictions, log a summary, and return them with their mean ``p_buy``."""
    ranked_df = metrics.with_score_rank(checkpoint(model.score(visitors).drop("runs")))
    flagged_df = with_expr_columns(
        ranked_df, top_decile="position <= group_size DIV 10"
    )
    predictions = write_stage(
        flagged_df.drop("position", "group_size"), output_dir, PREDICTIONS_TABLE
    )
    (summary,) = log_summary(
        "Predictions",
        predictions.selectExpr(
            "count(*) AS visitors",
            "avg(p_buy) AS mean_p_buy",
            "try_divide(avg(p_buy) FILTER (WHERE top_decile), avg(p_buy)) AS top_decile_ratio",
        ),
    )
    return predictions, summary.mean_p_buy


def _score_validation_fold(model: HurdleModel, fold_df: DataFrame) -> DataFrame:
    scored_df = model.score(fold_df.filter("split_type = 'VAL'"))
    score_columns = ("p_buy", "e_revenue", "final_score", "runs")
    return checkpoint(
        select_columns(scored_df, *FOLD_KEYS, "target_revenue", *score_columns)
    )


def _explode_by_run(scored_df: DataFrame) -> DataFrame:
    exploded_df = scored_df.selectExpr(
        *FOLD_KEYS, "target_revenue", "posexplode(runs) AS (model_run, run)"
    )
    return exploded_df.select(
        "visitor_id", "fold", "model_run", "run.*", "target_revenue"
    )


def _report_validation(scored_df: DataFrame) -> float | None:
    """Log both stages' metrics per seed and for the ensemble, and return the buyer rate."""
    seed_scores = _explode_by_run(scored_df).selectExpr(
        "concat('seed ', model_run) AS model", "target_revenue", "p_buy", "e_revenue"
    )
    ensemble_scores = scored_df.selectExpr(
        "'ensemble' AS model", "target_revenue", "p_buy", "e_revenue"
    )
    all_scores = seed_scores.unionByName(ensemble_scores)
    buyer_scores = with_expr_columns(
        all_scores.filter("target_revenue > 0"), prediction="e_revenue"
    )
    errors_df = metrics.compute_regression_errors(buyer_scores, ["model"])
    log_summary(
        "Validation of e_revenue",
        select_columns(errors_df, "model", "n", "rmse", "r2", "baseline_rmse"),
    )
    metric_rows = log_summary(
        "Validation of p_buy", metrics.compute_propensity_metrics(all_scores, ["model"])
    )
    ensemble_metrics = next(
        (row for row in metric_rows if row.model == "ensemble" and row.buyers), None
    )
    if ensemble_metrics is None:
        LOG.warning(
            "The validation fold has no buyers, so calibration cannot be checked"
        )
        return None
    mean_p_buy = ensemble_metrics.calibration_ratio * ensemble_metrics.buyer_rate
    _check_calibration(
        "validation fold",
        mean_p_buy,
        ensemble_metrics.buyer_rate,
        metrics.CALIBRATION_BANDS["good"],
    )
    return ensemble_metrics.buyer_rate


def _check_calibration(
    where: str,
    mean_p_buy: float | None,
    buyer_rate: float | None,
    bounds: tuple[float, float],
) -> None:
    if (
        mean_p_buy is not None
        and buyer_rate
        and not bounds[0] <= mean_p_buy / buyer_rate <= bounds[1]
    ):
        LOG.warning(
            "Mean p_buy of the %s is %.2f times the validation buyer rate, outside %s to %s",
            where,
            mean_p_buy / buyer_rate,
            *bounds,
        )
