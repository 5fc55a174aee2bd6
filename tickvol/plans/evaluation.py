"""Queries that evaluate models on labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickvol.frames import materialize
from tickvol.jobs import evaluation
from tickvol.jobs.training import VARIANTS
from tickvol.models.fitting import calibration_report
from tickvol.models.store import ModelStore, StoredModel
from tickvol.operators import ranking, sketches
from tickvol.operators.drift import model_output_drift
from tickvol.operators.splits import temporal_split
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load

MODEL_AND_SPLIT = ("model_name", "split_name")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC-AUC for every model and split."""
    return ranking.ranking_metrics(
        load(spark, data_dir, "holdout_scores"), MODEL_AND_SPLIT
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision and ROC-AUC to within 0.005 without ranking every score."""
    scored_df = load(spark, data_dir, "holdout_scores")
    return sketches.estimate_ranking_metrics(scored_df, MODEL_AND_SPLIT)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for every model and split."""
    return ranking.precision_recall_points(
        load(spark, data_dir, "holdout_scores"), MODEL_AND_SPLIT
    )


def optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best decision threshold for every model and split under four objectives."""
    return ranking.optimal_thresholds(
        load(spark, data_dir, "holdout_scores"), MODEL_AND_SPLIT
    )


def tuned_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold without test data, then evaluate all splits at it and at 0.5."""
    scored_df = load(spark, data_dir, "holdout_scores")
    return evaluation.evaluate_tuned(scored_df, new_workspace_path(spark, "evaluation"))


def model_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model against the release criteria: PR-AUC over 0.65 and 10% above baseline."""
    return ranking.evaluate_acceptance(load(spark, data_dir, "holdout_scores"))


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores on validation and measure the improvement on test."""
    return calibration_report(load(spark, data_dir, "holdout_scores"))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model on the test split, each at its own threshold."""
    models = _load_stored_models(spark, data_dir)
    split = temporal_split(load(spark, data_dir, "feature_rows"))
    return evaluation.compare_stored_models(
        split, models, new_workspace_path(spark, "comparison")
    )


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored model's score and prediction for each test row, for error analysis."""
    test_df = temporal_split(load(spark, data_dir, "feature_rows")).part("test")
    return evaluation.score_with_models(test_df, _load_stored_models(spark, data_dir))


def stored_model_output_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's test scores and predictions with the rule-based baseline."""
    scored_df = materialize(stored_model_scores(spark, data_dir).drop("row_id"))
    return model_output_drift(scored_df, "baseline", flagged=col("prediction") == 1)


def diagnose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored logistic model's score distribution and the gain from threshold tuning."""
    model = ModelStore.among_tables(spark, data_dir).load("logistic")
    split = temporal_split(load(spark, data_dir, "feature_rows"))
    return evaluation.diagnose(split, model, new_workspace_path(spark, "diagnosis"))


def _load_stored_models(spark: SparkSession, data_dir: str) -> list[StoredModel]:
    store = ModelStore.among_tables(spark, data_dir)
    return evaluation.load_available_models(store, ("baseline", *VARIANTS))
