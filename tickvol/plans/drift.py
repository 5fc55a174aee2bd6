"""Queries that detect drift in the data and in model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickvol.jobs import monitoring
from tickvol.models.store import ModelStore
from tickvol.operators import drift
from tickvol.operators.profiles import window_extents
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's drift between train and test, and recommend whether to retrain."""
    features_df = load(spark, data_dir, "feature_rows")
    scores_df = monitoring.drift_report(features_df, new_workspace_path(spark, "drift"))
    return scores_df.drop("n_reference", "n_current")


def drift_early_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the earliest and the latest 30% of the rows."""
    features_df = load(spark, data_dir, "feature_rows")
    return monitoring.drift_report(
        features_df, new_workspace_path(spark, "drift"), "early_late"
    ).select(
        "column_name",
        "n_reference",
        "n_current",
        "drift_score",
        "drifted",
        "dataset_drift",
    )


def drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and time ranges covered by each drift comparison's windows."""
    features_df = load(spark, data_dir, "feature_rows")
    train_test_df, early_late_df = (
        window_extents(drift.with_windows(features_df, name)).select(
            lit(name).alias("comparison"), "*"
        )
        for name in drift.COMPARISONS
    )
    return train_test_df.unionByName(early_late_df)


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each column to detect drift between train and test."""
    return drift.ks_test(drift.with_windows(load(spark, data_dir, "feature_rows")))


def drift_binned_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population stability index and Jensen-Shannon divergence on the training deciles."""
    return drift.binned_divergence(
        drift.with_windows(load(spark, data_dir, "feature_rows"))
    )


def model_output_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test scores, predictions and labels with the logistic model's."""
    scored_df = load(spark, data_dir, "holdout_scores")
    return monitoring.output_drift_report(
        scored_df, new_workspace_path(spark, "output-drift")
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic model if drift is severe, and evaluate it against the stored model."""
    stored_model = ModelStore.among_tables(spark, data_dir).load("logistic")
    features_df = load(spark, data_dir, "feature_rows")
    return monitoring.retrain_if_drifted(
        features_df, stored_model, new_workspace_path(spark, "retraining")
    )
