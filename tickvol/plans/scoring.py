"""Batch inference queries using the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs import scoring
from tickvol.models.store import ModelStore
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load


def infer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest 20% of the feature table with the stored z-score baseline."""
    return _run_inference(spark, data_dir, "baseline")


def infer_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest 20% of the feature table with the stored logistic model."""
    return _run_inference(spark, data_dir, "logistic")


def infer_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest 20% of the feature table with the stored boosted-tree model."""
    return _run_inference(spark, data_dir, "boosted")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate logged scoring requests and score each row with the model served at request time."""
    store = ModelStore.among_tables(spark, data_dir)
    requests_df = load(spark, data_dir, "api_requests")
    return scoring.score_requests(
        requests_df, store, new_workspace_path(spark, "requests")
    )


def _run_inference(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    model = ModelStore.among_tables(spark, data_dir).load(model_name)
    features_df = load(spark, data_dir, "feature_rows")
    return scoring.score_latest_rows(
        features_df, model, new_workspace_path(spark, "inference")
    )
