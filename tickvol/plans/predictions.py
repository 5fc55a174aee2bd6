"""Queries on the predictions published by live models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.frames import materialize
from tickvol.jobs.monitoring import quality_alerts
from tickvol.models.store import ModelStore
from tickvol.operators import predictions
from tickvol.operators.bursts import find_bursts, with_warnings
from tickvol.operators.features import rolling_features
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load

OUTCOME_TABLES = ("prediction_log", "ticks", "model_artifacts")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted spike rate and feature completeness per model and product."""
    return predictions.summarize_predictions(load(spark, data_dir, "prediction_log"))


def prediction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly tick-to-prediction latency against the 2 s and 60 s limits."""
    return predictions.prediction_delays(load(spark, data_dir, "prediction_log"))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each prediction against the realized volatility of the following minute."""
    return predictions.outcomes(
        *(load(spark, data_dir, name) for name in OUTCOME_TABLES)
    )


def live_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly precision, recall and ranking metrics for the deployed models."""
    return predictions.hourly_quality(
        *(load(spark, data_dir, name) for name in OUTCOME_TABLES)
    )


def latest_prediction_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tick to the latest prediction available at that time (as-of join)."""
    ticks_df, predictions_df = (
        load(spark, data_dir, name) for name in ("ticks", "prediction_log")
    )
    return predictions.join_latest_predictions(ticks_df, predictions_df)


def live_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a model's hourly ranking quality drops over 10% versus the previous 24 hours."""
    tables = (load(spark, data_dir, name) for name in OUTCOME_TABLES)
    return quality_alerts(*tables, new_workspace_path(spark, "quality-alerts"))


def spike_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volatility bursts and report whether each was predicted, and with what lead time."""
    tau = ModelStore.among_tables(spark, data_dir).load("boosted").tau
    bursts_df = find_bursts(rolling_features(load(spark, data_dir, "ticks")), tau)
    return with_warnings(
        materialize(bursts_df), load(spark, data_dir, "prediction_log")
    )


def inspect_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List published predictions with their features, and flag whether all predictions are equal."""
    return predictions.inspect_messages(load(spark, data_dir, "prediction_log"))
