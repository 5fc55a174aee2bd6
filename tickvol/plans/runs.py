"""Queries on the training run registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs.registry import export_runs, write_evaluation_report
from tickvol.jobs.stores import LatestMetrics
from tickvol.operators import runs
from tickvol.session import new_workspace_path
from tickvol.sources.run_log import load_registry
from tickvol.sources.tables import load
from tickvol.streaming.replay import split_into_loads


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active runs with their key metrics, ranked by recency and by test performance."""
    return runs.leaderboard(load_registry(spark, data_dir))


def run_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest model beats the latest baseline, per experiment and metric."""
    return write_evaluation_report(
        load_registry(spark, data_dir), new_workspace_path(spark, "runs")
    )


def resolve_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source of each experiment's primary and rollback models."""
    local_models = load(spark, data_dir, "model_artifacts")
    return runs.serving_models(load_registry(spark, data_dir), local_models)


def upsert_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the metric history into a table of each run's latest values."""
    store = LatestMetrics(spark, new_workspace_path(spark, "latest-metrics"))
    for batch_df in split_into_loads(load(spark, data_dir, "run_metrics"), "logged_at"):
        store.merge(batch_df)
    return store.read()


def export_run_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export active runs to a file-based store and return the file count per run."""
    return export_runs(
        load_registry(spark, data_dir), new_workspace_path(spark, "run-store")
    )
