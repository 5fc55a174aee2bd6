"""Queries that compute features and targets from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.frames import materialize
from tickvol.jobs.incremental import IncrementalTrainingSet
from tickvol.operators import features, profiles, thresholds
from tickvol.schemas import TARGET
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load
from tickvol.streaming.ticks import is_late


def quote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute midprice, log return, relative spread and book imbalance for every tick."""
    return features.quote_metrics(load(spark, data_dir, "ticks")).drop("sequence_num")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven model features over each tick's trailing one-minute window."""
    return features.rolling_features(load(spark, data_dir, "ticks")).drop(
        "sequence_num"
    )


def forward_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set of model features and one-minute forward volatility."""
    ticks_df = load(spark, data_dir, "ticks")
    return features.with_label_complete(features.training_set(ticks_df), ticks_df).drop(
        "sequence_num"
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from daily loads, recomputing only rows affected by late ticks."""
    store = IncrementalTrainingSet(spark, new_workspace_path(spark, "training-set"))
    store.merge_daily_loads(load(spark, data_dir, "ticks"))
    return store.read().drop("sequence_num")


def live_replay_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows with training-serving skew caused by live scoring dropping late ticks."""
    ticks_df = load(spark, data_dir, "ticks")
    live_df = features.rolling_features(ticks_df.where(~is_late()))
    return profiles.compare_feature_tables(live_df, features.rolling_features(ticks_df))


def product_spike_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each product's forward volatility is in the top 5% across all products."""
    targets_df = features.targets(load(spark, data_dir, "ticks")).select(
        "product_id", TARGET
    )
    return thresholds.spike_rates(materialize(targets_df))
