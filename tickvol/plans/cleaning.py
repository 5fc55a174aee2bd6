"""Queries that clean ticks and feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs.stores import FeatureStore
from tickvol.operators import cleaning
from tickvol.schemas import FEATURES
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load
from tickvol.streaming.replay import split_into_loads


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks, keeping the first received copy and counting occurrences."""
    return cleaning.dedupe_ticks(load(spark, data_dir, "ticks"))


def forward_fill_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing quotes and quantities per product, with a one-minute lookback."""
    return cleaning.forward_fill_quotes(load(spark, data_dir, "ticks"))


def fill_tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample midprices to one-second intervals, filling gaps of up to a minute."""
    return cleaning.fill_tick_gaps(load(spark, data_dir, "ticks"))


def tick_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's tick gaps longer than a minute, which suggest dropped connections."""
    return cleaning.find_long_gaps(load(spark, data_dir, "ticks"))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each feature at its 99.9th percentile so that outliers cannot dominate training."""
    capped_df = cleaning.cap_outliers(load(spark, data_dir, "feature_rows"))
    return capped_df.select("row_id", *FEATURES, "n_capped")


def upsert_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feature rows in batches into a table keyed by product and timestamp."""
    store = FeatureStore(spark, new_workspace_path(spark, "feature-store"))
    for batch_df in split_into_loads(load(spark, data_dir, "feature_rows"), "row_id"):
        store.merge(batch_df)
    return store.read()
