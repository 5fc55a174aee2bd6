"""Queries that split the feature table by time and choose the spike threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.operators import splits, thresholds
from tickvol.sources.tables import load

LABELLED_COLUMNS = ("row_id", "split_name", "label", "tau")


def time_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/10/20 by time and label spikes at the training 95th percentile to avoid leakage."""
    return splits.temporal_split(load(spark, data_dir, "feature_rows")).rows.select(
        *LABELLED_COLUMNS
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by time, then swap boundary rows so that validation and test contain enough spikes."""
    temporal = splits.temporal_split(load(spark, data_dir, "feature_rows"))
    return splits.stratify_split(temporal).rows.select(*LABELLED_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's class counts under the temporal and stratified strategies."""
    temporal = splits.temporal_split(load(spark, data_dir, "feature_rows"))
    strategies = {
        "temporal": temporal,
        "stratified_temporal": splits.stratify_split(temporal),
    }
    return splits.class_balance(strategies)


def compare_label_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which training percentiles yield spikes to evaluate on in validation and test."""
    return thresholds.label_scenarios(load(spark, data_dir, "feature_rows"))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spike distribution across temporal splits, using whole-table thresholds."""
    return thresholds.threshold_sweep(load(spark, data_dir, "feature_rows"))


def split_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's time range, volatility and threshold to diagnose label imbalance."""
    return thresholds.split_analysis(load(spark, data_dir, "feature_rows"))


def spike_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volatility and spikes per minute to show which splits contain the bursts."""
    return thresholds.spike_timeline(
        splits.temporal_split(load(spark, data_dir, "feature_rows"))
    )


def target_percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List eight candidate spike thresholds and the number of rows at or above each."""
    return thresholds.percentile_table(load(spark, data_dir, "feature_rows"))


def approx_spike_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spike thresholds for every product and overall in a single pass."""
    return thresholds.estimate_thresholds(load(spark, data_dir, "feature_rows"))
