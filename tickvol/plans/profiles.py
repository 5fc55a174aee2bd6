"""Profiling queries for the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs.monitoring import quality_report
from tickvol.operators import profiles
from tickvol.operators.splits import temporal_split
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the table's time range and target distribution in one row."""
    return profiles.target_summary(load(spark, data_dir, "feature_rows"))


def target_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of the target for each row."""
    return profiles.target_ecdf(load(spark, data_dir, "feature_rows"))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin density histograms to compare the target across temporal splits."""
    return profiles.target_histogram(load(spark, data_dir, "feature_rows"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the features, target and spike label."""
    return profiles.correlations(load(spark, data_dir, "feature_rows"))


def feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's drift and its association with the label in the test split."""
    return profiles.feature_diagnostics(
        temporal_split(load(spark, data_dir, "feature_rows"))
    )


def data_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values and range, overall and for the train and test splits."""
    return quality_report(
        load(spark, data_dir, "feature_rows"), new_workspace_path(spark, "profile")
    )
