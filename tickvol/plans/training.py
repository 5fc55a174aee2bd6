"""Queries that train detectors on the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickvol.config import Config
from tickvol.frames import create_local_df
from tickvol.jobs import backtests, monitoring, search, training
from tickvol.operators.ranking import CONFUSION_COLUMNS
from tickvol.operators.splits import split_by_strategy, temporal_split
from tickvol.session import new_workspace_path
from tickvol.sources.run_log import load_registry
from tickvol.sources.tables import load

# Use a lower threshold on a strictly temporal split instead of swapping rows between splits.
TEMPORAL_P90_CONFIG = Config(
    threshold_percentile=90, split_strategy="temporal", model_type="logistic"
)
SCORED_ROWS_SCHEMA = (
    "row_id bigint, split_name string, label int, probability double, threshold double, "
    "prediction int"
)


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the z-score baseline and evaluate it on the validation and test splits."""
    rows = []
    if trained := _train(spark, data_dir, "baseline"):
        detector = trained.model.detector
        parameters = (
            trained.model.tau,
            detector.mean,
            detector.std,
            detector.threshold,
        )
        rows = [
            (
                metrics.split_name,
                *parameters,
                *(metrics[name] for name in training.METRICS),
            )
            for metrics in trained.report.where("split_name != 'train'").collect()
        ]
    schema = (
        "split_name string, tau double, z_mean double, z_std double, z_threshold double"
    )
    return create_local_df(spark, rows, f"{schema}, {training.METRIC_SCHEMA}")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic detector and score every row at its tuned threshold."""
    return _train_and_score(spark, data_dir, "logistic")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree detector and score every row at its tuned threshold."""
    return _train_and_score(spark, data_dir, "boosted")


def train_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree detector with three-fold probability calibration."""
    return _train_and_score(spark, data_dir, "boosted_calibrated")


def train_calibrated_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic detector with calibration to correct the bias from class weighting."""
    return _train_and_score(spark, data_dir, "logistic_calibrated")


def compare_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic, boosted and calibrated detectors and compare them on one test split."""
    split = split_by_strategy(load(spark, data_dir, "feature_rows"))
    return training.compare_variants(split, new_workspace_path(spark, "variants")).drop(
        "tau", "n_train"
    )


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two depths and two learning rates, saving the best model by validation score."""
    split = split_by_strategy(load(spark, data_dir, "feature_rows"))
    return search.search_boosted(split, new_workspace_path(spark, "search"))


def retrain_on_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain registered models once they are 30 days old and register the new runs."""
    registry = load_registry(spark, data_dir)
    features_df = load(spark, data_dir, "feature_rows")
    return monitoring.retrain_if_stale(
        registry, features_df, new_workspace_path(spark, "retraining")
    )


def ticks_to_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate baseline and logistic models on ticks, labelling the top 10% as spikes."""
    ticks_df = load(spark, data_dir, "ticks")
    output_dir = new_workspace_path(spark, "training")
    return training.train_from_ticks(ticks_df, output_dir, TEMPORAL_P90_CONFIG).drop(
        *CONFUSION_COLUMNS
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model to convergence and rank the features by coefficient magnitude."""
    train_df = temporal_split(load(spark, data_dir, "feature_rows")).part("train")
    return training.logistic_coefficients(
        train_df, new_workspace_path(spark, "coefficients")
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted detector and rank the features by their share of total split gain."""
    train_df = split_by_strategy(load(spark, data_dir, "feature_rows")).part("train")
    return training.boosted_importances(train_df)


def rolling_origin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and evaluate the z-score baseline at five time cutoffs to assess its stability."""
    return backtests.backtest_baseline(load(spark, data_dir, "feature_rows"))


def rolling_origin_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic detector at five cutoffs and score each following period out of sample."""
    features_df = load(spark, data_dir, "feature_rows")
    return backtests.backtest_logistic(
        features_df, new_workspace_path(spark, "backtest")
    )


def _train(
    spark: SparkSession, data_dir: str, model_name: str
) -> training.TrainedModel | None:
    split = split_by_strategy(load(spark, data_dir, "feature_rows"))
    return training.train_model(
        split, model_name, new_workspace_path(spark, "training")
    )


def _train_and_score(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    empty_df = create_local_df(spark, [], SCORED_ROWS_SCHEMA)
    trained = _train(spark, data_dir, model_name)
    if trained is None:
        return empty_df
    threshold = lit(trained.model.decision_threshold)
    return trained.scored.withColumn("threshold", threshold).select(*empty_df.columns)
