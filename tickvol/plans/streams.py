"""Queries that replay a recorded table through a streaming job and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.frames import spread
from tickvol.jobs.scoring import load_serving_model
from tickvol.models.store import ModelStore
from tickvol.operators.splits import split_periods
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load
from tickvol.sources.topics import feature_records
from tickvol.streaming.alerts import SpikeAlertJob
from tickvol.streaming.feed import FeaturizationJob, FeedHealthJob, IngestionJob
from tickvol.streaming.job import StreamJob
from tickvol.streaming.monitors import FeatureDriftJob, InstanceStatusJob, SloWindowJob
from tickvol.streaming.outcomes import PredictionOutcomeJob, side_by_side
from tickvol.streaming.replay import (
    replay_as_stream,
    run_to_completion,
    split_into_loads,
    replay,
)
from tickvol.streaming.scoring import LivePipelineJob, PredictionJob
from tickvol.streaming.ticks import RollingFeatureJob, TickDeduplicationJob


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop control frames, then key, timestamp, publish and archive the remaining messages."""
    job = IngestionJob(spark, new_workspace_path(spark, "ingestion"))
    return _replay_feed(job, data_dir)


def featurize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and publish a training set from the feed, including late-arriving messages."""
    job = FeaturizationJob(spark, new_workspace_path(spark, "featurization"))
    return _replay_feed(job, data_dir)


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of feature messages with the stored boosted model and publish the results."""
    model = load_serving_model(spark, ModelStore.among_tables(spark, data_dir))
    job = PredictionJob(spark, new_workspace_path(spark, "prediction"), model)
    features_df = spread(load(spark, data_dir, "feature_rows"))
    return replay(job, features_df, "row_id", feature_records).drop("features")


def feed_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline end to end, from raw messages to spike predictions."""
    model = load_serving_model(spark, ModelStore.among_tables(spark, data_dir))
    job = LivePipelineJob(spark, new_workspace_path(spark, "live"), model)
    return _replay_feed(job, data_dir).selectExpr(
        "row_id AS message_id",
        *(
            "product_id",
            "feature_ts",
            "features.rolling_std_returns",
            "score",
            "prediction",
        ),
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features on ticks that arrive up to ten seconds out of order."""
    job = RollingFeatureJob(spark, new_workspace_path(spark, "rolling-features"))
    return replay(job, load(spark, data_dir, "ticks"), "received_at").drop(
        "sequence_num"
    )


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream and drop late arrivals."""
    job = TickDeduplicationJob(spark, new_workspace_path(spark, "deduplication"))
    return replay(job, load(spark, data_dir, "ticks"), "received_at")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, ticks, errors and late ticks per minute in the feed stream."""
    job = FeedHealthJob(spark, new_workspace_path(spark, "feed-health"))
    return _replay_feed(job, data_dir)


def stream_slo_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the request stream's error ratio and P95 latency in five-minute sliding windows."""
    job = SloWindowJob(spark, new_workspace_path(spark, "slo-windows"))
    return replay(job, load(spark, data_dir, "api_requests"), "request_id")


def stream_instance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each instance's model version and the time since its last successful request."""
    job = InstanceStatusJob(spark, new_workspace_path(spark, "instance-status"))
    return replay(job, load(spark, data_dir, "api_requests"), "request_id")


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prediction and tick streams to evaluate each prediction after its one-minute horizon."""
    output_dir = new_workspace_path(spark, "outcomes")
    job = PredictionOutcomeJob(
        spark, output_dir, load(spark, data_dir, "model_artifacts")
    )
    predictions, ticks = (
        replay_as_stream(
            split_into_loads(load(spark, data_dir, table), arrival_col),
            f"{output_dir}/input/{table}",
        )
        for table, arrival_col in (("prediction_log", "ts"), ("ticks", "received_at"))
    )
    return run_to_completion(job, map(side_by_side, predictions, ticks))


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly feature drift in live predictions against the training distribution."""
    features_df = load(spark, data_dir, "feature_rows")
    train_df = features_df.where(split_periods(features_df)["train"])
    job = FeatureDriftJob(spark, new_workspace_path(spark, "feature-drift"), train_df)
    return replay(job, load(spark, data_dir, "prediction_log"), "prediction_id")


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one risk alert per product and contiguous period of predicted volatility."""
    job = SpikeAlertJob(spark, new_workspace_path(spark, "spike-alerts"))
    return replay(job, load(spark, data_dir, "prediction_log").drop("features"), "ts")


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the feed with enough files per batch to parallelise parsing across all cores."""
    return replay(
        job, load(job.spark, data_dir, "feed_messages"), "received_at", spread
    )
