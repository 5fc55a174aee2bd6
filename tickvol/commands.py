"""CLI commands that run jobs on the given paths. Each docstring is the command's help text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickvol.config import Config
from tickvol.errors import JobError
from tickvol.frames import materialize_summary
from tickvol.jobs import evaluation, feed, monitoring, scoring, search, training
from tickvol.jobs import registry as registry_jobs
from tickvol.jobs.incremental import IncrementalTrainingSet
from tickvol.jobs.stores import FeatureStore, LatestMetrics
from tickvol.models.store import ModelStore
from tickvol.operators.feed import sample_topic
from tickvol.operators.predictions import inspect_messages
from tickvol.operators.ranking import DEFAULT_THRESHOLD
from tickvol.operators.runs import SERVING_VARIANTS
from tickvol.operators.splits import split_by_strategy, split_periods, temporal_split
from tickvol.plans import named_queries
from tickvol.sources import feature_files
from tickvol.sources.run_log import load_registry
from tickvol.sources.tables import read_features, read_table, save, read_table_stream
from tickvol.sources.topics import (
    Topic,
    to_prediction_log,
    decode_predictions,
    open_topic,
)
from tickvol.streaming.alerts import SpikeAlertJob
from tickvol.streaming.feed import FeaturizationJob, FeedHealthJob, IngestionJob
from tickvol.streaming.job import StreamJob
from tickvol.streaming.monitors import FeatureDriftJob, InstanceStatusJob, SloWindowJob
from tickvol.streaming.outcomes import PredictionOutcomeJob, side_by_side
from tickvol.streaming.scoring import LivePipelineJob, PredictionJob
from tickvol.streaming.ticks import RollingFeatureJob, TickDeduplicationJob

MAX_DISPLAY_ROWS = 20
COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a directory of tables, then show and optionally save the result."""
    queries = named_queries()
    if name not in queries:
        raise JobError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    _show(save(result_df, output, name) if output else result_df)


@command
def check_topic(spark: SparkSession, source: str, minimum: int = 10) -> None:
    """Show a topic's first messages and any predictions among them; fail on too few messages."""
    records_df = open_topic(spark, source).read()
    sample_df = materialize_summary(sample_topic(records_df, minimum))
    _show(sample_df)
    predictions_df = decode_predictions(
        records_df.join(sample_df, "message_id", "semi")
    )
    if not (
        predictions_df := materialize_summary(
            predictions_df.dropna(subset="prediction")
        )
    ).isEmpty():
        _show(
            predictions_df.select(
                "feature_ts", "product_id", "prediction", "score", "model_type"
            )
        )
    _require_messages(sample_df, minimum)


@command
def inspect_predictions(
    spark: SparkSession, source: str, minimum: int = 10, output: str | None = None
) -> None:
    """Show and optionally save a topic's predictions and their inputs; fail on too few messages."""
    messages_df = inspect_messages(
        to_prediction_log(open_topic(spark, source).read()), minimum
    )
    if output:
        messages_df = save(messages_df, output, "inspected_predictions")
    preview_df = materialize_summary(
        messages_df.orderBy("prediction_id").limit(MAX_DISPLAY_ROWS)
    )
    _show(preview_df)
    _require_messages(preview_df, minimum)


@command
def quarantine(spark: SparkSession, source: str, output: str) -> None:
    """Parse a topic into a tick table and a quarantine table of invalid messages."""
    feed.parse_and_quarantine_messages(open_topic(spark, source).read(), output)


@command
def replay(
    spark: SparkSession, paths: Sequence[str], output: str, config: Config
) -> None:
    """Rebuild the feature table from raw NDJSON files; fail if they yield no features."""
    feed.replay_archive(spark, paths, output, config, allow_empty=False)


@command
def import_features(spark: SparkSession, paths: Sequence[str], output: str) -> None:
    """Import feature files with legacy schemas into a single table."""
    feature_files.import_feature_files(spark, paths, output)


@command
def update_features(
    spark: SparkSession, ticks: str, output: str, config: Config
) -> None:
    """Incrementally update the stored training set for days with new ticks."""
    store = IncrementalTrainingSet(spark, output, config)
    store.merge_daily_loads(read_table(spark, ticks, "ticks"))


@command
def merge_features(spark: SparkSession, features: str, output: str) -> None:
    """Upsert rows into the feature store, keyed by product and timestamp."""
    FeatureStore(spark, output).merge(read_features(spark, features))


@command
def train(
    spark: SparkSession,
    features: str,
    output: str,
    config: Config,
    model_type: str | None = None,
    calibrate: bool | None = None,
) -> None:
    """Train, evaluate and save the baseline and the configured model."""
    config = _apply_overrides(config, model_type=model_type, use_calibrated=calibrate)
    split = split_by_strategy(read_features(spark, features), config)
    comparison_df = training.compare_variants(
        split, output, config, ("baseline", config.model_name)
    )
    _show_trained(comparison_df, config)


@command
def train_from_ticks(
    spark: SparkSession, ticks: str, output: str, config: Config
) -> None:
    """Build the feature table from ticks, then train the baseline and the configured model."""
    ticks_df = read_table(spark, ticks, "ticks")
    _show_trained(training.train_from_ticks(ticks_df, output, config), config)


@command
def compare_variants(
    spark: SparkSession, features: str, output: str, config: Config
) -> None:
    """Train the logistic, boosted and calibrated models on one split and compare them."""
    split = split_by_strategy(read_features(spark, features), config)
    _show(training.compare_variants(split, output, config))


@command
def tune(spark: SparkSession, features: str, output: str, config: Config) -> None:
    """Grid-search boosted tree hyperparameters and save the best model by validation score."""
    split = split_by_strategy(read_features(spark, features), config)
    scored_df = search.search_boosted(split, output, config)
    if scored_df.isEmpty():
        raise JobError(
            "the search needs both classes in train and some validation rows"
        )
    candidates_df = scored_df.drop("row_id", "label", "probability").distinct()
    _show(candidates_df.orderBy("val_pr_auc", "chosen", ascending=False))


@command
def infer(
    spark: SparkSession,
    features: str,
    models: str,
    model: str,
    config: Config,
    output: str = ".",
) -> None:
    """Score the latest feature rows and write the results to the <model>_predictions directory."""
    stored_model = ModelStore(spark, models).load(model)
    scoring.score_latest_rows(
        read_features(spark, features), stored_model, output, config
    )


@command
def score_requests(
    spark: SparkSession, requests: str, models: str, output: str
) -> None:
    """Validate and score logged API requests."""
    requests_df = read_table(spark, requests, "api_requests")
    scoring.score_requests(requests_df, ModelStore(spark, models), output)


@command
def compare_models(
    spark: SparkSession, features: str, models: str, output: str, config: Config
) -> None:
    """Evaluate every stored model on the test split; fail if none can be loaded."""
    stored_models = evaluation.load_available_models(ModelStore(spark, models))
    if not stored_models:
        raise JobError(f"no model could be loaded from {models}")
    split = temporal_split(read_features(spark, features), config)
    _show(evaluation.compare_stored_models(split, stored_models, output))


@command
def diagnose(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    config: Config,
    model: str = "logistic",
) -> None:
    """Show a model's score distribution and the potential gain from threshold tuning."""
    stored_model = ModelStore(spark, models).load(model)
    split = temporal_split(read_features(spark, features), config)
    _show(evaluation.diagnose(split, stored_model, output))


@command
def drift(
    spark: SparkSession,
    features: str,
    output: str,
    config: Config,
    comparison: str = "train_test",
    train_test_split: float | None = None,
    validation_split: float | None = None,
) -> None:
    """Write drift and data quality reports comparing two windows."""
    config = _apply_overrides(
        config, train_test_split=train_test_split, validation_split=validation_split
    )
    features_df = read_features(spark, features)
    monitoring.quality_report(features_df, output, comparison, config)
    _show(monitoring.drift_report(features_df, output, comparison, config))


@command
def retrain(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    config: Config,
    model: str = "logistic",
) -> None:
    """Retrain a stored model if the data has drifted, and compare the old and new models."""
    stored_model = ModelStore(spark, models).load(model)
    _show(
        monitoring.retrain_if_drifted(
            read_features(spark, features), stored_model, output, config
        )
    )


@command
def retrain_aged(
    spark: SparkSession, registry: str, features: str, output: str, config: Config
) -> None:
    """Retrain registered models that exceed the maximum age, and record the new runs."""
    runs = load_registry(spark, registry)
    features_df = read_features(spark, features)
    _show(monitoring.retrain_if_stale(runs, features_df, output, config))


@command
def quality_alerts(
    spark: SparkSession,
    predictions: str,
    ticks: str,
    models: str,
    output: str,
    config: Config,
) -> None:
    """Record hours in which model performance fell more than 10 percent below the preceding day."""
    input_dfs = read_table(spark, predictions, "prediction_log"), read_table(
        spark, ticks, "ticks"
    )
    thresholds = evaluation.spike_thresholds(spark, ModelStore(spark, models))
    _show(
        monitoring.quality_alerts(*input_dfs, thresholds, output, config).where("alert")
    )


@command
def run_report(
    spark: SparkSession, registry: str, output: str, experiment: str | None = None
) -> None:
    """Compare each experiment's latest baseline with its latest ML model."""
    runs = load_registry(spark, registry).of_experiment(experiment)
    _show(registry_jobs.write_evaluation_report(runs, output))


@command
def export_runs(
    spark: SparkSession, registry: str, store: str, experiment: str | None = None
) -> None:
    """Export the run tables to a file store with one directory per run."""
    runs = load_registry(spark, registry).of_experiment(experiment)
    _show(registry_jobs.export_runs(runs, store))


@command
def import_runs(spark: SparkSession, store: str, output: str) -> None:
    """Import runs from a file store into parameter, tag and metric tables."""
    registry_jobs.import_runs(spark, store, output)


@command
def merge_metrics(spark: SparkSession, metrics: str, output: str) -> None:
    """Merge metric history into a table of each run's latest values."""
    LatestMetrics(spark, output).merge(read_table(spark, metrics, "run_metrics"))


@command
def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    config: Config,
    raw_topic: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream: add keys and timestamps to market data messages, then publish and archive them."""
    job = IngestionJob(
        spark, output, _open_optional_topic(spark, raw_topic or config.raw_topic)
    )
    _run(job, _open_stream(job, source, config), interval)


@command
def featurize(
    spark: SparkSession,
    output: str,
    config: Config,
    source: str | None = None,
    feature_topic: str | None = None,
    interval: str | None = None,
    final: bool = False,
) -> None:
    """Stream: compute features and targets from raw messages, then save and publish them."""
    job = FeaturizationJob(
        spark,
        output,
        config,
        _open_optional_topic(spark, feature_topic or config.feature_topic),
    )
    _run(job, _open_stream(job, source or config.raw_topic, config), interval, final)


@command
def predict(
    spark: SparkSession,
    models: str,
    output: str,
    config: Config,
    source: str | None = None,
    registry: str | None = None,
    variant: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    prediction_topic: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream: score feature messages with the registered or local model."""
    config = _apply_overrides(config, model_type=SERVING_VARIANTS.get(variant))
    model = scoring.load_serving_model(
        spark, ModelStore(spark, models), registry, config
    )
    topic = _open_optional_topic(spark, prediction_topic or config.prediction_topic)
    job = PredictionJob(spark, output, model, threshold, topic)
    _run(job, _open_stream(job, source or config.feature_topic, config), interval)


@command
def live(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    config: Config,
    registry: str | None = None,
    variant: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
    final: bool = False,
) -> None:
    """Stream: run the end-to-end pipeline from raw feed to published predictions in one job."""
    config = _apply_overrides(config, model_type=SERVING_VARIANTS.get(variant))
    model = scoring.load_serving_model(
        spark, ModelStore(spark, models), registry, config
    )
    topics = _open_optional_topic(spark, config.feature_topic), _open_optional_topic(
        spark, config.prediction_topic
    )
    job = LivePipelineJob(spark, output, model, config, threshold, *topics)
    _run(job, _open_stream(job, source, config), interval, final)


@command
def roll_features(
    spark: SparkSession,
    ticks: str,
    output: str,
    config: Config,
    interval: str | None = None,
    final: bool = False,
) -> None:
    """Stream: compute rolling features as tick files arrive in a directory."""
    job = RollingFeatureJob(spark, output, config)
    _run(job, read_table_stream(spark, ticks, "ticks"), interval, final)


@command
def dedupe(
    spark: SparkSession,
    ticks: str,
    output: str,
    config: Config,
    interval: str | None = None,
) -> None:
    """Stream: deduplicate ticks and drop late arrivals."""
    _run(
        TickDeduplicationJob(spark, output, config),
        read_table_stream(spark, ticks, "ticks"),
        interval,
    )


@command
def watch_outcomes(
    spark: SparkSession,
    predictions: str,
    ticks: str,
    models: str,
    output: str,
    config: Config,
    interval: str | None = None,
    final: bool = False,
) -> None:
    """Stream: evaluate each prediction against subsequent ticks."""
    combined_df = side_by_side(
        read_table_stream(spark, predictions, "prediction_log"),
        read_table_stream(spark, ticks, "ticks"),
    )
    thresholds = evaluation.spike_thresholds(spark, ModelStore(spark, models))
    _run(
        PredictionOutcomeJob(spark, output, thresholds, config),
        combined_df,
        interval,
        final,
    )


@command
def watch_spikes(
    spark: SparkSession,
    output: str,
    config: Config,
    source: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream: maintain a table of risk alerts from a prediction topic."""
    job = SpikeAlertJob(spark, output, config)
    _run(
        job,
        to_prediction_log(_open_stream(job, source or config.prediction_topic, config)),
        interval,
    )


@command
def watch_feed(
    spark: SparkSession,
    source: str,
    output: str,
    config: Config,
    interval: str | None = None,
) -> None:
    """Stream: count the feed's messages, ticks, invalid messages and late ticks per minute."""
    job = FeedHealthJob(spark, output, config)
    _run(job, _open_stream(job, source, config), interval)


@command
def watch_slo(
    spark: SparkSession,
    requests: str,
    output: str,
    config: Config,
    interval: str | None = None,
) -> None:
    """Stream: track the rolling error rate and P95 latency."""
    requests_df = read_table_stream(
        spark, requests, "api_requests", config.max_batch_bytes
    )
    _run(SloWindowJob(spark, output), requests_df, interval)


@command
def watch_instances(
    spark: SparkSession,
    requests: str,
    output: str,
    config: Config,
    interval: str | None = None,
) -> None:
    """Stream: track each instance's model version and last successful request."""
    requests_df = read_table_stream(
        spark, requests, "api_requests", config.max_batch_bytes
    )
    _run(InstanceStatusJob(spark, output), requests_df, interval)


@command
def watch_drift(
    spark: SparkSession,
    predictions: str,
    features: str,
    output: str,
    config: Config,
    interval: str | None = None,
) -> None:
    """Stream: monitor hourly feature drift against the training distribution."""
    features_df = read_features(spark, features)
    job = FeatureDriftJob(
        spark, output, features_df.where(split_periods(features_df, config)["train"])
    )
    _run(
        job,
        read_table_stream(spark, predictions, "prediction_log", config.max_batch_bytes),
        interval,
    )


def _run(
    job: StreamJob, stream_df: DataFrame, interval: str | None, final: bool = False
) -> None:
    job.run(stream_df, interval)
    if final:
        job.finish()
    for name, total in sorted(job.totals().items()):
        print(f"{name}: {total:.0f}")


def _open_stream(job: StreamJob, address: str | None, config: Config) -> DataFrame:
    if not address:
        raise JobError("name the topic to read with --source or in the configuration")
    return open_topic(job.spark, address).stream(job.batch_limit(config), job.output)


def _open_optional_topic(spark: SparkSession, address: str | None) -> Topic | None:
    return open_topic(spark, address) if address else None


def _apply_overrides(config: Config, **options: object) -> Config:
    return replace(
        config, **{name: value for name, value in options.items() if value is not None}
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _require_messages(sample_df: DataFrame, minimum: int) -> None:
    total = next((row.total_messages for row in sample_df.take(1)), 0)
    if total < minimum:
        raise JobError(f"the topic holds {total} messages, fewer than {minimum}")


def _show_trained(comparison: DataFrame, config: Config) -> None:
    _show(comparison)
    if comparison.where(comparison.model_name == config.model_name).isEmpty():
        raise JobError(f"the model {config.model_name!r} could not be trained")
