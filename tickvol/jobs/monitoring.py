"""Drift, data quality and live model quality reports, and retraining triggered by drift or age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, when

from tickvol.config import DEFAULTS, Config
from tickvol.frames import materialize, materialize_summary, create_local_df
from tickvol.functions.numeric import double
from tickvol.jobs.reports import collect_records, write_json_table, write_report
from tickvol.jobs.training import (
    fit_detector,
    new_run,
    run_params,
    train_model,
    tune_and_evaluate,
)
from tickvol.models.store import ModelStore, StoredModel
from tickvol.operators import drift
from tickvol.operators.predictions import labelled_scores, quality_changes
from tickvol.operators.profiles import column_profiles, window_extents
from tickvol.operators.ranking import to_metric_records, ranking_metrics
from tickvol.operators.runs import Registry, model_ages
from tickvol.operators.splits import split_by_strategy, temporal_split
from tickvol.sources.run_log import get_artifact_dir


def drift_report(
    df: DataFrame,
    output_dir: str,
    comparison: str = "train_test",
    config: Config = DEFAULTS,
) -> DataFrame:
    """Compute per-column drift scores; write them and the extents of both windows as JSON."""
    windowed = drift.with_windows(df, comparison, config)
    scores = materialize_summary(drift.drift_scores(windowed))
    extents = window_extents(windowed)
    write_report(
        df.sparkSession, output_dir, f"drift_{comparison}", collect_records(scores)
    )
    write_report(
        df.sparkSession, output_dir, f"windows_{comparison}", collect_records(extents)
    )
    return scores


def quality_report(
    df: DataFrame,
    output_dir: str,
    comparison: str = "train_test",
    config: Config = DEFAULTS,
) -> DataFrame:
    """Profile every column in both windows and overall; write the profile as JSON."""
    profile = materialize_summary(
        column_profiles(drift.with_windows(df, comparison, config))
    )
    write_report(
        df.sparkSession, output_dir, f"profile_{comparison}", collect_records(profile)
    )
    return profile


def output_drift_report(scored: DataFrame, output_dir: str) -> DataFrame:
    """Compare each model's test outputs with the reference model's; write a JSON line per model."""
    comparisons = materialize(
        drift.model_output_drift(scored.where("split_name = 'test'"))
    )
    write_json_table(comparisons, output_dir, "output_drift")
    return comparisons


def quality_alerts(
    predictions: DataFrame,
    ticks: DataFrame,
    models: DataFrame,
    output_dir: str,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Compare each model's hourly quality with the preceding day; write a JSON line per alert."""
    labelled = materialize(labelled_scores(predictions, ticks, models, config))
    hourly_quality = materialize(quality_changes(labelled))
    write_json_table(
        hourly_quality.where("alert").drop("alert"), output_dir, "quality_alerts"
    )
    return hourly_quality


def retrain_if_drifted(
    df: DataFrame, stored_model: StoredModel, output_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Retrain the stored model's type on train and validation if any column has severe drift.

    The new model is saved to ``<output_dir>/retrained``, leaving the stored model unchanged.
    Returns one row comparing the two models on the test set.
    """
    scores = drift_report(df, output_dir, config=config)
    max_drift, should_retrain = scores.agg(
        F.max("drift_score"), bool_or("retrain")
    ).first()
    split = temporal_split(df, config)
    scored_test = split.part("test").withColumn(
        "score", stored_model.detector.probability()
    )
    stored_pr_auc = ranking_metrics(scored_test, []).first().pr_auc

    fit_splits, trained = ("train", "val"), None
    if should_retrain:
        trained = train_model(
            split, stored_model.name, f"{output_dir}/retrained", config, fit_splits
        )
    n_fitted = (
        sum(trained.metrics(name).n_rows for name in fit_splits) if trained else 0
    )
    new_pr_auc = trained.metrics("test").pr_auc if trained else None
    return create_local_df(
        df.sparkSession,
        [(max_drift, trained is not None, stored_pr_auc, n_fitted, new_pr_auc)],
        "max_drift_score double, retrained boolean, stored_pr_auc double, n_fitted bigint, "
        "new_pr_auc double",
    )


def retrain_if_stale(
    registry: Registry, df: DataFrame, output_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report model ages per experiment and retrain model types that are stale in any experiment.

    Each type is trained once. Every experiment in which it was stale gets a run in
    ``<output_dir>/registry``. These runs share the new model artifact, which is stored alongside
    those of earlier runs. A type is skipped if the training data is missing a class.
    """
    spark = df.sparkSession
    registry_dir = f"{output_dir}/registry"
    ages = materialize(model_ages(registry, config))
    stale_models = ages.where("due")
    (stale_types,) = stale_models.agg(collect_set("model_type")).first()
    # Train the configured type last so that its run is the one selected for serving.
    model_types = sorted(stale_types, key=lambda name: name == config.model_type)
    split = split_by_strategy(df, config) if model_types else None
    new_pr_auc = double(None)
    for model_type in model_types:
        run = new_run(model_type, config)
        is_type = col("model_type") == model_type
        if detector := fit_detector(model_type, split.part("train"), config):
            trained = tune_and_evaluate(
                StoredModel(model_type, detector, split.tau), split
            )
            ModelStore(spark, get_artifact_dir(registry_dir, run.run_id)).save(
                trained.model
            )
            params = run_params(trained.model)
            metrics = to_metric_records(trained.report, [])
            run.record_in_each(
                stale_models.where(is_type), registry_dir, params, metrics
            )
            test_pr_auc = double(trained.metrics("test").pr_auc)
            new_pr_auc = when(col("due") & is_type, test_pr_auc).otherwise(new_pr_auc)
    n_train = split.part("train").count() if model_types else 0
    return ages.drop("experiment_name").withColumns(
        {
            "retrained": new_pr_auc.isNotNull(),
            "n_train": when(new_pr_auc.isNotNull(), n_train)
            .otherwise(0)
            .cast("bigint"),
            "new_pr_auc": new_pr_auc,
        }
    )
