"""Hyperparameter search for the boosted detector on the validation split."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode

from tickvol.config import DEFAULTS, Config
from tickvol.frames import materialize, materialize_summary, create_local_df, spread
from tickvol.jobs import training
from tickvol.models.boosting import BoostingSettings, fit_boosted_grid
from tickvol.models.store import StoredModel
from tickvol.operators import ranking
from tickvol.operators.splits import Split

SEARCH_RESULT_SCHEMA = (
    "max_depth int, learning_rate double, row_id bigint, label int, probability double, "
    "val_pr_auc double, chosen boolean"
)
# Metrics that are equal when rounded to this many decimals count as a tie.
METRIC_DECIMALS = 9


def search_boosted(split: Split, output: str, config: Config = DEFAULTS) -> DataFrame:
    """Grid search the configured depths and learning rates, and publish the best model.

    Selects the highest validation average precision, breaking ties by lowest depth and then lowest
    learning rate. Each candidate is recorded as a run. Only the best is saved and evaluated on the
    test split. Its run is the latest, so it becomes the serving model.

    Returns each candidate's probability for each validation row. If the training split lacks a
    class or the validation split is empty, the result is empty and nothing is saved.
    """
    spark = split.source.sparkSession
    val_df = split.part("val")
    grid = [
        BoostingSettings(
            max_depth=depth, learning_rate=float(rate), seed=config.random_seed
        )
        for depth, rate in sorted(
            {*product(config.search_depths, config.search_learning_rates)}
        )
    ]
    detectors = (
        []
        if val_df.isEmpty()
        else fit_boosted_grid(split.part("train"), grid, split.id_column)
    )
    if not detectors:
        return create_local_df(spark, [], SEARCH_RESULT_SCHEMA)

    scores = posexplode(array(*(detector.probability() for detector in detectors)))
    scored_df = materialize(
        spread(val_df).select(
            split.id_column, "split_name", "label", scores.alias("number", "score")
        )
    )
    metrics_df = materialize_summary(
        ranking.ranking_metrics(scored_df, ["number", "split_name"])
    )
    pr_aucs = [
        pr_auc for _, pr_auc in sorted(metrics_df.select("number", "pr_auc").collect())
    ]
    best_idx = max(
        range(len(grid)), key=lambda idx: round(pr_aucs[idx], METRIC_DECIMALS)
    )

    models = [StoredModel("boosted", detector, split.tau) for detector in detectors]
    run = None
    for idx, (model, settings) in enumerate(zip(models, grid)):
        if idx != best_idx:
            run = training.new_run(model.name, config, after=run)
            metrics = ranking.to_metric_records(
                metrics_df.where(col("number") == idx), []
            )
            run.record(
                f"{output}/registry", training.run_params(model, settings), metrics
            )
    run = training.new_run("boosted", config, after=run)
    training.publish(models[best_idx], split, output, run, grid[best_idx])

    def get_candidate_value(values: list) -> Column:
        return get(lit(values), "number")

    return scored_df.select(
        get_candidate_value([settings.max_depth for settings in grid]).alias(
            "max_depth"
        ),
        get_candidate_value([settings.learning_rate for settings in grid]).alias(
            "learning_rate"
        ),
        col(split.id_column).alias("row_id"),
        "label",
        col("score").alias("probability"),
        get_candidate_value(pr_aucs).alias("val_pr_auc"),
        (col("number") == best_idx).alias("chosen"),
    )
