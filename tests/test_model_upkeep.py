"""Tests for hyperparameter search and stale model retraining. All runs are synthetic."""

from pathlib import Path

import pytest

from tests import brute_force
from tests.builders import random_feature_rows, table
from tests.comparison import assert_same_rows
from tickvol.config import Config
from tickvol.jobs.monitoring import retrain_if_stale
from tickvol.jobs.scoring import load_serving_model
from tickvol.jobs.search import search_boosted
from tickvol.models.boosting import (
    BoostingSettings,
    fit_boosted_grid,
    fit_boosted_trees,
)
from tickvol.models.store import ModelStore
from tickvol.operators.runs import MILLISECONDS_PER_DAY
from tickvol.operators.splits import split_by_strategy
from tickvol.sources.run_log import load_registry
from tickvol.sources.tables import table_path

CONFIG = Config(threshold_percentile=80, split_strategy="temporal")
ROWS = random_feature_rows(seed=11)
MONTH_MS = 30 * MILLISECONDS_PER_DAY
# Run ID, experiment ID, model type, start time, status and lifecycle stage.
RUNS = [
    ("a", "1", "logistic", 0, "FINISHED", "active"),
    ("b", "1", "logistic", 0, "FINISHED", "active"),
    ("c", "1", "logistic", 9, "FAILED", "active"),
    ("d", "1", "boosted", 1, "FINISHED", "active"),
    ("e", "2", "logistic", -MONTH_MS, "FINISHED", "active"),
    ("f", "2", "logistic", MONTH_MS, "FINISHED", "deleted"),
    ("g", "3", "logistic", MONTH_MS // 2, "FINISHED", "active"),
    ("h", "4", "Logistic", 0, "FINISHED", "active"),
]


@pytest.fixture(scope="module")
def split(spark):
    return split_by_strategy(table(spark, "feature_rows", ROWS), CONFIG)


@pytest.fixture(scope="module")
def calm_rows(spark):
    return table(
        spark, "feature_rows", [row._replace(future_volatility=None) for row in ROWS]
    )


@pytest.fixture
def registry(spark, output):
    tables = {
        "model_runs": [
            (
                run_id,
                experiment,
                f"study {experiment}",
                None,
                None,
                status,
                start,
                None,
                stage,
            )
            for run_id, experiment, _, start, status, stage in RUNS
        ],
        "run_attributes": [(run[0], "param", "model_type", run[2]) for run in RUNS],
        "run_metrics": [],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(table_path(f"{output}/registry", name))
    return load_registry(spark, f"{output}/registry")


def test_grid_fit_matches_individual_fits(split):
    grid = [
        BoostingSettings(30, 2, learning_rate=0.3),
        BoostingSettings(34, 4, learning_rate=0.1),
    ]
    train = split.part("train")
    assert fit_boosted_grid(train, grid) == [
        fit_boosted_trees(train, params)[0] for params in grid
    ]


def test_search_logs_all_candidates_and_serves_best_by_validation_pr_auc(
    spark, split, output
):
    scored = search_boosted(split, output, CONFIG).toPandas()
    labels = dict(split.part("val").select("row_id", "label").collect())
    pr_aucs = {}
    for settings, rows in scored.groupby(["max_depth", "learning_rate"]):
        assert len(rows) == len(labels) and dict(zip(rows.row_id, rows.label)) == labels
        pr_aucs[settings] = brute_force.average_precision(
            list(zip(rows.label, rows.probability))
        )
        assert list(rows.val_pr_auc.unique()) == [pytest.approx(pr_aucs[settings])]
    assert list(pr_aucs) == [(4, 0.05), (4, 0.1), (6, 0.05), (6, 0.1)]
    chosen = scored[scored.chosen]
    best = max(pr_aucs, key=lambda settings: round(pr_aucs[settings], 9))
    assert set(zip(chosen.max_depth, chosen.learning_rate)) == {best}

    run_registry = load_registry(spark, f"{output}/registry")
    params = run_registry.attribute_columns(["max_depth", "learning_rate"])
    metrics = run_registry.metrics.join(params, "run_id").selectExpr(
        "int(max_depth)", "double(learning_rate)", "metric_key"
    )
    assert_same_rows(
        metrics.where("metric_key IN ('val_pr_auc', 'test_pr_auc')"),
        [(*settings, "val_pr_auc") for settings in pr_aucs] + [(*best, "test_pr_auc")],
    )
    served = load_serving_model(
        spark, ModelStore(spark, f"{output}/none"), f"{output}/registry"
    )
    assert served == ModelStore(spark, f"{output}/models").load("boosted")
    assert served.tau == split.tau and served.optimal_threshold in set(
        chosen.probability
    )


def test_search_without_spikes_returns_empty_and_writes_nothing(calm_rows, output):
    assert search_boosted(
        split_by_strategy(calm_rows, CONFIG), output, CONFIG
    ).isEmpty()
    assert not Path(output).exists()


def test_stale_models_are_retrained_once_and_served_in_each_experiment(
    spark, split, registry, output
):
    report = retrain_if_stale(registry, split.source, output, CONFIG)

    registry_dir = f"{output}/registry"
    empty_store = ModelStore(spark, f"{output}/none")
    configs = (
        Config(experiment_name=f"study {exp_id}", model_type="logistic")
        for exp_id in "12"
    )
    first, second = (
        load_serving_model(spark, empty_store, registry_dir, cfg) for cfg in configs
    )
    assert first == second and first.tau == split.tau and first.optimal_threshold
    test_scores = (
        first.score(split.part("test")).select("label", "probability").collect()
    )
    refit = (
        True,
        True,
        split.part("train").count(),
        brute_force.average_precision(test_scores),
    )
    assert_same_rows(
        report,
        [
            ("1", "logistic", "a", 30.0, *refit),
            (
                "1",
                "boosted",
                "d",
                (MONTH_MS - 1) / MILLISECONDS_PER_DAY,
                False,
                False,
                0,
                None,
            ),
            ("2", "logistic", "e", 60.0, *refit),
            ("3", "logistic", "g", 15.0, False, False, 0, None),
        ],
    )
    updated = load_registry(spark, registry_dir)
    assert updated.runs.count() == len(RUNS) + 2
    metrics = updated.metrics.where("metric_key = 'test_pr_auc'").join(
        updated.runs, "run_id"
    )
    assert_same_rows(
        metrics.select("experiment_id", "metric_value"),
        [(exp_id, refit[3]) for exp_id in "12"],
    )


def test_stale_models_are_not_retrained_without_spikes(
    spark, calm_rows, registry, output
):
    due = retrain_if_stale(registry, calm_rows, output, CONFIG).where("due")
    assert_same_rows(
        due.select("retrained", "n_train", "new_pr_auc"), [(False, 0, None)] * 2
    )
    assert load_registry(spark, f"{output}/registry").runs.count() == len(RUNS)
