"""Check that boosting histograms (megabytes per task and pass) are not collected to the driver."""

from functools import partial

import pytest

from tests.builders import random_feature_rows, table
from tests.traffic import traffic
from tickvol.config import Config
from tickvol.jobs import monitoring, search, training
from tickvol.models import boosting
from tickvol.operators.runs import MILLISECONDS_PER_DAY
from tickvol.operators.splits import split_by_strategy
from tickvol.sources.run_log import load_registry
from tickvol.sources.tables import table_path

CONFIG = Config(threshold_percentile=80, split_strategy="temporal")
TWO_WAVE_SETTINGS = partial(
    boosting.BoostingSettings, n_estimators=2 * boosting.TREES_PER_WAVE
)
# Smaller than the histograms a single task aggregates for one ensemble with these settings.
MAX_TRAFFIC_BYTES = 6_000_000


@pytest.fixture(scope="module")
def rows(spark):
    return table(spark, "feature_rows", random_feature_rows(seed=11))


@pytest.fixture(scope="module")
def split(rows):
    return split_by_strategy(rows, CONFIG)


@pytest.fixture(autouse=True)
def short_fits_in_several_tasks(monkeypatch):
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 120)
    monkeypatch.setattr(training, "BoostingSettings", TWO_WAVE_SETTINGS)


def test_multi_partition_fit_matches_single_partition_fit(split, monkeypatch):
    distributed_fit = boosting.fit_boosted_trees(
        split.part("train"), TWO_WAVE_SETTINGS()
    )
    original_blocks = boosting._blocks
    monkeypatch.setattr(
        boosting, "_blocks", lambda *args: original_blocks(*args).coalesce(1)
    )
    assert any(distributed_fit[0].importances())
    assert (
        boosting.fit_boosted_trees(split.part("train"), TWO_WAVE_SETTINGS())
        == distributed_fit
    )


def test_small_partitions_are_coalesced_to_one_per_core(spark, split, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    train_df = split.part("train")
    captured = []
    monkeypatch.setattr(boosting, "_boost", lambda blocks, *_: captured.append(blocks))
    boosting.fit_boosted_trees(train_df.repartition(3 * n_cores), TWO_WAVE_SETTINGS())
    (blocks,) = captured
    assert blocks.getNumPartitions() == n_cores
    assert sum(len(block.label) for block in blocks.collect()) == train_df.count()


def test_variant_comparison_does_not_collect_histograms(spark, split, output):
    with traffic(spark) as metrics:
        assert training.compare_variants(split, output, CONFIG).count() == 3
    assert 0 < metrics["bytes_collected"] < MAX_TRAFFIC_BYTES


def test_calibration_does_not_collect_histograms(spark, split):
    with traffic(spark) as metrics:
        assert training.fit_detector("boosted_calibrated", split.part("train"), CONFIG)
    assert 0 < metrics["bytes_collected"] < MAX_TRAFFIC_BYTES


def test_hyperparameter_search_does_not_collect_histograms(
    spark, split, output, monkeypatch
):
    monkeypatch.setattr(search, "BoostingSettings", TWO_WAVE_SETTINGS)
    with traffic(spark) as metrics:
        scored_df = search.search_boosted(split, output, CONFIG)
    assert scored_df.count() == 4 * split.part("val").count()
    assert 0 < metrics["bytes_collected"] < MAX_TRAFFIC_BYTES


def test_retraining_does_not_collect_histograms(spark, rows, output):
    # Synthetic registry with a boosted model that is 40 days older than the latest run.
    start_times = {"old": 0, "latest": 40 * MILLISECONDS_PER_DAY}
    tables = {
        "model_runs": [
            (run_id, "1", "study", None, None, "FINISHED", start_time, None, "active")
            for run_id, start_time in start_times.items()
        ],
        "run_attributes": [("old", "param", "model_type", "boosted")],
        "run_metrics": [],
    }
    for name, records in tables.items():
        table(spark, name, records).write.parquet(
            table_path(f"{output}/registry", name)
        )
    registry = load_registry(spark, f"{output}/registry")
    with traffic(spark) as metrics:
        assert (
            monitoring.retrain_if_stale(registry, rows, output, CONFIG)
            .first()
            .retrained
        )
    assert 0 < metrics["bytes_collected"] < MAX_TRAFFIC_BYTES


def test_feature_ranking_does_not_collect_histograms(spark, split):
    with traffic(spark) as metrics:
        importances = training.boosted_importances(
            split.part("train"), CONFIG
        ).collect()
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert 0 < metrics["bytes_collected"] < MAX_TRAFFIC_BYTES


def test_training_does_not_collect_histograms(spark, split, output):
    with traffic(spark) as metrics:
        assert training.train_model(split, "boosted", output, CONFIG)
    assert 0 < metrics["bytes_collected"] < MAX_TRAFFIC_BYTES
