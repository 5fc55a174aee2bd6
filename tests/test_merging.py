"""Tests for incrementally merged tables."""

from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.builders import random_feature_rows, random_ticks, table, tick
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import Interruption, fail_once
from tests.traffic import traffic
from tickvol import frames
from tickvol.config import Config
from tickvol.errors import JobError
from tickvol.jobs.incremental import IncrementalTrainingSet
from tickvol.jobs.stores import FeatureStore, LatestMetrics
from tickvol.plans import sql
from tickvol.sources import files

SECONDS_PER_DAY = 86400


def list_files_by_day(output: str) -> dict[str, set[str]]:
    partitions = Path(output, "features").glob("day=*")
    return {
        day.name[-2:]: {file.name for file in day.glob("*.parquet")}
        for day in partitions
    }


def rewritten_days(output: str, before: dict[str, set[str]]) -> set[str]:
    return {
        day
        for day, names in list_files_by_day(output).items()
        if names != before.get(day)
    }


@pytest.mark.parametrize(
    ("store_type", "name", "statement"),
    [
        (FeatureStore, "feature_rows", "upsert_feature_store"),
        (LatestMetrics, "run_metrics", "upsert_latest_metrics"),
    ],
)
def test_upsert_handles_out_of_order_and_overlapping_loads(
    spark, tmp_path, output, store_type, name, statement
):
    rows = make_edge_case_tables()[name]
    for batch in (rows[1::2], rows[::2], rows[:150]):
        store_type(spark, output).merge(table(spark, name, batch))
    data_dir = write_tables(spark, tmp_path, {name: rows})
    assert_matches_sql(
        store_type(spark, output).read(), sql.statement(statement), data_dir
    )


def test_merge_recovers_from_interrupted_partition_overwrite(
    spark, output, monkeypatch
):
    first = [("run", "a", 1.0, 1, 0), ("run", "b", 1.0, 1, 0)]
    second = [("run", "a", 2.0, 2, 0)]
    LatestMetrics(spark, output).merge(table(spark, "run_metrics", first))
    fail_once(
        monkeypatch, files, "write_json", lambda _, path, document: document == []
    )
    with pytest.raises(Interruption):
        LatestMetrics(spark, output).merge(table(spark, "run_metrics", second))
    # Simulate the worst case: the partition's old files are deleted before the new ones exist.
    for file in Path(output, "latest_metrics").rglob("*.parquet"):
        file.unlink()

    LatestMetrics(spark, output).merge(table(spark, "run_metrics", second))
    assert_same_rows(LatestMetrics(spark, output).read(), [second[0], first[1]])


def get_file_mtimes(root: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def test_read_after_interrupted_merge_returns_all_rows_without_writing(
    spark, output, monkeypatch
):
    rows = random_feature_rows(seed=1, count=500)
    FeatureStore(spark, f"{output}/whole").merge(table(spark, "feature_rows", rows))
    store = FeatureStore(spark, output)
    store.merge(table(spark, "feature_rows", rows[:450]))
    fail_once(
        monkeypatch, files, "write_json", lambda _, path, document: document == []
    )
    with pytest.raises(Interruption):
        store.merge(table(spark, "feature_rows", rows[450:]))
    for file in Path(output, "features").glob("day=*08/*.parquet"):
        file.unlink()

    mtimes_before = get_file_mtimes(output)
    assert_same_rows(store.read(), FeatureStore(spark, f"{output}/whole").read())
    assert get_file_mtimes(output) == mtimes_before


def test_small_metrics_load_does_not_rewrite_base_files(spark, output):
    entries = [(f"run {i}", "a", 1.0, 5, 0) for i in range(400)]
    updates = [(run, key, 2.0, 6, 0) for run, key, *_ in entries[:40]]
    store = LatestMetrics(spark, output)
    store.merge(table(spark, "run_metrics", entries))
    mtimes_before = get_file_mtimes(f"{output}/latest_metrics")
    store.merge(table(spark, "run_metrics", [*updates, ("run 50", "a", 3.0, 4, 0)]))
    assert get_file_mtimes(f"{output}/latest_metrics") == mtimes_before
    assert_same_rows(store.read(), updates + entries[40:])

    store.compact()
    assert spark.read.parquet(f"{output}/recent_metrics").isEmpty()
    assert_same_rows(store.read(), updates + entries[40:])


def test_index_files_read_per_load_stay_constant(spark, output, monkeypatch):
    affected_cells = IncrementalTrainingSet._affected_cells
    files_read = []

    def spy_affected_cells(store, index, load):
        files_read.append(len(index.inputFiles()))
        return affected_cells(store, index, load)

    monkeypatch.setattr(IncrementalTrainingSet, "_affected_cells", spy_affected_cells)
    store = IncrementalTrainingSet(spark, output)
    ticks = []
    for day, products in enumerate(["AAABBB", "AAA", "AAA", "AAA", "AAABBB"]):
        indexed_products = enumerate(products, len(ticks))
        batch = [
            tick(n, day * SECONDS_PER_DAY + 43200 + n, 100.0 + n % 4, product)
            for n, product in indexed_products
        ]
        store.merge(table(spark, "ticks", batch), str(day))
        ticks += batch
    assert len(set(files_read[1:])) == 1
    assert_same_rows(store.read(), brute_force.training_rows(ticks))


@pytest.mark.parametrize(("window", "horizon"), [(60, 60), (2000, 1000)])
def test_training_set_matches_full_recompute_after_each_load(
    spark, output, window, horizon
):
    ticks = random_ticks(seed=window, count=500)
    late_ticks = ticks[3::61]
    store = IncrementalTrainingSet(spark, output, Config(window, horizon))
    loaded = []
    for load_id, batch in enumerate(
        [[t for t in ticks if t not in late_ticks], [], late_ticks]
    ):
        store.merge(table(spark, "ticks", batch), str(load_id))
        loaded += batch
        assert_same_rows(
            store.read(), brute_force.training_rows(loaded, window, horizon)
        )


def test_late_tick_rewrites_only_affected_partitions(spark, output, monkeypatch):
    # Days 8, 9 and 12 have three ticks at noon; day 11 has two, which yield a single row.
    seconds = [
        day * SECONDS_PER_DAY + 43200 + offset
        for day in (0, 1, 4)
        for offset in (0, 1, 2)
    ]
    seconds += [3 * SECONDS_PER_DAY + 43200, 3 * SECONDS_PER_DAY + 43201]
    ticks = [tick(i, s, 100.0 + i) for i, s in enumerate(seconds)]
    store = IncrementalTrainingSet(spark, output)
    store.merge(table(spark, "ticks", ticks), "first")
    files_before = list_files_by_day(output)

    # The missing quote nulls the return of the next tick, two days later, emptying that partition.
    late = [tick(99, SECONDS_PER_DAY + 43203, None)]
    fail_once(
        monkeypatch, files, "write_json", lambda _, path, document: "/loads/" in path
    )
    with pytest.raises(Interruption):
        store.merge(table(spark, "ticks", late), "late")
    store.merge(table(spark, "ticks", late), "late")
    assert rewritten_days(output, files_before) == {"09", "11"}
    assert_same_rows(store.read(), brute_force.training_rows(ticks + late))

    files_after = list_files_by_day(output)
    store.merge(table(spark, "ticks", late), "late")
    assert list_files_by_day(output) == files_after


def test_late_tick_writes_partition_once_and_shuffles_only_nearby_rows(spark, output):
    ticks = [tick(i, 20 * i, 100.0 + i % 7) for i in range(2000)]
    late = [tick(2000, 10_001, 90.0)]
    store = IncrementalTrainingSet(spark, output)
    store.merge(table(spark, "ticks", ticks), "first")
    with traffic(spark) as io_metrics:
        store.merge(table(spark, "ticks", late), "late")
    assert len(ticks) <= io_metrics["rows_written"] < 1.1 * len(ticks)
    assert io_metrics["rows_shuffled"] < len(ticks) / 2
    assert_same_rows(store.read(), brute_force.training_rows(ticks + late))


def test_partition_lost_during_overwrite_is_rebuilt_from_ticks(
    spark, output, monkeypatch
):
    # Windows cross both boundaries of the lost partition (day 10); B's previous tick is on day 8.
    seconds = [
        day * SECONDS_PER_DAY + offset
        for day in (2, 3)
        for offset in range(-40, 40, 10)
    ]
    ticks = [tick(i, s, 100.0 + i % 5) for i, s in enumerate(seconds)]
    ticks += [
        tick(50 + n, s, 70.0 + n, "B")
        for n, s in enumerate([9, 2.5 * SECONDS_PER_DAY, 2.5 * SECONDS_PER_DAY + 1])
    ]
    late = [tick(98, 2.5 * SECONDS_PER_DAY + 2, 60.0, "B")]
    other = [tick(99, 5 * SECONDS_PER_DAY, 80.0)]
    store = IncrementalTrainingSet(spark, output)
    store.merge(table(spark, "ticks", ticks), "first")
    fail_once(
        monkeypatch, files, "write_json", lambda _, path, document: document == []
    )
    with pytest.raises(Interruption):
        store.merge(table(spark, "ticks", late), "late")
    for file in Path(output, "features").glob("day=*10/*.parquet"):
        file.unlink()

    mtimes_before = get_file_mtimes(output)
    assert_same_rows(store.read(), brute_force.training_rows(ticks + late))
    assert get_file_mtimes(output) == mtimes_before
    store.merge(table(spark, "ticks", other), "other")
    assert_same_rows(
        store.table.read(), brute_force.training_rows(ticks + late + other)
    )


def test_merges_late_ticks_when_affected_cells_exceed_broadcast_limit(
    spark, output, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    ticks = random_ticks(seed=5)
    late_ticks = ticks[3::61]
    store = IncrementalTrainingSet(spark, output)
    store.merge(
        table(spark, "ticks", [t for t in ticks if t not in late_ticks]), "first"
    )
    store.merge(table(spark, "ticks", late_ticks), "late")
    assert_same_rows(store.read(), brute_force.training_rows(ticks))


def test_daily_load_is_merged_again_when_it_has_new_rows(spark, output):
    ticks = [tick(i, i, 100.0 + i % 3) for i in range(10)]
    store = IncrementalTrainingSet(spark, output)
    store.merge_daily_loads(table(spark, "ticks", ticks[:5]))
    store.merge_daily_loads(table(spark, "ticks", ticks))
    assert_same_rows(store.read(), brute_force.training_rows(ticks))
    with pytest.raises(JobError, match="already been merged"):
        store.merge_daily_loads(table(spark, "ticks", ticks[5:]))
