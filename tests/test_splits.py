import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import write_tables
from tests.builders import random_feature_rows, table
from tests.comparison import assert_matches_sql, physical_plan
from tickvol.config import DEFAULTS
from tickvol.operators import splits
from tickvol.operators.stratify import SPLITS, rebalance
from tickvol.plans import sql
from tickvol.plans.labels import stratified_split
from tickvol.sources.tables import load


def reference_stratified_split(labels: list[int], assignments: list[str]) -> list[str]:
    """Compute the expected stratified split by reassigning one row at a time."""
    assignments, n_pos = list(assignments), sum(labels)
    min_pos = {name: max(1, assignments.count(name) // 100) for name in SPLITS}
    fractions = dict(zip(SPLITS, (0.7000000000000001, 0.1, 0.19999999999999996)))
    target = {
        name: max(math.floor(n_pos * fractions[name]), min_pos[name]) for name in SPLITS
    }
    if (required := sum(target.values())) > n_pos:
        target = {
            n: max(min_pos[n], math.floor(target[n] * (n_pos / required)))
            for n in SPLITS
        }

    def get_indices(name: str, label: int) -> list[int]:
        return [
            i
            for i, split in enumerate(assignments)
            if (split, labels[i]) == (name, label)
        ]

    def move_positives(source: str, dest: str, position: int) -> bool:
        if len(get_indices(source, 1)) <= target[source]:
            return False
        while len(get_indices(dest, 1)) < target[dest] and get_indices(source, 1):
            assignments[get_indices(source, 1)[position]] = dest
            for negative_index in get_indices(dest, 0)[:1]:
                assignments[negative_index] = source
        return True

    if not move_positives("train", "val", -1):
        move_positives("test", "val", 0)
    move_positives("train", "test", -1)
    move_positives("val", "test", -1)
    return assignments


@settings(max_examples=400, deadline=None, database=None)
@given(st.tuples(*[st.lists(st.integers(0, 1), max_size=30)] * 3))
def test_rebalance_plan_matches_row_by_row_reference(parts):
    labels = [label for part in parts for label in part]
    assignments = [name for name, part in zip(SPLITS, parts) for _ in part]
    plan = rebalance(Counter(zip(assignments, labels)), DEFAULTS)
    queues = {
        label: iter([n for ranks, n in plan[label] for _ in ranks]) for label in (0, 1)
    }
    assert [next(queues[label]) for label in labels] == reference_stratified_split(
        labels, assignments
    )


@pytest.mark.parametrize(
    "factors",
    [(1, 0, 0), (1, 0, 9), (1, 9, 0)],
    ids=["rich train", "rich test", "rich val"],
)
def test_stratified_split_matches_sql(spark, tmp_path, factors):
    rows = sorted(
        random_feature_rows(seed=2, count=300, faults=0), key=lambda r: (r.ts, r.row_id)
    )
    scaled = [
        row._replace(
            future_volatility=row.future_volatility * factors[(i >= 210) + (i >= 240)]
        )
        for i, row in enumerate(rows)
    ]
    data_dir = write_tables(spark, tmp_path, {"feature_rows": scaled})
    assert_matches_sql(
        stratified_split(spark, data_dir), sql.statement("stratified_split"), data_dir
    )


@pytest.mark.parametrize(
    ("count", "sizes", "newest"),
    [(0, {}, 0), (1, {"test": 1}, 0), (10, {"train": 7, "val": 1, "test": 2}, 1)],
)
def test_split_sizes_for_small_tables(spark, count, sizes, newest):
    df = table(spark, "feature_rows", random_feature_rows(seed=1, count=count))
    assert (
        dict(splits.temporal_split(df).rows.groupBy("split_name").count().collect())
        == sizes
    )
    assert splits.select_batch_scoring_rows(df).count() == newest


def test_folds_take_consecutive_thirds_of_each_class(spark):
    df = table(spark, "feature_rows", random_feature_rows(seed=1, count=20))
    labelled = df.withColumn("label", (df.row_id % 5 == 0).cast("int"))
    folds = labelled.withColumn("fold", splits.stratified_folds(labelled, 3)).sort(
        "ts", "row_id"
    )
    sorted_rows = folds.collect()
    assert [row.fold for row in sorted_rows if row.label == 1] == [0, 0, 1, 2]
    assert [row.fold for row in sorted_rows if row.label == 0] == [0] * 6 + [1] * 5 + [
        2
    ] * 5


def test_temporal_split_pushes_down_filter_without_shuffle(spark, sample_dir):
    split = splits.temporal_split(load(spark, sample_dir, "feature_rows"))
    plan = physical_plan(split.part("test"))
    assert "GreaterThan(ts," in plan
    assert "Exchange" not in plan
