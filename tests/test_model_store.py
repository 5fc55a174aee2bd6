import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import MODELS, TREES, write_tables
from tests.builders import random_feature_rows, table
from tickvol.errors import ModelError
from tickvol.jobs.evaluation import load_available_models
from tickvol.models.store import ModelStore
from tickvol.models.trees import LeafLookup, Node


def make_model_store(spark, path, rows):
    return ModelStore.among_tables(
        spark, write_tables(spark, path, {"model_artifacts": rows})
    )


def changed(model: tuple, index: int, value: object) -> tuple:
    return (*model[:index], value, *model[index + 1 :])


@pytest.mark.parametrize("name", [model[0] for model in MODELS])
def test_model_save_load_round_trip(spark, tmp_path, output, name):
    model = make_model_store(spark, tmp_path, MODELS).load(name)
    ModelStore(spark, output).save(model)
    assert ModelStore(spark, output).load(name) == model


def test_value_equal_to_split_threshold_takes_right_branch(spark, tmp_path):
    (row,) = random_feature_rows(seed=1, count=1, faults=0)
    rows = [
        row._replace(rolling_std_returns=std, trade_intensity=0.5)
        for std in (5e-5, None)
    ]
    model = make_model_store(spark, tmp_path, MODELS).load("boosted")
    scored = model.score(table(spark, "feature_rows", rows))
    assert [row.probability for row in scored.collect()] == [
        0.5,
        pytest.approx(0.2227, abs=1e-4),
    ]


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (changed(MODELS[0], 4, None), "std is not a finite number"),
        (changed(MODELS[1], 7, [1.0]), "1 coefficients for 7 features"),
        (changed(MODELS[2], 8, None), "no tree nodes"),
        (changed(MODELS[2], 8, TREES[:2]), "missing"),
        (changed(MODELS[2], 8, [(0, 0, 1, 0.5, 0, 0, None)]), "a tree leads"),
        (changed(MODELS[3], 9, None), "platt_a"),
    ],
)
def test_load_rejects_incomplete_model(spark, tmp_path, row, complaint):
    with pytest.raises(ModelError, match=complaint):
        make_model_store(spark, tmp_path, [row]).load(row[0])


def test_missing_models_raise_or_are_skipped_with_warning(
    spark, tmp_path, output, caplog
):
    with pytest.raises(ModelError, match="there is no model 'boosted'"):
        ModelStore(spark, output).load("boosted")
    ModelStore(spark, output).save(
        make_model_store(spark, tmp_path, MODELS).load("logistic")
    )
    assert [
        model.name for model in load_available_models(ModelStore(spark, output))
    ] == ["logistic"]
    assert "there is no model 'baseline'" in caplog.text


def test_leaf_lookup_sums_trees_of_varying_depth_with_unreachable_leaves():
    rng = np.random.default_rng(0)

    def make_tree(depth: int) -> dict[int, Node]:
        inner = range(2**depth - 1)
        splits = [
            Node(0, n, rng.integers(3), rng.integers(9), 2 * n + 1, 2 * n + 2)
            for n in inner
        ]
        leaves = [Node(0, len(inner) + n, leaf=rng.normal()) for n in range(2**depth)]
        return {node.node_no: node for node in splits + leaves}

    trees = [make_tree(depth) for depth in (0, 1, 6, 9)]
    rows = rng.integers(-1, 10, (700, 3))
    expected = [
        sum(brute_force.find_leaf(tree, row).leaf for tree in trees) for row in rows
    ]
    assert LeafLookup(trees, 3).total(rows.T) == pytest.approx(expected)
