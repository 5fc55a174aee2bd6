"""Test fitted models against reference computations on the same data."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.awkward_tables import make_edge_case_tables
from tests.brute_force import find_leaf
from tests.builders import random_feature_rows, table
from tickvol.models import fitting
from tickvol.models.boosting import TREES_PER_WAVE, BoostingSettings
from tickvol.models.detectors import model_inputs
from tickvol.operators.splits import spike_label
from tickvol.schemas import FEATURES


def make_labelled_df(spark, seed: int, count: int):
    df = table(spark, "feature_rows", random_feature_rows(seed, count))
    return df.withColumn("label", spike_label(2.5e-4))


def as_arrays(df):
    data = np.array(df.select("label", *model_inputs()).collect())
    return data[:, 1:], data[:, 0]


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def depth_of(tree, number=0):
    node = tree[number]
    children = () if node.leaf is not None else (node.left_no, node.right_no)
    return max((1 + depth_of(tree, child) for child in children), default=0)


@pytest.mark.parametrize(
    "scale", [1, 1e7], ids=["penalty dominates", "nearly separable"]
)
def test_logistic_fit_minimises_objective(spark, scale):
    train = make_labelled_df(spark, 1, 800).withColumn(
        "midprice_returns", col("label") * 1e-6 * scale
    )
    (fit,) = fitting.fit_balanced_logistic(train, lit(0)).values()
    x, y = as_arrays(train)
    weight = len(y) / 2 / np.where(y, y.sum(), len(y) - y.sum())
    margin = fit.point[0] + x @ fit.point[1:]
    coefficients = fit.point[1:]
    loss = weight @ (np.logaddexp(0, margin) - y * margin)
    residual = weight * (sigmoid(margin) - y)
    assert fit.converged and fit.n_rows == 800
    assert fit.objective == pytest.approx(
        loss + coefficients @ coefficients / 2, rel=1e-10
    )
    assert [residual.sum(), *(residual @ x + coefficients)] == pytest.approx(
        [0] * 8, abs=1e-6
    )


def test_fit_returns_none_with_too_few_rows_per_class(spark):
    no_spikes = make_labelled_df(spark, 1, 50).withColumn("label", lit(0))
    two_spikes = no_spikes.withColumn("label", (col("row_id") < -48).cast("int"))
    assert fitting.fit_logistic(no_spikes) is None
    assert fitting.fit_boosted(no_spikes, BoostingSettings()) is None
    assert fitting.fit_calibrated(two_spikes, "boosted", BoostingSettings()) is None
    assert fitting.fit_baseline(no_spikes.limit(1)) is None


def test_platt_scaling_minimises_cross_entropy_on_validation(spark):
    rows = [
        row
        for row in make_edge_case_tables()["holdout_scores"]
        if brute_force.is_number(row[4])
    ]
    rows += [(0, "separable", "val", i % 2, i % 2 / 2 + i / 1000) for i in range(40)]
    rows += [(0, "crowded", "val", int(i % 3 == 0), 0.7 + i * 1e-9) for i in range(40)]
    rows += [(0, "constant", "val", i % 2, 0.3) for i in range(10)]
    report = fitting.calibration_report(table(spark, "holdout_scores", rows)).collect()
    assert {row.model_name for row in report} == {"Plain", "separable", "crowded"}
    for name, n_val, a, b, brier_before, brier_after in report:
        (y, score), (test_y, test_score) = (
            np.array([(r[3] == 1, r[4]) for r in rows if r[1:3] == (name, split)])
            .reshape(-1, 2)
            .T
            for split in ("val", "test")
        )
        target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
        residual = sigmoid(-a * score - b) - target
        gradients = [
            residual.mean(),
            residual @ (score - score.mean()) / score.std() / len(y),
        ]
        assert n_val == len(y)
        assert gradients == pytest.approx([0, 0], abs=1e-8)
        expected_brier = [None, None]
        if len(test_y):
            calibrated = sigmoid(-a * test_score - b)
            expected_brier = [
                np.mean((p - test_y) ** 2) for p in (test_score, calibrated)
            ]
        assert [brier_before, brier_after] == pytest.approx(expected_brier)


def test_boosted_leaf_values_are_newton_steps_given_previous_trees(spark):
    train = make_labelled_df(spark, 2, 1500)
    settings = BoostingSettings(n_estimators=38, row_share=1.0)
    trees = fitting.fit_boosted(train, settings).trees()
    x, y = as_arrays(train)
    weight = np.where(y, (len(y) - y.sum()) / y.sum(), 1)
    margin = np.zeros(len(y))
    assert len(trees) == settings.n_estimators
    assert max(map(depth_of, trees)) <= settings.max_depth
    for tree in trees:
        p, leaves = sigmoid(margin), [find_leaf(tree, row) for row in x]
        for leaf in set(leaves):
            masked_weight = weight * [row_leaf is leaf for row_leaf in leaves]
            step = (
                masked_weight @ (y - p) / (masked_weight @ (p * (1 - p)) + settings.l2)
            )
            assert leaf.leaf / settings.learning_rate == pytest.approx(
                step, rel=0.02, abs=0.02
            )
        margin += [leaf.leaf for leaf in leaves]


def iter_splits(tree, x, row_mask, number=0, depth=0):
    """Yield each internal node with its depth and the row masks of its left and right children."""
    node = tree[number]
    if node.leaf is None:
        left = x[:, node.feature_no] < node.cut
        yield node, depth, row_mask & left, row_mask & ~left
        yield from iter_splits(tree, x, row_mask & left, node.left_no, depth + 1)
        yield from iter_splits(tree, x, row_mask & ~left, node.right_no, depth + 1)


def test_splits_respect_min_child_weight_and_gains_match_reference(spark):
    train = make_labelled_df(spark, 2, 3000)
    settings = BoostingSettings(n_estimators=72, row_share=1.0)
    model = fitting.fit_boosted(train, settings)
    x, y = as_arrays(train)
    weight = np.where(y, (len(y) - y.sum()) / y.sum(), 1)
    outputs = [[find_leaf(tree, row).leaf for row in x] for tree in model.trees()]
    p = sigmoid(np.cumsum([np.zeros(len(y)), *outputs], axis=0))
    gradients = weight * (p - y)
    hessians = weight * p * (1 - p)
    gains = np.zeros(len(FEATURES))
    for i, tree in enumerate(model.trees()):
        for node, depth, left, right in iter_splits(tree, x, np.ones(len(y), bool)):
            completed_waves = max(i // TREES_PER_WAVE + depth - settings.max_depth, 0)
            split_hess = hessians[completed_waves * TREES_PER_WAVE]
            assert (
                min(split_hess @ left, split_hess @ right)
                >= settings.min_child_weight - 1e-9
            )
            masks = np.array([left, right, left | right])
            node_scores = (masks @ gradients[i]) ** 2 / (
                masks @ hessians[i] + settings.l2
            )
            gains[node.feature_no] += max(node_scores @ [1, 1, -1], 0)
    assert model.importances() == pytest.approx(gains / gains.sum(), abs=1e-4)


def test_boosting_produces_same_trees_without_cache(spark, monkeypatch):
    train = make_labelled_df(spark, 5, 500)
    settings = BoostingSettings(n_estimators=30, max_depth=2)
    expected = fitting.fit_boosted(train, settings)
    monkeypatch.setattr(RDD, "persist", lambda rdd, _: rdd)
    assert fitting.fit_boosted(train, settings) == expected


def test_boosted_trees_outperform_single_feature_baseline(spark):
    model = fitting.fit_boosted(
        make_labelled_df(spark, 3, 3000), BoostingSettings(n_estimators=60)
    )
    holdout = make_labelled_df(spark, 4, 1500)
    x, y = as_arrays(holdout)
    scores = [score for (score,) in holdout.select(model.probability()).collect()]
    expected_margins = [
        sum(find_leaf(tree, row).leaf for tree in model.trees()) for row in x[:50]
    ]
    assert scores[:50] == pytest.approx(sigmoid(np.array(expected_margins)))
    assert brute_force.average_precision(list(zip(y, x[:, 4]))) < 0.5
    assert brute_force.average_precision(list(zip(y, scores))) > 0.8
    importances = dict(zip(FEATURES, model.importances()))
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["rolling_mean_spread"] == 0
    assert (
        importances["order_book_imbalance"] > 5 * importances["rolling_mean_imbalance"]
    )
