import math
import random

import pytest

from tests import brute_force
from tests.builders import table
from tests.comparison import assert_same_rows
from tickvol.operators import ranking

BY_MODEL = ["model_name"]


def scores(spark, **pairs_by_model):
    rows = [
        (0, name, "val", *pair)
        for name, pairs in pairs_by_model.items()
        for pair in pairs
    ]
    return table(spark, "holdout_scores", rows)


def test_average_precision_is_stepwise_and_roc_auc_counts_ties_as_half(spark):
    pairs = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.7),
        (0, 0.7),
        (1, 0.4),
        (0, 0.1),
        (1, None),
        (0, math.nan),
    ]
    scored = scores(
        spark, mixed=pairs, negative=[(0, 0.2), (0, 0.6)], positive=[(1, 0.2)]
    )
    assert_same_rows(
        ranking.ranking_metrics(scored, BY_MODEL),
        [
            ("mixed", 6, 3, 0.7, 11 / 18),
            ("negative", 2, 0, 0.0, None),
            ("positive", 1, 1, 0.0, None),
        ],
    )


def test_metrics_match_brute_force_under_monotonic_transform(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    pairs = [
        (label, round(rng.gauss(label, 1), rng.choice([0, 6]))) for label in labels
    ]
    scored = scores(
        spark, raw=pairs, warped=[(label, math.exp(s)) for label, s in pairs]
    )
    expected = (
        600,
        sum(labels),
        brute_force.average_precision(pairs),
        brute_force.roc_auc(pairs),
    )
    assert_same_rows(
        ranking.ranking_metrics(scored, BY_MODEL),
        [("raw", *expected), ("warped", *expected)],
    )


def test_optimal_thresholds_break_ties_by_lowest_threshold(spark):
    scored = scores(spark, tied=[(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (0, 0.1)])
    (best,) = ranking.optimal_thresholds(scored, BY_MODEL, ["f1"]).collect()
    assert (best.threshold, best.precision, best.recall) == (0.6, 0.5, 1.0)


def test_metric_records_are_named_after_split_and_metric(spark):
    scored = scores(spark, one=[(1, 0.9), (0, 0.8), (0, 0.1)])
    predictions = scored.withColumn("prediction", (scored.score > 0.5).cast("int"))
    report = ranking.classification_report(predictions, ["split_name"])
    assert dict(ranking.to_metric_records(report, []).collect()) == {
        "val_pr_auc": 1,
        "val_roc_auc": 1,
        "val_precision": 0.5,
        "val_recall": 1,
        "val_f1": pytest.approx(2 / 3),
        "val_true_positives": 1,
        "val_false_positives": 1,
        "val_true_negatives": 1,
        "val_false_negatives": 0,
    }
