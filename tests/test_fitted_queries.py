"""Test the invariants of named queries that have no SQL equivalent."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import run_sql
from tickvol.plans import named_queries, sql
from tickvol.schemas import FEATURES

TRAINERS = {
    "train_logistic": "logistic",
    "train_boosted": "boosted",
    "train_calibrated": "boosted_calibrated",
    "train_calibrated_logistic": "logistic_calibrated",
}
COLUMNS = dict.fromkeys(
    TRAINERS, "row_id split_name label probability threshold prediction"
) | {
    "compare_model_variants": (
        "model_name n_test n_positive threshold tp fp tn fn precision recall f1 pr_auc roc_auc"
    ),
    "boosted_feature_importance": "feature_name n_train importance importance_rank",
    "rolling_origin_logistic": "row_id fold tau label probability prediction",
    "platt_scaling": "model_name n_val platt_a platt_b brier_before brier_after",
    "ingest_feed": "message_id message_key channel ingestion_timestamp ingest_day message",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run the queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return (
            named_queries()[name](spark.newSession(), sample_dir).toArrow().to_pandas()
        )

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(COLUMNS, pool.map(run_query, COLUMNS)))


@pytest.fixture(scope="module")
def select(sample_dir):
    return lambda statement: run_sql(
        sql.expand_subqueries(statement), sample_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def labelled(select):
    """Return time-ordered feature rows with split and label, imputed as for model input."""
    df = select(
        "SELECT f.*, s.split_name, s.label FROM feature_rows f JOIN {stratified_split} s "
        "USING (row_id) ORDER BY f.ts, f.row_id"
    )
    df[list(FEATURES)] = np.nan_to_num(df[list(FEATURES)], posinf=0, neginf=0)
    return df.set_index("row_id")


def average_precision(labels, scores) -> float:
    return brute_force.average_precision(list(zip(labels, scores)))


@pytest.mark.parametrize("name", COLUMNS)
def test_result_has_expected_columns_and_unique_key(results, name):
    assert list(results[name].columns) == COLUMNS[name].split()
    assert len(results[name]) and results[name].iloc[:, 0].is_unique


@pytest.mark.parametrize("name", TRAINERS)
def test_scores_all_rows_with_expected_split_and_best_f1_threshold(
    results, labelled, name
):
    scored = results[name].set_index("row_id").loc[labelled.index]
    assert len(results[name]) == len(labelled)
    assert scored[["split_name", "label"]].equals(labelled[["split_name", "label"]])
    assert scored.probability.between(0, 1).all()
    assert (
        scored.probability.groupby([labelled[x] for x in FEATURES]).nunique().max() == 1
    )

    (threshold,), val = set(scored.threshold), scored[scored.split_name == "val"]

    def compute_f1(cutoff: float) -> float:
        flagged_labels = val.label[val.probability >= cutoff]
        return 2 * flagged_labels.sum() / (len(flagged_labels) + val.label.sum())

    assert compute_f1(threshold) == pytest.approx(
        max(map(compute_f1, set(val.probability)))
    )
    assert (scored.prediction == (scored.probability >= threshold)).all()


def test_boosted_trees_match_or_beat_volatility_baseline_on_train(results, labelled):
    train = labelled[labelled.split_name == "train"]
    scores = results["train_boosted"].set_index("row_id").probability[train.index]
    baseline_ap = average_precision(train.label, train.rolling_std_returns)
    assert average_precision(train.label, scores) >= baseline_ap


@pytest.mark.parametrize("name", ["train_calibrated", "train_calibrated_logistic"])
def test_mean_calibrated_probability_is_near_spike_rate(results, name):
    train = results[name].query("split_name == 'train'")
    assert 0.5 < train.probability.mean() / train.label.mean() < 2
    assert train.groupby("label").probability.mean().is_monotonic_increasing


def test_variant_metrics_match_individually_trained_models(results):
    comparison = results["compare_model_variants"].set_index("model_name")
    assert list(comparison.index) == ["logistic", "boosted", "boosted_calibrated"]
    for name, (_, row) in zip(TRAINERS, comparison.iterrows()):
        test = results[name].query("split_name == 'test'")
        outcomes = list(zip(test.prediction, test.label))
        confusion_counts = [
            outcomes.count(cell) for cell in [(1, 1), (1, 0), (0, 0), (0, 1)]
        ]
        assert (row.n_test, row.n_positive) == (len(test), test.label.sum())
        assert [row.tp, row.fp, row.tn, row.fn] == confusion_counts
        assert row.threshold == pytest.approx(test.threshold.iloc[0])
        assert row.pr_auc == pytest.approx(
            average_precision(test.label, test.probability)
        )


def test_feature_importances_are_ranked_and_normalised(results, labelled):
    ranked = results["boosted_feature_importance"].sort_values("importance_rank")
    assert set(ranked.feature_name) == set(FEATURES)
    assert set(ranked.n_train) == {(labelled.split_name == "train").sum()}
    assert list(ranked.importance_rank) == list(range(1, 8))
    assert ranked.importance.is_monotonic_decreasing and ranked.importance.min() >= 0
    assert ranked.importance.sum() == pytest.approx(1)


def test_each_fold_uses_its_own_test_period_and_spike_threshold(results, labelled):
    target = labelled.future_volatility.where(np.isfinite(labelled.future_volatility))
    folds = results["rolling_origin_logistic"].set_index("row_id").groupby("fold")
    assert list(folds.groups) == [1, 2, 3, 4, 5]
    for fold, scored in folds:
        start, end = (len(target) * decile // 10 for decile in (4 + fold, 5 + fold))
        (tau,) = set(scored.tau)
        assert set(scored.index) == set(target.index[start:end])
        assert tau == pytest.approx(target.iloc[:start].quantile(0.95))
        assert (scored.label == (target[scored.index] >= tau)).all()
        assert (scored.prediction == (scored.probability >= 0.5)).all()


def test_platt_scaling_gradient_is_zero_on_validation(results, select):
    val = select("FROM holdout_scores WHERE split_name = 'val' AND isfinite(score)")
    fitted = results["platt_scaling"].set_index("model_name")
    assert set(fitted.index) == set(val[val.label == 1].model_name)
    for name, row in fitted.iterrows():
        model_rows = val[val.model_name == name]
        y = (model_rows.label == 1).to_numpy()
        score = model_rows.score.to_numpy()
        target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
        residual = 1 / (1 + np.exp(row.platt_a * score + row.platt_b)) - target
        assert row.n_val == len(y)
        assert [residual.mean(), (residual * score).mean()] == pytest.approx(
            [0, 0], abs=1e-8
        )


def test_ingestion_preserves_all_market_messages_and_fields(results, select):
    expected = {}
    for message_id, received_at, payload in select("FROM feed_messages").itertuples(
        index=False
    ):
        try:
            fields = json.loads(payload or "")
        except json.JSONDecodeError:
            continue
        if isinstance(fields, dict) and fields.get("channel") != "heartbeats":
            if fields.get("type") not in ("heartbeat", "subscriptions", "error"):
                ingestion_ts = received_at.isoformat(timespec="microseconds")
                expected[message_id] = fields | {"ingestion_timestamp": ingestion_ts}
    ingested = results["ingest_feed"]
    assert dict(zip(ingested.message_id, map(json.loads, ingested.message))) == expected
    days = ingested.ingestion_timestamp.dt.tz_convert("UTC").dt.strftime("%Y%m%d")
    assert (ingested.ingest_day == days).all()
