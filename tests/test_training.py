import json
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from tests import brute_force
from tests.awkward_tables import MODELS, write_tables
from tests.builders import random_feature_rows, random_ticks, table
from tests.comparison import assert_same_rows
from tickvol.config import Config
from tickvol.jobs import backtests, training
from tickvol.jobs.scoring import load_serving_model
from tickvol.models.fitting import fit_logistic
from tickvol.models.store import ModelStore
from tickvol.operators.runs import leaderboard
from tickvol.operators.splits import spike_label, temporal_split
from tickvol.plans import drift as drift_plans, training as training_plans
from tickvol.schemas import FEATURES
from tickvol.sources.run_log import Run, load_registry

ROWS = sorted(
    random_feature_rows(seed=5, count=1500), key=lambda row: (row.ts, row.row_id)
)


@pytest.fixture(scope="module")
def split(spark):
    return temporal_split(table(spark, "feature_rows", ROWS))


@pytest.fixture(
    scope="module", params=["logistic", "logistic_calibrated", "boosted_calibrated"]
)
def run(request, split, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    return training.train_model(split, request.param, str(output_dir)), output_dir


def test_threshold_maximizes_validation_f1(run):
    trained, _ = run
    val_rows = trained.scored.where("split_name = 'val'").collect()

    def f1(threshold: float) -> float:
        flagged = [row.label for row in val_rows if row.probability >= threshold]
        return 2 * sum(flagged) / (len(flagged) + sum(row.label for row in val_rows))

    threshold = trained.model.optimal_threshold
    assert (
        f1(threshold)
        == max(f1(row.probability) for row in val_rows)
        == trained.metrics("val").f1
    )
    assert all(row.prediction == (row.probability >= threshold) for row in val_rows)


def test_holdout_metrics_match_reference_and_beat_chance(run):
    trained, _ = run
    pairs = (
        trained.scored.where("split_name = 'test'")
        .select("label", "probability")
        .collect()
    )
    assert trained.metrics("test").pr_auc == pytest.approx(
        brute_force.average_precision(pairs)
    )
    assert trained.metrics("test").roc_auc == pytest.approx(brute_force.roc_auc(pairs))
    assert trained.metrics("test").roc_auc > 0.6


def test_only_calibrated_scores_match_positive_rate(run):
    trained, _ = run
    train_df = trained.scored.where("split_name = 'train'")
    (ratio,) = train_df.agg(avg("probability") / avg("label")).first()
    assert (0.5 < ratio < 2) == trained.model.name.endswith("calibrated")


def test_reloaded_model_reproduces_scores(spark, split, run):
    trained, output_dir = run
    loaded = ModelStore(spark, f"{output_dir}/models").load(trained.model.name)
    rescored_df = loaded.score(split.rows).select(*trained.scored.columns)
    assert_same_rows(rescored_df, trained.scored, tolerance=0)
    report = json.loads((output_dir / f"{loaded.name}_evaluation.json").read_text())
    assert set(report["feature_importance"]) == set(FEATURES)
    assert (
        sum(report["test_at_default_threshold"][n] for n in ("tp", "fp", "tn", "fn"))
        == 300
    )


def test_run_is_registered_and_model_can_be_served(spark, run, output):
    trained, run_dir = run
    model_type, _, suffix = trained.model.name.partition("_")
    (entry,) = leaderboard(load_registry(spark, f"{run_dir}/registry")).collect()
    assert (entry.model_type, entry.tau) == (model_type, trained.model.tau)
    assert entry.test_pr_auc == trained.metrics("test").pr_auc
    config = Config(
        model_source="latest", model_type=model_type, use_calibrated=bool(suffix)
    )
    served = load_serving_model(
        spark, ModelStore(spark, output), f"{run_dir}/registry", config
    )
    assert served == trained.model


def test_holdout_rows_do_not_leak_into_training(spark, split, output, caplog):
    holdout_rows = [
        row._replace(trade_intensity=9.0, future_volatility=0.0) for row in ROWS[1050:]
    ]
    modified_split = temporal_split(
        table(spark, "feature_rows", ROWS[:1050] + holdout_rows)
    )
    trained = training.train_model(modified_split, "logistic", output)
    expected = fit_logistic(split.part("train"))
    assert trained.model.detector.coefficients == pytest.approx(expected.coefficients)
    assert (
        "val split has no spikes" in caplog.text
        and "test split has no spikes" in caplog.text
    )


def test_training_continues_after_variant_or_registry_failure(
    split, output, monkeypatch, caplog
):
    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(training.fitting, "fit_boosted", fail)
    monkeypatch.setattr(Run, "record", fail)
    (row,) = training.compare_variants(
        split, output, names=["boosted", "baseline"]
    ).collect()
    assert (row.model_name, row.tp + row.fp + row.tn + row.fn) == ("baseline", 300)
    assert "could not be recorded" in caplog.text
    artifact = json.loads(Path(output, "models/baseline/model.json").read_text())
    assert set(artifact) == {"threshold", "mean", "std", "tau", "threshold_std"}
    with pytest.raises(ExceptionGroup):
        training.compare_variants(split, output, names=["boosted"])


def test_serves_new_model_when_baseline_training_is_slow(
    spark, split, output, monkeypatch
):
    train_model = training.train_model

    def train_with_delay(split, name, *args, **kwargs):
        time.sleep(name == "baseline")
        return train_model(split, name, *args, **kwargs)

    monkeypatch.setattr(training, "train_model", train_with_delay)
    config = Config(model_type="logistic")
    training.compare_variants(split, output, config, ["logistic", "baseline"])
    empty_store = ModelStore(spark, f"{output}/elsewhere")
    served = load_serving_model(spark, empty_store, f"{output}/registry", config)
    assert served == ModelStore(spark, f"{output}/models").load("logistic")


def test_backtest_folds_train_only_on_past_rows(spark, output):
    predictions_df = backtests.backtest_logistic(
        table(spark, "feature_rows", ROWS), output
    )
    assert predictions_df.count() == 750
    train, test = ROWS[:900], ROWS[900:1050]
    tau = float(
        np.percentile(list(filter(brute_force.is_number, (r[-1] for r in train))), 95)
    )
    model = fit_logistic(
        table(spark, "feature_rows", train).withColumn("label", spike_label(tau))
    )
    assert_same_rows(
        predictions_df.where("fold = 2").select(
            "row_id", "tau", "label", "probability"
        ),
        table(spark, "feature_rows", test).select(
            "row_id", lit(tau), spike_label(tau), model.probability()
        ),
    )
    report = json.loads(Path(output, "fold_metrics.json").read_text())
    assert [metrics["fold"] for metrics in report] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("shift", [0.0, 1.0])
def test_retrains_only_on_drift(spark, tmp_path, shift):
    rows = ROWS[:1200] + [
        row._replace(order_book_imbalance=(row.order_book_imbalance or 0) + shift)
        for row in ROWS[1200:]
    ]
    data_dir = write_tables(
        spark, tmp_path, {"feature_rows": rows, "model_artifacts": MODELS}
    )
    (result,) = drift_plans.retrain_on_drift(spark, data_dir).collect()
    assert result.retrained == (result.max_drift_score > 0.3) == bool(shift)
    assert result.n_fitted == (1200 if shift else 0)
    assert (result.new_pr_auc is not None) == bool(shift)
    assert 0.1 < result.stored_pr_auc <= 1


def test_trains_and_evaluates_models_from_ticks(spark, tmp_path):
    ticks = random_ticks(seed=6, count=900)
    rows = sorted(brute_force.training_rows(ticks), key=lambda row: (row[1], row[0]))
    train = rows[: len(rows) * 7 // 10]
    test = rows[len(rows) * 7 // 10 + len(rows) // 10 :]
    tau = np.percentile([row[-1] for row in train if row[-1] is not None], 90)
    pairs = [((row[-1] or 0) >= tau * (1 - 1e-9), row[9]) for row in test]
    volatility = np.array([row[9] for row in train])

    data_dir = write_tables(spark, tmp_path, {"ticks": ticks})
    baseline, logistic = training_plans.ticks_to_trained_model(
        spark, data_dir
    ).collect()
    expected = (
        pytest.approx(tau),
        len(train),
        len(test),
        sum(label for label, _ in pairs),
    )
    assert baseline[:5] == ("baseline", *expected) and logistic[:5] == (
        "logistic",
        *expected,
    )
    assert baseline.threshold == pytest.approx(
        volatility.mean() + 2 * volatility.std(ddof=1)
    )


def test_coefficients_are_ranked_by_magnitude(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, {"feature_rows": ROWS})
    terms = (
        training_plans.logistic_coefficients(spark, data_dir)
        .sort("importance_rank")
        .collect()
    )
    magnitudes = [abs(term.coefficient) for term in terms[1:]]
    assert [term.importance_rank for term in terms] == [None, *range(1, 8)]
    assert (terms[0].term, terms[0].n_train, magnitudes) == (
        "intercept",
        1050,
        sorted(magnitudes)[::-1],
    )


@pytest.mark.parametrize(
    "query", [training_plans.train_boosted, training_plans.boosted_feature_importance]
)
def test_returns_empty_result_without_spikes(spark, tmp_path, query):
    unlabeled = [row._replace(future_volatility=None) for row in ROWS[:40]]
    assert query(
        spark, write_tables(spark, tmp_path, {"feature_rows": unlabeled})
    ).isEmpty()
