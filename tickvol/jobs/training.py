"""Training jobs: fit a detector, tune its threshold, evaluate it, save it and record the run.

A training job writes ``models`` (a model store), ``registry`` (the run tables) and one report per
model to its output directory.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tickvol.config import DEFAULTS, Config
from tickvol.frames import materialize, materialize_summary, create_local_df, spread
from tickvol.jobs.reports import collect_records, write_report
from tickvol.models import fitting
from tickvol.models.boosting import BoostingSettings
from tickvol.models.detectors import THRESHOLD_STD, Detector, ZScoreRule
from tickvol.models.store import CALIBRATED_SUFFIX, ModelStore, StoredModel
from tickvol.operators import ranking
from tickvol.operators.features import training_set
from tickvol.operators.splits import COMPUTED_TARGET_TOLERANCE, Split, split_by_strategy
from tickvol.schemas import FEATURES, build_columns_ddl
from tickvol.sources.run_log import Run, get_artifact_dir
from tickvol.sources.tables import save_by_day

log = logging.getLogger(__name__)

VARIANTS = ("logistic", "boosted", "boosted_calibrated")
DEFAULT_BOOSTING = BoostingSettings()
METRICS = (*ranking.CONFUSION_COLUMNS, *ranking.RATE_METRICS, *ranking.AUC_METRICS)
METRIC_SCHEMA = f"{build_columns_ddl(ranking.CONFUSION_COLUMNS, 'bigint')}, {build_columns_ddl(ranking.RATE_METRICS + ranking.AUC_METRICS)}"


@dataclass(frozen=True)
class TrainedModel:
    """A model, its ``probability`` and ``prediction`` for every row, and its per-split metrics."""

    model: StoredModel
    scored: DataFrame
    report: DataFrame

    def metrics(self, split_name: str) -> Row:
        """Return the metrics for a split, defaulting to 0 or null if the split is empty."""
        defaults = dict.fromkeys(self.report.columns, 0) | {"roc_auc": None}
        return self._by_split.get(split_name, Row(**defaults))

    @cached_property
    def _by_split(self) -> dict[str, Row]:
        return {row.split_name: row for row in self.report.collect()}


def fit_detector(
    name: str, train: DataFrame, config: Config = DEFAULTS, id_column: str = "row_id"
) -> Detector | None:
    """Fit the named detector, or return None if the training data is insufficient."""
    settings = BoostingSettings(seed=config.random_seed)
    if name.endswith(CALIBRATED_SUFFIX):
        model_type = name.removesuffix(CALIBRATED_SUFFIX)
        return fitting.fit_calibrated(train, model_type, settings, id_column)
    if name == "boosted":
        return fitting.fit_boosted(train, settings, id_column)
    return {"baseline": fitting.fit_baseline, "logistic": fitting.fit_logistic}[name](
        train
    )


def train_model(
    split: Split,
    name: str,
    output: str,
    config: Config = DEFAULTS,
    fit_on: Sequence[str] = ("train",),
    run: Run | None = None,
) -> TrainedModel | None:
    """Train and publish a model, or return None if the ``fit_on`` splits have insufficient data."""
    run = run or new_run(name, config)
    detector = fit_detector(name, split.part(*fit_on), config, split.id_column)
    if detector is None:
        log.warning("Too few training rows or spikes to fit the model %r", name)
        return None
    return publish(StoredModel(name, detector, split.tau), split, output, run)


def publish(
    model: StoredModel,
    split: Split,
    output: str,
    run: Run,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> TrainedModel:
    """Tune, evaluate, save and record a fitted model. ``settings`` is for boosted models only."""
    name = model.name
    spark = split.source.sparkSession
    trained = tune_and_evaluate(model, split)
    for split_name in ("val", "test"):
        if not trained.metrics(split_name).n_positive:
            log.warning(
                "The %s split has no spikes, so its metrics say little", split_name
            )

    ModelStore(spark, f"{output}/models").save(trained.model)
    write_report(spark, output, f"{name}_evaluation", _evaluation(trained))
    try:
        _record(run, trained, f"{output}/registry", settings)
    except Exception:
        log.exception("The model %r is stored, but its run could not be recorded", name)
    return trained


def compare_variants(
    split: Split,
    output: str,
    config: Config = DEFAULTS,
    names: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Train several models concurrently on the same split and return their test metrics.

    Runs start in the order of ``names``, except that the configured model starts last so that it
    becomes the serving model. Failed models are logged and skipped; the job fails only if all do.
    """
    spark = split.source.sparkSession
    runs = {}
    previous_run = None
    for name in sorted(names, key=lambda name: name == config.model_name):
        runs[name] = previous_run = new_run(name, config, after=previous_run)

    def submit_training(name: str) -> Future[TrainedModel | None]:
        task = inheritable_thread_target(spark)(train_model)
        return pool.submit(task, split, name, output, config, run=runs[name])

    with ThreadPoolExecutor(len(VARIANTS)) as pool:
        futures = {name: submit_training(name) for name in names}
    rows, failures = [], []
    for name, future in futures.items():
        try:
            trained = future.result()
        except Exception as error:
            log.exception("Training the model %r failed", name)
            failures.append(error)
            continue
        if trained:
            test_metrics, threshold = (
                trained.metrics("test"),
                trained.model.decision_threshold,
            )
            counts = (
                trained.metrics("train").n_rows,
                test_metrics.n_rows,
                test_metrics.n_positive,
            )
            rows.append(
                (
                    name,
                    split.tau,
                    *counts,
                    threshold,
                    *(test_metrics[key] for key in METRICS),
                )
            )
    if failures and len(failures) == len(names):
        raise ExceptionGroup("no model could be trained", failures)
    return create_local_df(
        spark,
        rows,
        "model_name string, tau double, n_train bigint, n_test bigint, n_positive bigint, "
        f"threshold double, {METRIC_SCHEMA}",
    )


def train_from_ticks(
    ticks: DataFrame, output: str, config: Config = DEFAULTS
) -> DataFrame:
    """Build and save the training set, then train the baseline and the configured model on it.

    Skips training unless the training split has both classes, as there is nothing to compare.
    """
    features_df = save_by_day(training_set(ticks, config), output, "features")
    split = split_by_strategy(features_df, config, "tick_id", COMPUTED_TARGET_TOLERANCE)
    has_both_classes = fitting.count_minority_class(split.part("train")) > 0
    names = ("baseline", config.model_name) if has_both_classes else ()
    return compare_variants(split, output, config, names)


def logistic_coefficients(train: DataFrame, output: str) -> DataFrame:
    """Return logistic regression coefficients ranked by magnitude, and report convergence."""
    rows = []
    for fit in fitting.fit_balanced_logistic(train, lit(0)).values():
        detector, fit_stats = fitting.as_logistic(fit), (
            fit.n_rows,
            float(fit.objective),
        )
        ranked = enumerate(rank_by_magnitude(detector.coefficients).items(), start=1)
        rows = [(name, weight, rank, *fit_stats) for rank, (name, weight) in ranked]
        rows.append(("intercept", detector.intercept, None, *fit_stats))
        report = {"converged": fit.converged, "iterations": fit.iterations}
        write_report(train.sparkSession, output, "logistic_fit", report)
    return create_local_df(
        train.sparkSession,
        rows,
        "term string, coefficient double, importance_rank int, n_train bigint, objective double",
    )


def boosted_importances(train: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Fit a boosted model and rank its features by normalized gain importance."""
    rows = []
    if detector := fit_detector("boosted", train, config):
        ranked = enumerate(rank_by_magnitude(detector.importances()).items(), start=1)
        n_train = train.count()
        rows = [
            (name, n_train, importance, rank) for rank, (name, importance) in ranked
        ]
    schema = (
        "feature_name string, n_train bigint, importance double, importance_rank int"
    )
    return create_local_df(train.sparkSession, rows, schema)


def rank_by_magnitude(weights: Sequence[float]) -> dict[str, float]:
    """Map feature names to weights, sorted by descending absolute value and then by name."""
    return dict(
        sorted(zip(FEATURES, weights), key=lambda pair: (-abs(pair[1]), pair[0]))
    )


def new_run(name: str, config: Config, after: Run | None = None) -> Run:
    """Start a training run for the named model in the configured experiment."""
    run_name = "baseline_zscore" if name == "baseline" else f"ml_model_{name}"
    return Run(config.experiment_name, run_name, after)


def tune_and_evaluate(model: StoredModel, split: Split) -> TrainedModel:
    """Tune the threshold and evaluate the model.

    Rows are scored and ranked once for both threshold tuning and the AUC metrics.
    """
    output_cols = (split.id_column, "split_name", "label", "probability", "prediction")
    scored_df = materialize(model.score(spread(split.rows)).select(*output_cols))
    ranking_input_df = scored_df.withColumnRenamed("probability", "score")
    metrics_df = materialize_summary(
        ranking.ranking_metrics(
            ranking_input_df, ["split_name"], ranking.best_threshold()
        )
    )
    if not isinstance(model.detector, ZScoreRule):
        threshold_row = ranking.choose_thresholds(metrics_df, []).first()
        model = replace(model, optimal_threshold=threshold_row.threshold)
        scored_df = model.decide(scored_df)
    confusion_df = scored_df.groupBy("split_name").agg(
        *ranking.confusion_counts("prediction = 1")
    )
    report_df = ranking.with_rates(confusion_df).join(metrics_df, "split_name")
    return TrainedModel(model, scored_df, materialize_summary(report_df))


def run_params(
    model: StoredModel, settings: BoostingSettings = DEFAULT_BOOSTING
) -> dict:
    """Return the model parameters to record in the registry."""
    model_type = model.name.removesuffix(CALIBRATED_SUFFIX)
    params = {"model_type": model_type, "tau": model.tau, "n_features": len(FEATURES)}
    if model_type == "baseline":
        return params | {
            "model_type": "baseline_zscore",
            "threshold_std": THRESHOLD_STD,
        }
    params |= {"features": ",".join(FEATURES), "calibrated": model_type != model.name}
    if model.optimal_threshold is not None:
        params["optimal_threshold"] = model.optimal_threshold
    if model_type == "boosted":
        hyperparams = ("n_estimators", "max_depth", "learning_rate")
        params |= {name: getattr(settings, name) for name in hyperparams}
    return params


def _evaluation(trained: TrainedModel) -> dict:
    model = trained.model
    evaluation = {
        "tau": model.tau,
        "threshold": model.decision_threshold,
        "splits": collect_records(trained.report),
    }
    if not isinstance(model.detector, ZScoreRule):
        count_exprs = ranking.confusion_counts(
            f"probability >= {ranking.DEFAULT_THRESHOLD}"
        )
        confusion_df = trained.scored.where("split_name = 'test'").agg(*count_exprs)
        evaluation["test_at_default_threshold"] = collect_records(
            ranking.with_rates(confusion_df)
        )[0]
        evaluation["feature_importance"] = rank_by_magnitude(
            model.detector.importances()
        )
    return evaluation


def _record(
    run: Run, trained: TrainedModel, registry: str, settings: BoostingSettings
) -> None:
    model = trained.model
    ModelStore(
        trained.report.sparkSession, get_artifact_dir(registry, run.run_id)
    ).save(model)
    run.record(
        registry,
        run_params(model, settings),
        ranking.to_metric_records(trained.report, []),
    )
