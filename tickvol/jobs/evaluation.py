"""Evaluation jobs for stored models and recorded scores."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from tickvol.errors import ModelError
from tickvol.frames import materialize, materialize_summary, create_local_df
from tickvol.functions.numeric import double, population_std, safe_divide
from tickvol.jobs.reports import write_json_table, write_report
from tickvol.jobs.training import METRICS, rank_by_magnitude
from tickvol.models.detectors import Logistic
from tickvol.models.store import MODEL_NAMES, ModelStore, StoredModel
from tickvol.operators import ranking
from tickvol.operators.selection import series_percentiles
from tickvol.operators.splits import Split
from tickvol.sources import files

log = logging.getLogger(__name__)


def load_available_models(
    store: ModelStore, names: Sequence[str] = MODEL_NAMES
) -> list[StoredModel]:
    """Load the named models, skipping any that are missing or incomplete."""
    models = []
    for name in names:
        try:
            models.append(store.load(name))
        except ModelError as error:
            log.warning("Skipping a model: %s", error)
    return models


def spike_thresholds(spark: SparkSession, store: ModelStore) -> DataFrame:
    """Return each available model's ``model_name`` and the ``tau`` it was trained with."""
    thresholds = ((model.name, model.tau) for model in load_available_models(store))
    return create_local_df(spark, thresholds, "model_name string, tau double")


def score_with_models(df: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Return every model's ``score`` and ``prediction`` for the labelled rows, in long format."""
    empty_df = create_local_df(
        df.sparkSession,
        [],
        "row_id bigint, model_name string, label int, score double, prediction int",
    )
    scored_dfs = (
        model.score(df).select(
            "row_id", lit(model.name), "label", "probability", "prediction"
        )
        for model in models
    )
    return reduce(DataFrame.union, scored_dfs, empty_df)


def compare_stored_models(
    split: Split, models: Sequence[StoredModel], output_dir: str
) -> DataFrame:
    """Rate each model on the test rows at its own threshold, also as ``model_comparison.csv``."""
    scored = materialize(score_with_models(split.part("test"), models).drop("row_id"))
    report = ranking.classification_report(scored, ["model_name"])
    comparison = materialize_summary(report.select("model_name", *METRICS))
    rows = [comparison.columns, *sorted(comparison.collect())]
    csv_text = "".join(
        ",".join("" if v is None else str(v) for v in row) + "\n" for row in rows
    )
    files.write_text(
        scored.sparkSession, f"{output_dir}/model_comparison.csv", csv_text
    )
    return comparison


def diagnose(split: Split, model: StoredModel, output_dir: str) -> DataFrame:
    """Summarize a model's train and test scores, with F1 at the default and tuned thresholds.

    Also writes a report of the model's feature weights.
    """
    detector = model.detector
    weights = (
        detector.coefficients
        if isinstance(detector, Logistic)
        else detector.importances()
    )
    write_report(
        split.source.sparkSession,
        output_dir,
        f"{model.name}_weights",
        rank_by_magnitude(weights),
    )

    score = detector.probability().alias("score")
    scored = materialize(
        split.part("train", "test").select("split_name", "label", score)
    )
    is_test = col("split_name") == "test"
    medians = series_percentiles(scored, "score", [50], is_test.cast("int"))
    train_median, test_median = (
        double(medians[series].percentile(50)) for series in (0, 1)
    )
    distribution = scored.groupBy("split_name").agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        count_if(col("score") >= ranking.DEFAULT_THRESHOLD).alias("n_flagged"),
        F.min("score").alias("min_probability"),
        F.max("score").alias("max_probability"),
        avg("score").alias("mean_probability"),
        when(is_test, test_median).otherwise(train_median).alias("median_probability"),
        population_std("score").alias("std_probability"),
    )

    def compute_f1(point: Column) -> Column:
        return safe_divide(
            2 * point["tp"], point["tp"] + point["fp"] + F.sum("positives")
        )

    threshold_metrics = (
        ranking.score_curve(scored, ["split_name"])
        .groupBy("split_name")
        .agg(
            ranking.best_threshold(),
            compute_f1(ranking.best_point()).alias("f1_best"),
            compute_f1(ranking.operating_point_at(ranking.DEFAULT_THRESHOLD)).alias(
                "f1_half"
            ),
        )
    )
    return distribution.join(threshold_metrics, "split_name")


def evaluate_tuned(scored: DataFrame, output_dir: str) -> DataFrame:
    """Tune and evaluate each model's threshold; write ``thresholds`` and ``metrics`` as JSON."""
    thresholds = materialize(ranking.tune_thresholds(scored, ["model_name"]))
    write_json_table(thresholds, output_dir, "thresholds")
    evaluation = materialize(
        ranking.evaluate_thresholds(scored, thresholds, ["model_name"])
    )
    metric_records = ranking.to_metric_records(
        evaluation, ["model_name", "threshold_kind"]
    )
    write_json_table(metric_records, output_dir, "metrics")
    return evaluation
