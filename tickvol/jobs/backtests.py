"""Rolling-origin backtests: refit at successive cutoffs and score the period after each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, element_at, lit

from tickvol.config import DEFAULTS, Config
from tickvol.frames import materialize_summary
from tickvol.functions.numeric import flag
from tickvol.jobs.reports import collect_records, write_report
from tickvol.models.detectors import baseline_input, logistic_probability
from tickvol.models.fitting import fit_balanced_logistic, baseline_parameters
from tickvol.operators.folds import rolling_origin_folds
from tickvol.operators.ranking import (
    AUC_METRICS,
    DEFAULT_THRESHOLD,
    RATE_METRICS,
    classification_report,
)
from tickvol.schemas import FEATURES
from tickvol.sources.tables import save


def backtest_baseline(df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Evaluate the z-score baseline on each fold with at least two training rows and a test row."""
    folds = rolling_origin_folds(df, config)
    fold_params = materialize_summary(
        folds.train.groupBy("fold", "tau")
        .agg(count("*").alias("n_train"), *baseline_parameters())
        .where("n_train >= 2")
    )
    score = baseline_input()
    scored = folds.test.join(broadcast(fold_params), "fold").select(
        "fold",
        "label",
        score.alias("score"),
        flag(score >= col("z_threshold")).alias("prediction"),
    )
    return (
        classification_report(scored, ["fold"])
        .join(broadcast(fold_params), "fold")
        .withColumnRenamed("n_rows", "n_test")
        .select(
            "fold",
            "n_train",
            "n_test",
            "tau",
            "n_positive",
            "z_threshold",
            *RATE_METRICS,
            *AUC_METRICS,
        )
    )


def backtest_logistic(
    df: DataFrame, output_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Write out-of-sample predictions and metrics for each fold that can be fitted.

    Returns the predictions.
    """
    folds = rolling_origin_folds(df, config)
    fold = col("fold")
    fits = fit_balanced_logistic(folds.train, fold)
    zero_coefs = [0.0] * (1 + len(FEATURES))
    fold_coefs = [
        fits[i].point.tolist() if i in fits else zero_coefs for i in folds.numbers
    ]
    intercept, *weights = (
        element_at(lit(list(coefs)), fold) for coefs in zip(*fold_coefs)
    )
    probability = logistic_probability(intercept, weights)
    scored = (
        folds.test.where(fold.isin(list(fits)))
        .select("row_id", "fold", "tau", "label", probability.alias("probability"))
        .withColumn("prediction", flag(col("probability") >= DEFAULT_THRESHOLD))
    )
    predictions = save(scored, output_dir, "predictions")
    report = classification_report(
        predictions.withColumnRenamed("probability", "score"), ["fold"]
    )
    fold_metrics = sorted(collect_records(report), key=lambda metrics: metrics["fold"])
    write_report(df.sparkSession, output_dir, "fold_metrics", fold_metrics)
    return predictions
