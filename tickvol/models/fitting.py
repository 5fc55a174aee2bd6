"""Fit each detector type on labelled training data."""

from __future__ import annotations

from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    when,
)

from tickvol.frames import broadcast_if_small, materialize, create_local_df
from tickvol.functions.numeric import flag, mean, sample_std, has_multiple_values
from tickvol.models.boosting import BoostingSettings, fit_boosted_trees
from tickvol.models.detectors import (
    THRESHOLD_STD,
    BoostedTrees,
    Calibrated,
    CalibratedMember,
    Logistic,
    ZScoreRule,
    baseline_input,
    model_inputs,
    platt_scale,
)
from tickvol.models.newton import ClassTerms, Fit, fit_logistic_regression
from tickvol.operators.ranking import filter_finite_scores
from tickvol.operators.splits import stratified_folds

CALIBRATION_FOLDS = 3


def baseline_parameters() -> list[Column]:
    """Return aggregate expressions for the baseline's ``z_mean``, ``z_std`` and ``z_threshold``."""
    z_mean = mean(baseline_input())
    z_std = sample_std(baseline_input())
    threshold = z_mean + THRESHOLD_STD * z_std
    return [
        z_mean.alias("z_mean"),
        z_std.alias("z_std"),
        threshold.alias("z_threshold"),
    ]


def fit_baseline(train: DataFrame) -> ZScoreRule | None:
    """Fit the z-score baseline, or return None if there are fewer than two rows."""
    parameters = train.agg(*baseline_parameters()).first()
    return None if parameters.z_std is None else ZScoreRule(*parameters)


def fit_balanced_logistic(train: DataFrame, model: Column) -> dict[Hashable, Fit]:
    """Fit a class-balanced, L2-regularised logistic regression for each value of ``model``."""

    def balance_classes(n_neg: int, n_pos: int) -> ClassTerms:
        weight_per_class = (n_neg + n_pos) / 2
        return ClassTerms(weights=(weight_per_class / n_neg, weight_per_class / n_pos))

    return fit_logistic_regression(
        train, model_inputs(), model, balance_classes, l2=1.0
    )


def as_logistic(fit: Fit) -> Logistic:
    """Build a logistic detector from the fitted intercept and coefficients."""
    intercept, *coefficients = fit.point.tolist()
    return Logistic(intercept, tuple(coefficients))


def fit_logistic(train: DataFrame) -> Logistic | None:
    """Fit the class-balanced logistic detector, or return None if a class is missing."""
    fits = fit_balanced_logistic(train, lit(0))
    return as_logistic(fits[0]) if fits else None


def fit_boosted(
    train: DataFrame, settings: BoostingSettings, id_column: str = "row_id"
) -> BoostedTrees | None:
    """Fit the boosted detector, or return None if a class is missing."""
    return next(iter(fit_boosted_trees(train, settings, id_column)), None)


def fit_calibrated(
    train: DataFrame,
    model_type: str,
    settings: BoostingSettings,
    id_column: str = "row_id",
) -> Calibrated | None:
    """For each fold, fit a detector on the other folds and Platt-scale its out-of-fold scores.

    Return None if either class has fewer rows than there are folds.
    """
    if count_minority_class(train) < CALIBRATION_FOLDS:
        return None
    fold_ids = list(range(CALIBRATION_FOLDS))
    folds_df = train.withColumn(
        "fold", stratified_folds(train, CALIBRATION_FOLDS, id_column)
    )
    fold = col("fold")
    if model_type == "boosted":
        detectors = fit_boosted_trees(folds_df, settings, id_column, fold, fold_ids)
    else:
        cv_df = folds_df.withColumn(
            "held_out", explode(array_remove(lit(fold_ids), fold))
        )
        fits = fit_balanced_logistic(cv_df, col("held_out"))
        detectors = [as_logistic(fits[i]) for i in fold_ids]
    score = get(array(*(detector.probability() for detector in detectors)), fold)
    sigmoids = fit_sigmoids(
        materialize(folds_df.select(fold, "label", score.alias("score"))), fold
    )
    return Calibrated(
        tuple(CalibratedMember(detectors[i], *sigmoids[i]) for i in fold_ids)
    )


def fit_sigmoids(
    scored_df: DataFrame, model: Column
) -> dict[Hashable, tuple[float, float]]:
    """Fit Platt scaling parameters ``(a, b)`` for each value of ``model`` that has both classes.

    Targets are smoothed away from 0 and 1, which keeps the parameters finite for separable scores.
    """

    def smooth_targets(n_neg: int, n_pos: int) -> ClassTerms:
        return ClassTerms(targets=(1 / (n_neg + 2), (n_pos + 1) / (n_pos + 2)))

    fits = fit_logistic_regression(
        scored_df, [col("score")], model, smooth_targets, l2=0.0
    )
    return {
        key: (-float(fit.point[1]), -float(fit.point[0])) for key, fit in fits.items()
    }


def calibration_report(scored_df: DataFrame) -> DataFrame:
    """Fit Platt scaling per model on validation and report test Brier scores before and after."""
    scored_df = filter_finite_scores(scored_df).withColumn(
        "label", flag(col("label") == 1)
    )
    is_val, is_test = (col("split_name") == name for name in ("val", "test"))
    platt_params = fit_sigmoids(scored_df.where(is_val), col("model_name"))
    platt_df = create_local_df(
        scored_df.sparkSession,
        ((name, *params) for name, params in platt_params.items()),
        "model_name string, platt_a double, platt_b double",
    )
    raw_score = col("score")

    def brier(score: Column) -> Column:
        return avg(when(is_test, (score - col("label")) ** 2))

    return (
        scored_df.where(is_val | is_test)
        .join(broadcast_if_small(platt_df), "model_name")
        .groupBy(*platt_df.columns)
        .agg(
            count_if(is_val).alias("n_val"),
            has_multiple_values(when(is_val, raw_score)).alias("is_determined"),
            brier(raw_score).alias("brier_before"),
            brier(platt_scale(raw_score, col("platt_a"), col("platt_b"))).alias(
                "brier_after"
            ),
        )
        .where("is_determined")
        .select(
            "model_name", "n_val", "platt_a", "platt_b", "brier_before", "brier_after"
        )
    )


def count_minority_class(train: DataFrame) -> int:
    """Return the number of rows in the minority class."""
    return min(
        train.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
