"""Exact classification metrics and threshold tuning, per group of scored rows.

Metrics derive from a curve with one row per distinct score. Ties are counted before the shuffle
and cumulative counts are computed over balanced slices, so no group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from tickvol.frames import broadcast_if_small, materialize, with_sql
from tickvol.functions.aggregates import Count, Frame, GroupTotal, Sum
from tickvol.functions.numeric import double, finite_or_null
from tickvol.operators.running import balanced_slices, with_running_aggregates

DEFAULT_THRESHOLD = 0.5
# Acceptance criteria: test average precision to exceed, and minimum relative gain over baseline.
TARGET_PR_AUC = 0.65
REQUIRED_GAIN = 0.1
OBJECTIVES = ("f1", "f1_precision", "f1_recall", "middle")
CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
RATE_METRICS = ("precision", "recall", "f1")
AUC_METRICS = ("pr_auc", "roc_auc")
# Metric names used when logging confusion counts for a run.
CONFUSION_METRIC_NAMES = {
    "tp": "true_positives",
    "fp": "false_positives",
    "tn": "true_negatives",
    "fn": "false_negatives",
}

# SQL over the score curve. Precision and recall apply per point, the class check per group.
_PRECISION = "coalesce(try_divide(tp, tp + fp), 0D)"
_RECALL = "coalesce(try_divide(tp, n_positive), 0D)"
_HAS_BOTH_CLASSES = "sum(positives) > 0 AND sum(negatives) > 0"


def filter_finite_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rows whose ``score`` is finite."""
    return scored_df.where(finite_or_null("score").isNotNull())


def score_curve(
    scored_df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per group and distinct ``score``; label 1 is positive and others negative.

    ``positives`` and ``negatives`` count rows with that score, ``tp`` and ``fp`` count rows at or
    above it, and ``n_positive`` and ``n_negative`` are group totals. ``place`` is the descending
    rank among the group's ``n_scores`` scores. ``extra_aggs`` are additional per-score aggregates.
    """
    counts_df = scored_df.groupBy(*keys, "score").agg(
        expr("count(score) FILTER (WHERE label = 1) AS positives"),
        expr("count(score) FILTER (WHERE label != 1) AS negatives"),
        *extra_aggs,
    )
    negated_score = -col("score")
    aggregates = {
        "tp": Sum("positives"),
        "fp": Sum("negatives"),
        "place": Count("score"),
        "n_positive": GroupTotal("positives"),
        "n_negative": GroupTotal("negatives"),
        "n_scores": GroupTotal("1"),
    }
    slices = balanced_slices(
        scored_df.select(negated_score.alias("descent")), ["descent"]
    )
    curve_df = with_running_aggregates(
        counts_df.withColumn("descent", negated_score),
        keys,
        ["descent"],
        aggregates,
        slices=slices,
    )
    return curve_df.drop("descent")


def ranking_metrics(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute step-wise average precision and tie-averaged ROC AUC of each group's finite scores.

    ``extra_aggs`` are additional aggregates over the same :func:`score_curve`.
    """
    return (
        score_curve(filter_finite_scores(scored_df), keys)
        .groupBy(*keys)
        .agg(
            expr("sum(positives + negatives) AS n_rows"),
            F.sum("positives").alias("n_positive"),
            *_auc_aggregates(),
            *extra_aggs,
        )
    )


def trailing_ranking(
    scored_df: DataFrame, keys: Sequence[str], period_col: str, window_size: int
) -> DataFrame:
    """Compute metrics per group and integer period, pooling the previous ``window_size`` periods.

    Returns ``n_rows``, ``n_positive`` and ``pr_auc`` as in :func:`ranking_metrics` for periods with
    a non-empty window. To avoid copying each row into every window that contains it,
    ``window_size`` consecutive windows share one sorted block, each with its own running counts.
    Each row is therefore shuffled into at most two blocks.
    """
    valid_df = filter_finite_scores(scored_df).withColumn("descent", -col("score"))
    counts_df = valid_df.groupBy(*keys, period_col, "descent").agg(
        expr("count_if(label = 1) AS positives"), count("*").alias("ties")
    )
    first_block, last_block = (
        f"{period_col} + {step} - pmod({period_col} + {step}, {window_size})"
        for step in (1, window_size)
    )
    blocks_df = with_sql(
        counts_df,
        {"block": f"explode(sequence({first_block}, {last_block}, {window_size}))"},
    )

    aggregates, window_metrics = {}, []
    for offset in range(window_size):
        in_window = (
            f"{period_col} - block BETWEEN {offset - window_size} AND {offset - 1}"
        )
        tp_col = f"tp_{offset}"
        predicted_pos_col = f"flagged_{offset}"
        aggregates |= {
            tp_col: Sum("positives").where(in_window),
            predicted_pos_col: Sum("ties").where(in_window),
        }
        precision_sum_sql = (
            f"sum(if({in_window}, positives * ({tp_col} / {predicted_pos_col}), 0D))"
        )
        pr_auc_sql = f"if(max({tp_col}) IN (0, max({predicted_pos_col})), 0D, {precision_sum_sql} / max({tp_col}))"
        counts_sql = f"max({predicted_pos_col}) AS n_rows, max({tp_col}) AS n_positive"
        window_metrics.append(
            expr(
                f"struct(block + {offset} AS {period_col}, {counts_sql}, {pr_auc_sql} AS pr_auc)"
            )
        )
    slices = balanced_slices(valid_df, ["descent"])
    return (
        with_running_aggregates(
            blocks_df,
            [*keys, "block"],
            ["descent"],
            aggregates,
            Frame.THROUGH_TIES,
            slices,
        )
        .groupBy(*keys, "block")
        .agg(array(*window_metrics).alias("windows"))
        .select(*keys, inline("windows"))
        .where("n_rows > 0")
    )


def precision_recall_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full precision-recall curve for each group."""
    return score_curve(filter_finite_scores(scored_df), keys).selectExpr(
        *keys,
        "score AS threshold",
        "tp",
        "fp",
        f"{_PRECISION} AS precision",
        f"{_RECALL} AS recall",
    )


def classification_report(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates from ``prediction`` and AUCs from ``score``, per group.

    Rows with a null label count only in ``n_rows``; rows without a finite score are not ranked.
    """
    confusion_aggs = confusion_counts("prediction = 1")
    per_score_aggs = [
        agg.alias(f"{name}_here")
        for name, agg in zip(CONFUSION_COLUMNS, confusion_aggs)
    ]
    curve_df = score_curve(
        scored_df.withColumn("score", finite_or_null("score")),
        keys,
        [count("*").alias("ties"), *per_score_aggs],
    )
    totals_df = curve_df.groupBy(*keys).agg(
        F.sum("ties").alias("n_rows"),
        *(F.sum(f"{name}_here").alias(name) for name in CONFUSION_COLUMNS),
        *_auc_aggregates(),
    )
    return with_rates(totals_df).selectExpr(
        *keys,
        "n_rows",
        "tp + fn AS n_positive",
        *CONFUSION_COLUMNS,
        *RATE_METRICS,
        *AUC_METRICS,
    )


def confusion_counts(positive_condition: str) -> list[Column]:
    """Return ``CONFUSION_COLUMNS`` aggregates that compare a SQL condition with ``label``."""
    cases = ((True, "="), (True, "!="), (False, "!="), (False, "="))
    return [
        expr(
            f"count_if(({positive_condition}) = {predicted_positive} AND label {comparison} 1) AS {name}"
        )
        for name, (predicted_positive, comparison) in zip(CONFUSION_COLUMNS, cases)
    ]


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts; each is 0 where it is undefined."""
    ratios = ("tp, tp + fp", "tp, tp + fn", "2 * tp, 2 * tp + fp + fn")
    rates = (f"coalesce(try_divide({ratio}), 0D)" for ratio in ratios)
    return with_sql(confusion_df, dict(zip(RATE_METRICS, rates)))


def best_point(objective: str = "f1") -> Column:
    """Aggregate :func:`score_curve` output to the best point's ``threshold``, ``tp`` and ``fp``.

    Ties resolve to the lowest threshold. Single-class groups use the default threshold.
    """
    f1 = f"2 * ({_PRECISION} * {_RECALL}) / ({_PRECISION} + {_RECALL} + 1e-8)"
    objective_sql = {
        "f1": f1,
        "f1_precision": f"{f1} * (1 + {_PRECISION})",
        "f1_recall": f"{f1} * (1 + {_RECALL})",
        "middle": "n_scores - place = n_scores DIV 2",
    }[objective]
    optimal_point = expr(
        f"max_by(struct(score AS threshold, tp, fp), struct({objective_sql}, place))"
    )
    return when(expr(_HAS_BOTH_CLASSES), optimal_point).otherwise(
        operating_point_at(DEFAULT_THRESHOLD)
    )


def best_threshold() -> Column:
    """Aggregate :func:`score_curve` output to the ``best_threshold`` by F1."""
    return best_point()["threshold"].alias("best_threshold")


def operating_point_at(threshold: float) -> Column:
    """Aggregate :func:`score_curve` output to a fixed ``threshold`` with its ``tp`` and ``fp``."""
    tp, fp = (
        f"sum(if(score >= {threshold}D, {name}, 0))"
        for name in ("positives", "negatives")
    )
    return expr(f"struct({threshold}D AS threshold, {tp} AS tp, {fp} AS fp)")


def optimal_thresholds(
    scored_df: DataFrame, keys: Sequence[str], objectives: Sequence[str] = OBJECTIVES
) -> DataFrame:
    """Return the best threshold per group and objective, with its precision and recall."""
    best_points = map_from_arrays(
        lit(list(objectives)), array(*map(best_point, objectives))
    )
    return (
        score_curve(filter_finite_scores(scored_df), keys)
        .groupBy(*keys)
        .agg(F.sum("positives").alias("n_positive"), best_points.alias("chosen"))
        .select(*keys, "n_positive", explode("chosen").alias("objective", "point"))
        .select("*", "point.*")
        .selectExpr(
            *keys,
            "objective",
            "threshold",
            f"{_PRECISION} AS precision",
            f"{_RECALL} AS recall",
        )
    )


def tune_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tune a threshold for each model identified by ``keys``, using :func:`choose_thresholds`."""
    # Other splits only keep a model in the output. A constant score collapses them pre-shuffle.
    score = expr("if(split_name IN ('train', 'val'), score, 0D)")
    tuning_df = filter_finite_scores(scored_df).withColumn("score", score)
    split_metrics_df = ranking_metrics(
        tuning_df, [*keys, "split_name"], best_threshold()
    )
    return choose_thresholds(split_metrics_df, keys)


def choose_thresholds(split_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each model's best ``threshold`` on validation, or on train if only train has spikes.

    ``split_metrics_df`` must have ``n_positive`` and ``best_threshold``. ``tuned_on`` names the
    selected split, or is ``default`` if neither has a spike. Test rows are never used for tuning.
    """
    candidates = (
        f"max(struct(split_name AS tuned_on, best_threshold AS threshold)) "
        f"FILTER (WHERE split_name = '{name}' AND n_positive > 0)"
        for name in ("val", "train")
    )
    default = f"struct('default' AS tuned_on, {DEFAULT_THRESHOLD}D AS threshold)"
    chosen = expr(f"coalesce({', '.join(candidates)}, {default}) AS chosen")
    return split_metrics_df.groupBy(*keys).agg(chosen).select(*keys, "chosen.*")


def evaluate_thresholds(
    scored_df: DataFrame, thresholds_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and rates per model and split at tuned and default thresholds."""

    def build_confusion_struct(kind: str, threshold_sql: str) -> Column:
        return struct(
            lit(kind).alias("threshold_kind"),
            "tuned_on",
            expr(threshold_sql).alias("threshold"),
            *confusion_counts(f"score >= {threshold_sql}"),
        )

    confusion_structs = array(
        build_confusion_struct("tuned", "threshold"),
        build_confusion_struct("half", f"{DEFAULT_THRESHOLD}D"),
    )
    counts_df = (
        filter_finite_scores(scored_df)
        .join(broadcast_if_small(thresholds_df), list(keys))
        .groupBy(*keys, "split_name", "tuned_on", "threshold")
        .agg(confusion_structs.alias("decisions"))
    )
    return with_rates(counts_df.select(*keys, "split_name", inline("decisions")))


def evaluate_acceptance(scored_df: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Check each model's test metrics against absolute and baseline-relative deployment criteria.

    F1 and the false positive rate are computed at the model's tuned threshold.
    """
    keys = ["model_name"]
    test_df = filter_finite_scores(scored_df).where("split_name = 'test'")
    predictions_df = test_df.join(
        broadcast_if_small(tune_thresholds(scored_df, keys)), keys
    ).withColumn("prediction", expr("int(score >= threshold)"))
    report_df = materialize(classification_report(predictions_df, keys))
    (baseline_pr_auc,) = (
        report_df.where(col("model_name") == baseline).agg(F.max("pr_auc")).first()
    )
    gain = try_divide("pr_auc", double(baseline_pr_auc)) - 1
    return report_df.select(
        "model_name",
        "f1",
        expr("try_divide(fp, fp + tn) AS false_positive_rate"),
        "pr_auc",
        gain.alias("gain_over_baseline"),
        (col("pr_auc") > TARGET_PR_AUC).alias("meets_target"),
        (gain >= REQUIRED_GAIN).alias("beats_baseline"),
    )


def to_metric_records(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a per-split report into ``<split>_<metric>`` records, the format logged for runs."""
    metrics = [
        expr(f"double({name}) AS {CONFUSION_METRIC_NAMES.get(name, name)}")
        for name in (*AUC_METRICS, *RATE_METRICS, *CONFUSION_COLUMNS)
        if name in report_df.columns
    ]
    return report_df.unpivot(
        [*keys, "split_name"], metrics, "metric", "metric_value"
    ).select(
        *keys,
        concat_ws("_", "split_name", "metric").alias("metric_key"),
        "metric_value",
    )


def _auc_aggregates() -> list[Column]:
    """Return AUC aggregates over the curve. Pair counts use doubles to avoid bigint overflow."""
    average_precision = f"try_divide(sum(positives * {_PRECISION}), sum(positives))"
    concordant_pairs = "sum(negatives * (tp - positives / 2))"
    return [
        expr(f"if({_HAS_BOTH_CLASSES}, {average_precision}, 0D) AS pr_auc"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
    ]
