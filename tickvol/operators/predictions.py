"""Prediction monitoring: distribution, publication delay and realised outcomes.

The prediction log may contain duplicate rows. Every function counts each prediction once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    isnan,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.frames import broadcast_if_small, materialize
from tickvol.functions.aggregates import Last
from tickvol.functions.numeric import finite_or_null, holds, population_std
from tickvol.functions.times import HOUR, floor_to, period_start, seconds_between
from tickvol.operators import ranking
from tickvol.operators.features import with_forward_volatility
from tickvol.operators.quantiles import linear_percentile, rank_values
from tickvol.operators.timeline import Timeline, apply_over_timeline
from tickvol.schemas import FEATURES, TARGET

# Tick-to-prediction delay thresholds in seconds: the latency target and the staleness cutoff.
SLOW_DELAY = 2
STALE_DELAY = 60
# Alert when hourly PR AUC falls below this fraction of PR AUC over the preceding REFERENCE_HOURS.
MIN_QUALITY_RATIO = 0.9
REFERENCE_HOURS = 24
OUTCOME_COLUMNS = (
    "prediction_id",
    "n_returns",
    "realised_volatility",
    "label",
    "outcome",
)


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Summarise spike counts, probabilities and imputed inputs per model and product."""
    features = array(*(f"features.{name}" for name in FEATURES))
    is_imputed = exists(features, lambda value: value.isNull() | isnan(value))
    is_spike = col("prediction") == 1
    return (
        _dedupe_predictions(
            predictions,
            *("model_type", "product_id", "ts", "prediction"),
            finite_or_null("probability").alias("probability"),
            is_imputed.alias("is_imputed"),
        )
        .groupBy("model_type", "product_id")
        .agg(
            count_if(is_spike).alias("n_spikes"),
            count_if(~is_spike).alias("n_normal"),
            (100 * count_if(is_spike) / count("*")).alias("spike_pct"),
            avg("probability").alias("mean_probability"),
            population_std("probability").alias("std_probability"),
            count_if("is_imputed").alias("n_imputed"),
            F.max("ts").alias("last_ts"),
        )
    )


def prediction_delays(predictions: DataFrame) -> DataFrame:
    """Compute tick-to-prediction delay statistics per model and hour."""
    keys = ["model_type", "hour_start"]
    delays_df = predictions.withColumns(
        {
            "hour_start": period_start("ts", HOUR),
            "delay": seconds_between("feature_ts", "ts"),
        }
    )
    deduped_df = _dedupe_predictions(delays_df, *keys, "delay")
    delay = col("delay")
    stats_df = deduped_df.groupBy(*keys).agg(
        count("*").alias("n_predictions"),
        count(delay).alias("n_timed"),
        avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        count_if(delay >= SLOW_DELAY).alias("n_slow"),
        count_if(delay >= STALE_DELAY).alias("n_stale"),
    )
    p95_df = (
        rank_values(deduped_df, keys, "delay", like=delays_df)
        .groupBy(*keys)
        .agg(linear_percentile(95).alias("p95_delay_s"))
    )
    return stats_df.join(p95_df, keys, "left").select(
        *keys,
        *("n_predictions", "n_timed", "mean_delay_s", "p95_delay_s", "max_delay_s"),
        *("n_slow", "n_stale"),
    )


def with_outcomes(
    predictions: DataFrame,
    ticks: DataFrame,
    models: DataFrame,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Add realised volatility, label and outcome columns to deduplicated predictions.

    ``models`` maps each ``model_name`` to the spike threshold ``tau`` it was trained with.
    """
    timestamped_df = predictions.dropna(subset="feature_ts").withColumn(
        "ts", col("feature_ts")
    )
    missing_ts_df = predictions.where("feature_ts IS NULL").withColumn(
        "n_returns", lit(0)
    )
    thresholds_df = models.selectExpr("model_name AS model_type", "tau")
    label = col("label")
    predicted_positive = col("prediction") == 1
    outcome = (
        when(label == 1, when(predicted_positive, "tp").otherwise("fn"))
        .when(label == 0, when(predicted_positive, "fp").otherwise("tn"))
        .otherwise("unknown")
    )
    return (
        with_forward_volatility(timestamped_df, ticks, config)
        .unionByName(missing_ts_df, allowMissingColumns=True)
        .join(broadcast_if_small(thresholds_df), "model_type", "left")
        .withColumn("label", (col(TARGET) >= finite_or_null("tau")).cast("int"))
        .withColumn("outcome", outcome)
        .withColumnRenamed(TARGET, "realised_volatility")
        .drop("ts", "tau")
    )


def outcomes(
    predictions: DataFrame,
    ticks: DataFrame,
    models: DataFrame,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Return one row per prediction with its realised volatility and classification outcome."""
    return with_outcomes(
        _select_for_evaluation(predictions), ticks, models, config
    ).select(*OUTCOME_COLUMNS)


def hourly_quality(
    predictions: DataFrame,
    ticks: DataFrame,
    models: DataFrame,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Compute classification metrics against realised outcomes per model and tick hour."""
    keys = ["model_type", "hour_start"]
    timestamped_df = _select_for_evaluation(
        predictions.dropna(subset="feature_ts"), "score"
    )
    outcomes_df = with_outcomes(timestamped_df, ticks, models, config).select(
        "model_type",
        period_start("feature_ts", HOUR).alias("hour_start"),
        *("label", "prediction", "score"),
    )
    return ranking.classification_report(materialize(outcomes_df), keys).selectExpr(
        *keys,
        "n_rows - tp - fp - tn - fn AS n_unknown",
        *(*ranking.CONFUSION_COLUMNS, *ranking.RATE_METRICS, *ranking.AUC_METRICS),
    )


def labelled_scores(
    predictions: DataFrame,
    ticks: DataFrame,
    models: DataFrame,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Return the model, tick time, score and realised label of predictions that have all four."""
    scored_df = _select_for_evaluation(
        ranking.filter_finite_scores(predictions).dropna(subset="feature_ts"), "score"
    )
    labelled_df = with_outcomes(scored_df, ticks, models, config).dropna(subset="label")
    return labelled_df.select("model_type", "feature_ts", "score", "label")


def quality_changes(labelled_df: DataFrame) -> DataFrame:
    """Compare each model's hourly average precision with that of its pooled previous 24 hours.

    Each metric is null unless both classes are present. ``alert`` flags a drop of more than 10%.
    ``labelled_df`` is the output of :func:`labelled_scores` and is read several times.
    """
    keys = ["model_type", "hour"]
    hour = (floor_to(unix_micros("feature_ts"), HOUR) / HOUR).cast("bigint")
    hourly_df = labelled_df.withColumn("hour", hour)
    pr_auc_sql = "if(n_positive IN (0, n_rows), NULL, pr_auc)"
    current_df = ranking.ranking_metrics(hourly_df, keys).selectExpr(
        *keys, "n_rows AS n_labelled", f"{pr_auc_sql} AS pr_auc"
    )
    reference_df = ranking.trailing_ranking(
        hourly_df, ["model_type"], "hour", REFERENCE_HOURS
    ).selectExpr(*keys, "n_rows AS n_reference", f"{pr_auc_sql} AS reference_pr_auc")
    ratio = try_divide("pr_auc", "reference_pr_auc")
    return current_df.join(reference_df, keys, "left").select(
        "model_type",
        timestamp_micros(col("hour") * HOUR).alias("hour_start"),
        *("n_labelled", "pr_auc"),
        coalesce("n_reference", lit(0)).alias("n_reference"),
        "reference_pr_auc",
        ratio.alias("quality_ratio"),
        holds(F.round(ratio, 9) < MIN_QUALITY_RATIO).alias("alert"),
    )


def inspect_messages(predictions: DataFrame, min_messages: int = 10) -> DataFrame:
    """Return each prediction's earliest message, delivery count and available feature names.

    Every row also includes the topic's ``total_messages``, whether that total reaches
    ``min_messages``, and a ``stuck`` flag that is true when all predictions have the same value.
    """
    total_messages, is_stuck = predictions.agg(
        count("*"), holds(F.min("prediction") == F.max("prediction"))
    ).first()
    available_features = (
        when(finite_or_null(f"features.{name}").isNotNull(), name)
        for name in sorted(FEATURES)
    )
    message = struct(
        *("ts", "product_id", "prediction", "score", "probability", "model_type"),
        when(isnotnull("features"), concat_ws(",", *available_features)).alias(
            "feature_names"
        ),
    )
    return (
        predictions.groupBy("prediction_id")
        .agg(count("*").alias("n_copies"), F.min(message).alias("message"))
        .select(
            *("prediction_id", "n_copies", "message.*"),
            lit(total_messages).cast("bigint").alias("total_messages"),
            lit(total_messages >= min_messages).alias("ok"),
            lit(is_stuck).alias("stuck"),
        )
    )


def join_latest_predictions(ticks: DataFrame, predictions: DataFrame) -> DataFrame:
    """As-of join each tick to its product's latest prediction published at or before the tick.

    Both inputs are unioned and sorted, with predictions ordered before ticks on timestamp ties.
    """
    prediction_events_df = predictions.select(
        "product_id",
        "ts",
        lit(0).alias("side"),
        col("prediction_id").alias("id"),
        struct("prediction_id", "prediction", "score", "ts").alias("published"),
    )
    tick_events_df = ticks.selectExpr("product_id", "ts", "1 AS side", "tick_id AS id")

    def attach_latest_prediction(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.before(df, {"latest": Last("published")}).where("side = 1")

    events_df = prediction_events_df.unionByName(
        tick_events_df, allowMissingColumns=True
    )
    return apply_over_timeline(
        events_df, ["side", "id"], attach_latest_prediction, predecessor="side = 0"
    ).select(
        col("id").alias("tick_id"),
        "latest.prediction_id",
        "latest.prediction",
        "latest.score",
        seconds_between("latest.ts", "ts").alias("age_s"),
    )


def _dedupe_predictions(predictions: DataFrame, *columns: Column | str) -> DataFrame:
    return predictions.select("prediction_id", *columns).distinct()


def _select_for_evaluation(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    return _dedupe_predictions(
        predictions, "product_id", "feature_ts", "model_type", "prediction", *extra_cols
    )
