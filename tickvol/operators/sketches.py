"""Compact, mergeable sketches with guaranteed error bounds for latencies and ranking metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    signum,
    try_divide,
    when,
)

from tickvol.frames import materialize
from tickvol.functions.numeric import safe_divide
from tickvol.functions.times import DAY, HOUR, period_start
from tickvol.operators.ranking import ranking_metrics, filter_finite_scores
from tickvol.operators.requests import PERCENTILES, dedupe_requests

# Growth factor between consecutive latency buckets; a bucket's centre is within 0.5% of its values.
LATENCY_GROWTH = 1.01
BINS_PER_LOG_ODDS = 256


def hourly_latency_sketches(requests: DataFrame) -> DataFrame:
    """Return the hourly count ``n`` of latencies in each logarithmic bucket, keyed by its centre.

    The number of buckets depends on the latency range, not the request volume: under a thousand
    from one millisecond to ten seconds. Sketches are merged by summing their counts.
    """
    latency = col("latency_s")
    bucket = floor(log(latency) / math.log(LATENCY_GROWTH))
    centre = when(latency > 0, F.pow(LATENCY_GROWTH, bucket + 0.5)).otherwise(0.0)
    return (
        dedupe_requests(requests, "ts", "latency_s")
        .dropna(subset="latency_s")
        .groupBy(
            period_start("ts", HOUR).alias("hour_start"), centre.alias("latency_s")
        )
        .agg(count("*").alias("n"))
    )


def estimate_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and daily percentiles using only :func:`hourly_latency_sketches` output."""
    period_starts = create_map(
        lit("hour"), col("hour_start"), lit("day"), period_start("hour_start", DAY)
    )
    window = Window.partitionBy("grain", "period_start")
    cumulative = sketches.select(
        explode(period_starts).alias("grain", "period_start"), "latency_s", "n"
    ).withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("latency_s")),
            "size": F.sum("n").over(window),
        }
    )
    estimates = (
        expr(
            f"min(latency_s) FILTER (WHERE 100 * reached >= {percent} * size) AS p{percent}_s"
        )
        for percent in PERCENTILES
    )
    return cumulative.groupBy("grain", "period_start").agg(
        F.sum("n").alias("n_timed"), *estimates
    )


def estimate_ranking_metrics(
    scored: DataFrame, keys: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate average precision and ROC AUC within ``tolerance`` in one pass over the scores.

    Scores are counted in log-odds bins, which get narrower towards 0 and 1. Only the order within
    a bin is unknown, which gives lower and upper bounds on both metrics. Groups whose bounds are
    too far apart fall back to the exact computation.
    """
    scored = filter_finite_scores(scored)
    metric_bounds = materialize(_metric_bounds(_score_bins(scored, keys), keys))
    is_within_tolerance = col("uncertainty") <= tolerance
    estimates = metric_bounds.where(is_within_tolerance).drop("uncertainty")
    fallback_groups = metric_bounds.where(~is_within_tolerance).select(*keys)
    if fallback_groups.isEmpty():
        return estimates
    return estimates.unionByName(
        ranking_metrics(scored.join(fallback_groups, list(keys), "semi"), keys)
    )


def _score_bins(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    score = col("score")
    is_positive = col("label") == 1
    # Use separate bins for scores below 0, exactly 0, between 0 and 1, exactly 1 and above 1.
    region = signum(score) + signum(score - 1)
    log_odds = log(F.abs(try_divide(score, 1 - score)))
    return scored.groupBy(*keys, region, floor(log_odds * BINS_PER_LOG_ODDS)).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.max(score).alias("highest"),
        (F.min(score) < F.max(score)).alias("is_mixed"),
    )


def _metric_bounds(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the midpoint of each metric's bounds and the larger half-width as ``uncertainty``."""
    score_window = Window.partitionBy(*keys).orderBy(desc("highest"))
    positives = col("positives")
    negatives = col("negatives")
    is_mixed = col("is_mixed")
    tp, fp = col("tp"), col("fp")
    curve = bins.withColumns(
        {
            "tp": F.sum(positives).over(score_window),
            "fp": F.sum(negatives).over(score_window),
        }
    )

    def precision(n_tp: Column, n_fp: Column) -> Column:
        return when(is_mixed, safe_divide(n_tp, n_tp + n_fp)).otherwise(
            safe_divide(tp, tp + fp)
        )

    # Best case: a bin's positives are tied above its negatives. Worst case: they rank below them
    # without ties, so precision rises along a concave curve and is bounded below by the chord.
    best_case = precision(tp, fp - negatives)
    worst_case = (precision(tp - positives + 1, fp) + precision(tp, fp)) / 2
    upper, lower = (
        safe_divide(F.sum(positives * bound), F.sum(positives))
        for bound in (best_case, worst_case)
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    ambiguous_pairs = F.sum(when(is_mixed, positives.cast("double") * negatives))
    uncertainty = greatest(upper - lower, safe_divide(ambiguous_pairs, total_pairs)) / 2
    return curve.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("n_rows"),
        F.sum(positives).alias("n_positive"),
        when(total_pairs > 0, (upper + lower) / 2).otherwise(0.0).alias("pr_auc"),
        try_divide(F.sum(negatives * (tp - positives / 2)), total_pairs).alias(
            "roc_auc"
        ),
        when(total_pairs > 0, uncertainty).otherwise(0.0).alias("uncertainty"),
    )
