"""Early-warning analysis: detect volatility bursts and match them to earlier predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from tickvol.config import DEFAULTS, Config
from tickvol.functions.numeric import double, finite_or_null
from tickvol.functions.times import SECOND, period_start, seconds_between, add_micros
from tickvol.operators.spans import merge_spans

BURST_KEY = ["product_id", "burst_start"]


def find_bursts(
    features: DataFrame, tau: float | None, config: Config = DEFAULTS
) -> DataFrame:
    """Sessionize each product's rows with trailing volatility of at least ``tau`` into bursts.

    A burst ends after a full window with no such row; rows below ``tau`` in between do not end it.
    """
    window = config.window_size * SECOND
    spike_spans = features.where(
        finite_or_null("rolling_std_returns") >= double(tau)
    ).select(
        "product_id",
        col("ts").alias("burst_start"),
        add_micros("ts", window).alias("burst_end"),
        lit(1).alias("n_rows"),
        col("rolling_std_returns").alias("peak_volatility"),
    )
    aggregates = {"n_rows": F.sum, "peak_volatility": F.max}
    merged = merge_spans(
        spike_spans, ["product_id"], ("burst_start", "burst_end"), window, aggregates
    )
    return merged.withColumn("burst_end", add_micros("burst_end", -window))


def with_warnings(
    bursts: DataFrame, predictions: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Add statistics on the predictions published for the product in the horizon before each burst.

    ``n_predictions`` counts distinct predictions and ``n_warnings`` those that predicted a spike.
    ``lead_s`` is the lead time of the earliest warning. ``bursts`` is read twice.

    The horizon before a burst overlaps at most two fixed time buckets of the same length, so the
    range join runs as an equi-join on the bucket and pairs a prediction only with nearby bursts.
    """
    horizon = config.prediction_horizon * SECOND
    lookback_start = add_micros("burst_start", -horizon)
    published_at = col("ts")
    buckets = array(
        period_start(lookback_start, horizon), period_start("burst_start", horizon)
    )
    bucketed_predictions = predictions.select(
        *("prediction_id", "product_id", "ts"),
        (col("prediction") == 1).alias("is_warning"),
        period_start("ts", horizon).alias("block"),
    )
    lead_time = when(col("is_warning"), seconds_between("ts", "burst_start"))
    warning_stats = (
        bucketed_predictions.join(
            bursts.withColumn("block", explode(buckets)), ["product_id", "block"]
        )
        .where((lookback_start <= published_at) & (published_at < col("burst_start")))
        .select(*BURST_KEY, "prediction_id", lead_time.alias("lead_s"))
        .distinct()
        .groupBy(*BURST_KEY)
        .agg(
            count("*").alias("n_predictions"),
            count("lead_s").alias("n_warnings"),
            F.max("lead_s").alias("lead_s"),
        )
    )
    return bursts.join(warning_stats, BURST_KEY, "left").fillna(
        0, ["n_predictions", "n_warnings"]
    )
