"""Streaming job that generates risk alerts from predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tickvol.config import DEFAULTS, Config
from tickvol.frames import cached
from tickvol.functions.numeric import finite_or_null, holds
from tickvol.functions.times import SECOND, micros_between, add_micros, utc_day
from tickvol.operators.spans import merge_spans
from tickvol.sources.tables import ProcessedIdLog, MergeTable, by_day, by_hour
from tickvol.streaming.job import Counts, StreamJob

ALERT_SCHEMA = (
    "product_id string, alert_start timestamp, alert_end timestamp, raised_at timestamp, "
    "n_predictions bigint, peak_score double, last_batch bigint"
)


class SpikeAlertJob(StreamJob):
    """Maintains ``alerts``: one row per product and contiguous period of predicted volatility.

    A predicted spike covers the horizon after its tick. It is dropped and counted if it has no tick
    timestamp or was published after that horizon. The first prediction creates an alert and later
    ones extend it. Out-of-order and duplicate predictions are supported.

    The job keeps no executor state. Alerts are partitioned by end date and processed ids by hour,
    so the amount of data an on-time batch reads does not grow with the stream's history.
    """

    def __init__(
        self, spark: SparkSession, output: str, config: Config = DEFAULTS
    ) -> None:
        super().__init__(spark, output)
        self._horizon = config.prediction_horizon * SECOND
        self._hours = by_hour("ts")
        self._seen = ProcessedIdLog(
            spark, f"{output}/seen", "prediction_id", self._hours
        )
        self._alerts = MergeTable(
            spark, f"{output}/alerts", ALERT_SCHEMA, by_day("alert_end")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> Counts:
        spikes = batch_df.where("prediction = 1").select(
            "prediction_id",
            "ts",
            "feature_ts",
            "product_id",
            finite_or_null("score").alias("score"),
        )
        hours = self._hours.partitions_of(spikes)
        is_on_time = holds(micros_between("feature_ts", "ts") <= self._horizon)
        with cached(
            self._seen.unseen(spikes, hours, batch_id).distinct()
        ) as new_spikes:
            first_day, n_predictions, n_dropped = new_spikes.agg(
                utc_day(F.min(when(is_on_time, col("feature_ts")))),
                count_if(is_on_time),
                count_if(~is_on_time),
            ).first()
            if n_predictions:
                days = [day for day in self._alerts.partitions() if day >= first_day]
                on_time_spikes = new_spikes.where(is_on_time)
                self._alerts.rewrite(
                    days, lambda alerts: self._extend(alerts, on_time_spikes, batch_id)
                )
            self._seen.add(new_spikes, batch_id)
        return {"n_predictions": n_predictions, "n_dropped": n_dropped}

    def result(self) -> DataFrame:
        return self._alerts.read().drop("last_batch")

    def _extend(self, alerts: DataFrame, spikes: DataFrame, batch_id: int) -> DataFrame:
        """Merge spikes into the alerts without double-counting them when a batch is retried."""
        new_spans = spikes.select(
            "product_id",
            col("feature_ts").alias("alert_start"),
            add_micros("feature_ts", self._horizon).alias("alert_end"),
            col("ts").alias("raised_at"),
            col("score").alias("peak_score"),
            lit(0).alias("n_predictions"),
            lit(1).alias("n_added"),
        )
        spans = alerts.withColumn("n_added", lit(0)).unionByName(
            new_spans, allowMissingColumns=True
        )
        aggregations = {
            "raised_at": F.min,
            "peak_score": F.max,
            "n_predictions": F.sum,
            "n_added": F.sum,
            "last_batch": F.max,
        }
        bounds = "alert_start", "alert_end"
        count_increment = when(col("last_batch") == batch_id, 0).otherwise(
            col("n_added")
        )
        return merge_spans(
            spans, ["product_id"], bounds, self._horizon, aggregations
        ).withColumns(
            {
                "n_predictions": col("n_predictions") + count_increment,
                "last_batch": lit(batch_id).cast("bigint"),
            }
        )
