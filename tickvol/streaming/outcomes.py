"""Join the prediction stream with the tick stream to evaluate each prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.functions.numeric import holds
from tickvol.functions.times import SECOND, micros_between
from tickvol.operators.predictions import STALE_DELAY, with_outcomes
from tickvol.schemas import TABLE_SCHEMAS
from tickvol.sources.tables import BatchLog
from tickvol.streaming.job import (
    MAX_EPOCH_MICROS,
    FINAL_BATCH,
    StatefulStreamJob,
    Counts,
    JobState,
)
from tickvol.streaming.ticks import drop_late_ticks, get_lookback_ticks

PREDICTION_COLUMNS = (
    "prediction_id",
    "ts",
    "feature_ts",
    "product_id",
    "model_type",
    "prediction",
)
OUTCOME_SCHEMA = "prediction_id bigint, n_returns bigint, realised_volatility double, label int, outcome string"


def side_by_side(predictions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union both streams into a single input for :class:`PredictionOutcomeJob`."""
    return predictions.select(
        struct(*PREDICTION_COLUMNS).alias("published")
    ).unionByName(
        ticks.select(struct(*ticks.columns).alias("tick")), allowMissingColumns=True
    )


class PredictionOutcomeJob(StatefulStreamJob):
    """Appends each prediction's outcome to ``outcomes`` once the frontier passes its horizon.

    Predictions are expected in ``ts`` order. Stale predictions and those without a ``feature_ts``
    are dropped, and out-of-order ones are quarantined in ``overtaken_predictions``. The streams may
    advance at any relative speed. State buffers the rows between the slower and the faster stream,
    plus about three minutes of lookback.
    """

    needs_arrival_order = True
    state_schemas = {
        "ticks": TABLE_SCHEMAS["ticks"],
        "predictions": (
            "prediction_id bigint, ts timestamp, feature_ts timestamp, product_id string, "
            "model_type string, prediction int, is_rated boolean"
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: DataFrame,
        config: Config = DEFAULTS,
    ) -> None:
        """``models`` maps each ``model_name`` to the ``tau`` that it was trained for."""
        super().__init__(spark, output)
        self._models = models
        self._config = config
        self._horizon = config.prediction_horizon * SECOND
        self._outcomes = BatchLog(spark, f"{output}/outcomes", OUTCOME_SCHEMA)

    def step(
        self, batch_df: DataFrame, state: JobState, batch_id: int
    ) -> tuple[JobState, Counts]:
        new_ticks = batch_df.where("tick IS NOT NULL").select("tick.*")
        accepted = drop_late_ticks(self, new_ticks, state, self._config, batch_id)
        ticks = state.tables["ticks"].unionByName(accepted.ticks)

        incoming = batch_df.where("published IS NOT NULL").select("published.*")
        publish_ts = unix_micros("ts")
        watermark = state.mark("prediction_clock")
        is_fresh = holds(micros_between("feature_ts", "ts") <= STALE_DELAY * SECOND)
        is_valid = is_fresh & (publish_ts >= watermark)
        is_out_of_order = is_fresh & (publish_ts < watermark)
        max_publish_ts = F.max(
            when(publish_ts <= self.start_time(batch_id), publish_ts)
        )
        stats_df = incoming.agg(
            greatest(max_publish_ts, lit(watermark)).alias("clock"),
            count("*").alias("n_predictions"),
            count_if(~is_fresh).alias("n_dropped"),
            count_if(is_out_of_order).alias("n_overtaken_predictions"),
        )
        counts = accepted.counts | stats_df.first().asDict()
        watermark = counts.pop("clock")
        if counts["n_overtaken_predictions"]:
            self.set_aside(
                "overtaken_predictions", incoming.where(is_out_of_order), batch_id
            )
        predictions = (
            state.tables["predictions"]
            .unionByName(incoming.where(is_valid).withColumn("is_rated", lit(False)))
            .groupBy(*PREDICTION_COLUMNS)
            .agg(bool_or("is_rated").alias("is_rated"))
        )

        evaluation_cutoff = accepted.frontier - self._horizon
        self._rate(predictions, ticks, evaluation_cutoff, batch_id)
        # Keep evaluated predictions in state for as long as duplicates can still arrive.
        retained = predictions.withColumn(
            "is_rated", unix_micros("feature_ts") < evaluation_cutoff
        ).where(~col("is_rated") | (publish_ts >= watermark))
        earliest_pending_ts = min(evaluation_cutoff, watermark - STALE_DELAY * SECOND)
        lookback = get_lookback_ticks(
            ticks, earliest_pending_ts, self._config, "tick_id"
        )
        watermarks = {"frontier": accepted.frontier, "prediction_clock": watermark}
        return (
            JobState(watermarks, {"ticks": lookback, "predictions": retained}),
            counts,
        )

    def flush(self, state: JobState) -> None:
        self._rate(
            state.tables["predictions"],
            state.tables["ticks"],
            MAX_EPOCH_MICROS,
            FINAL_BATCH,
        )

    def result(self) -> DataFrame:
        return self._outcomes.read()

    def _rate(
        self, predictions: DataFrame, ticks: DataFrame, end: int, batch_id: int | str
    ) -> None:
        ready_df = predictions.where(
            ~col("is_rated") & (unix_micros("feature_ts") < end)
        )
        self._outcomes.append(
            with_outcomes(ready_df, ticks, self._models, self._config), batch_id
        )
