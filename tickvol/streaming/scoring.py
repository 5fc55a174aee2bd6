"""Streaming jobs that score a feature stream or process the raw feed end to end."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exists

from tickvol.config import DEFAULTS, Config
from tickvol.frames import cached, materialize, spread
from tickvol.functions.numeric import finite_or_null, holds
from tickvol.models.store import StoredModel
from tickvol.operators.feed import (
    classify_messages,
    filter_market_messages,
    stamp_messages,
    extract_ticks,
)
from tickvol.operators.ranking import DEFAULT_THRESHOLD
from tickvol.schemas import FEATURES, tick_schema
from tickvol.sources import archive
from tickvol.sources.topics import (
    FolderTopic,
    Topic,
    decode_features,
    decode_predictions,
    feature_records,
    encode_predictions,
)
from tickvol.streaming.job import (
    MAX_EPOCH_MICROS,
    FINAL_BATCH,
    StatefulStreamJob,
    Counts,
    JobState,
    StreamJob,
)
from tickvol.streaming.ticks import (
    drop_late_ticks,
    get_lookback_ticks,
    compute_finalized_features,
)


class PredictionJob(StreamJob):
    """Publishes one prediction per feature message.

    A message is rejected if it is malformed, has an infinite feature or has no finite score.
    Each batch is decoded, scored, counted and published in a single pass, without caching.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: StoredModel,
        threshold: float = DEFAULT_THRESHOLD,
        prediction_topic: Topic | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._model = model
        self._threshold = threshold
        self.prediction_topic = prediction_topic or FolderTopic(
            spark, f"{output}/predictions"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> Counts:
        has_infinity = holds(exists(array(*FEATURES), lambda x: F.abs(x) == math.inf))
        is_valid = (
            col("is_readable")
            & ~has_infinity
            & finite_or_null("probability").isNotNull()
        )
        count_exprs = (
            count("*").alias("n_messages"),
            count_if(is_valid).alias("n_predictions"),
            count_if(~is_valid).alias("n_rejected"),
        )
        scored = self._model.score(decode_features(spread(batch_df)), self._threshold)
        observation = Observation()
        valid_df = scored.observe(observation, *count_exprs).where(is_valid)
        if self.prediction_topic.publish(
            encode_predictions(valid_df, self._model.name), batch_id
        ):
            return observation.get
        # An earlier attempt already published this batch, so there was no write to observe.
        return scored.agg(*count_exprs).first().asDict()

    def result(self) -> DataFrame:
        return decode_predictions(self.prediction_topic.read())


class LivePipelineJob(StatefulStreamJob):
    """Archives the raw feed and publishes features and predictions for on-time ticks."""

    needs_arrival_order = True
    state_schemas = {"ticks": f"{tick_schema('message_id')}, received_at timestamp"}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: StoredModel,
        config: Config = DEFAULTS,
        threshold: float = DEFAULT_THRESHOLD,
        feature_topic: Topic | None = None,
        prediction_topic: Topic | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._model = model
        self._config = config
        self._threshold = threshold
        self.feature_topic = feature_topic or FolderTopic(
            spark, f"{output}/feature_messages"
        )
        self.prediction_topic = prediction_topic or FolderTopic(
            spark, f"{output}/predictions"
        )

    def step(
        self, batch_df: DataFrame, state: JobState, batch_id: int
    ) -> tuple[JobState, Counts]:
        feed = spread(batch_df)
        archive.write_archive(
            filter_market_messages(stamp_messages(feed)),
            f"{self.output}/archive",
            batch_id,
        )
        messages = materialize(classify_messages(feed).drop("payload"))
        new_ticks = extract_ticks(messages.where("NOT is_control"))
        accepted = drop_late_ticks(self, new_ticks, state, self._config, batch_id)
        ticks = state.tables["ticks"].unionByName(accepted.ticks)
        self._deliver(ticks, state.mark("frontier"), accepted.frontier, batch_id)

        stats_df = messages.selectExpr(
            "count(*) AS n_messages",
            "count_if(is_control) AS n_control",
            "count_if(reason IS NOT NULL AND NOT is_control) AS n_rejected",
        )
        lookback = get_lookback_ticks(
            ticks, accepted.frontier, self._config, "message_id"
        )
        counts = stats_df.first().asDict() | accepted.counts
        return JobState({"frontier": accepted.frontier}, {"ticks": lookback}), counts

    def flush(self, state: JobState) -> None:
        self._deliver(
            state.tables["ticks"], state.mark("frontier"), MAX_EPOCH_MICROS, FINAL_BATCH
        )

    def result(self) -> DataFrame:
        return decode_predictions(self.prediction_topic.read())

    def _deliver(
        self, ticks: DataFrame, start: int, end: int, batch_id: int | str
    ) -> None:
        features = compute_finalized_features(
            ticks, start, end, self._config, "message_id"
        )
        with cached(self._model.score(features, self._threshold)) as scored:
            self.feature_topic.publish(feature_records(scored, "message_id"), batch_id)
            records = encode_predictions(scored, self._model.name, "message_id")
            self.prediction_topic.publish(records, batch_id)
