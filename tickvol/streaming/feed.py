"""Streaming jobs for the raw exchange feed, which arrives in ``received_at`` order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, unix_micros

from tickvol.config import DEFAULTS, Config
from tickvol.frames import cached, spread, with_sql
from tickvol.functions.times import MINUTE, SECOND, iso_from_micros, period_start
from tickvol.jobs.incremental import IncrementalTrainingSet
from tickvol.operators.feed import (
    classify_messages,
    filter_market_messages,
    stamp_messages,
    extract_ticks,
)
from tickvol.sources import archive
from tickvol.sources.tables import ProcessedIdLog, MergeTable, by_day, by_hour
from tickvol.sources.topics import FolderTopic, Topic, feature_records
from tickvol.streaming.job import (
    MIN_EPOCH_MICROS,
    MAX_EPOCH_MICROS,
    FINAL_BATCH,
    StatefulStreamJob,
    Counts,
    JobState,
    StreamJob,
)
from tickvol.streaming.monitors import CountingJob
from tickvol.streaming.ticks import is_late


class IngestionJob(StreamJob):
    """Publishes keyed, timestamped market messages from the feed and archives them by day."""

    def __init__(
        self, spark: SparkSession, output: str, raw_topic: Topic | None = None
    ) -> None:
        super().__init__(spark, output)
        self.raw_topic = raw_topic or FolderTopic(spark, f"{output}/raw")

    def process(self, batch_df: DataFrame, batch_id: int) -> Counts:
        count_exprs = (
            F.expr("count(*) AS n_messages"),
            F.expr("count_if(skipped_as = 'control') AS n_control"),
            F.expr("count_if(skipped_as = 'unreadable') AS n_unreadable"),
        )
        observation = Observation()
        with cached(stamp_messages(spread(batch_df))) as timestamped_df:
            records = filter_market_messages(timestamped_df).withColumnsRenamed(
                archive.FEED_COLUMN_MAPPING
            )
            self.raw_topic.publish(records, batch_id)
            observed_df = filter_market_messages(
                timestamped_df.observe(observation, *count_exprs)
            )
            archive.write_archive(observed_df, f"{self.output}/archive", batch_id)
        return observation.get

    def result(self) -> DataFrame:
        return archive.read_archive(self.spark, f"{self.output}/archive")


class FeaturizationJob(StatefulStreamJob):
    """Keeps the ``features`` table consistent with all messages and publishes each row once.

    A row is published once its horizon and the allowed lateness have elapsed, or immediately if it
    arrives after that. Late messages are never dropped: they update the affected stored rows, but
    those rows are not republished.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        config: Config = DEFAULTS,
        feature_topic: Topic | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._wait = (config.prediction_horizon + config.allowed_lateness) * SECOND
        self._store = IncrementalTrainingSet(
            spark, output, config, "message_id", by_hour
        )
        self._published = ProcessedIdLog(
            spark, f"{output}/published", "message_id", by_hour("ts")
        )
        self.feature_topic = feature_topic or FolderTopic(
            spark, f"{output}/feature_messages"
        )

    def step(
        self, batch_df: DataFrame, state: JobState, batch_id: int
    ) -> tuple[JobState, Counts]:
        with cached(classify_messages(spread(batch_df)).drop("payload")) as parsed_df:
            stats_df = parsed_df.agg(
                F.count("*").alias("n_messages"),
                F.count("tick").alias("n_ticks"),
                F.count("reason").alias("n_rejected"),
                coalesce(
                    F.max(unix_micros("received_at")), lit(MIN_EPOCH_MICROS)
                ).alias("clock"),
            )
            counts = stats_df.first().asDict()
            changed_hours = self._store.merge(extract_ticks(parsed_df), str(batch_id))
        prev_watermark = state.mark("published")
        watermark = max(prev_watermark, counts.pop("clock") - self._wait)
        self._publish(prev_watermark, watermark, changed_hours, batch_id)
        return JobState({"published": watermark}), counts

    def flush(self, state: JobState) -> None:
        self._publish(state.mark("published"), MAX_EPOCH_MICROS, [], FINAL_BATCH)

    def result(self) -> DataFrame:
        return self._store.read()

    def _publish(
        self, start: int, end: int, changed_hours: list[str], batch_id: int | str
    ) -> None:
        """Publish rows between the ``start`` and ``end`` watermarks, plus new late rows."""
        start_hour = (
            ""
            if start <= MIN_EPOCH_MICROS
            else iso_from_micros(start).partition(":")[0]
        )
        table = self._store.table
        hours = [
            hour
            for hour in table.partitions()
            if hour >= start_hour or hour in changed_hours
        ]
        ready_df = table.read(hours).where(unix_micros("ts") < end)
        with cached(
            self._published.unseen(ready_df, hours, batch_id)
        ) as unpublished_df:
            self.feature_topic.publish(
                feature_records(unpublished_df, "message_id"), batch_id
            )
            self._published.add(unpublished_df, batch_id)


class FeedHealthJob(CountingJob):
    """Maintains per-minute message, tick, error and late-arrival counts in the ``minutes`` table.

    Every message is counted, regardless of arrival order.
    """

    keys = ("minute_start",)

    def __init__(
        self, spark: SparkSession, output: str, config: Config = DEFAULTS
    ) -> None:
        super().__init__(spark, output)
        self._counts = {
            "n_messages": F.count("*"),
            "n_ticks": F.count("tick"),
            "n_faulty": F.count("reason"),
            "n_late": count_if(is_late(config, "tick.ts")),
        }
        schema = (
            "minute_start timestamp, n_messages bigint, messages_per_s double, n_ticks bigint, "
            "n_faulty bigint, n_other bigint, n_late bigint, last_batch bigint"
        )
        self.table = MergeTable(
            spark, f"{output}/minutes", schema, by_day("minute_start")
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        minute = period_start("received_at", MINUTE).alias("minute_start")
        count_exprs = (expr.alias(name) for name, expr in self._counts.items())
        return classify_messages(batch_df).groupBy(minute).agg(*count_exprs)

    def sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._counts]

    def derive(self, totals: DataFrame) -> DataFrame:
        n_other_sql = "n_messages - n_ticks - n_faulty"
        return with_sql(
            totals, {"messages_per_s": "n_messages / 60", "n_other": n_other_sql}
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("last_batch")
