"""Streaming jobs for ticks that arrive in ``received_at`` order.

A tick is late if it arrives more than the allowed lateness after its event time. Once the stream
reaches a given arrival time, no subsequent on-time tick can be older than that time minus the
allowed lateness. This watermark is the *frontier*. It is based on arrival time because, with an
event-time watermark, one exchange clock running fast would cause other on-time ticks to be dropped.

A source that violates this ordering can deliver an on-time tick behind the frontier. Such a tick is
*out of order* rather than late, and is never lost. The deduplication job still emits it. Jobs whose
output it would have changed count it in ``n_overtaken`` and quarantine it in their
``overtaken_ticks`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.functions.times import SECOND, instant, micros_between
from tickvol.operators.cleaning import TICK_KEY, dedupe_ticks
from tickvol.operators.features import rolling_features
from tickvol.schemas import FEATURES, TABLE_SCHEMAS, feature_schema
from tickvol.sources.tables import BatchLog
from tickvol.streaming.job import (
    MAX_EPOCH_MICROS,
    FINAL_BATCH,
    StatefulStreamJob,
    Counts,
    JobState,
)


@dataclass(frozen=True)
class AcceptedTicks:
    """A micro-batch's accepted ticks, updated frontier (epoch microseconds) and row counts."""

    ticks: DataFrame
    frontier: int
    counts: Counts


def is_late(config: Config = DEFAULTS, ts_column: str = "ts") -> Column:
    """Return whether a tick arrived more than the allowed lateness after its event time."""
    return micros_between(ts_column, "received_at") > config.allowed_lateness * SECOND


def _compute_batch_stats(
    job: StatefulStreamJob,
    ticks: DataFrame,
    frontier: int,
    config: Config,
    batch_id: int,
) -> Row:
    """Return a micro-batch's new ``frontier``, ``counts`` and ``oldest`` on-time event time.

    Arrival times in the future are invalid and do not advance the frontier.
    """
    event_ts = unix_micros("ts")
    arrival_ts = unix_micros("received_at")
    late = is_late(config)
    max_arrival_ts = F.max(when(arrival_ts <= job.start_time(batch_id), arrival_ts))
    new_frontier = greatest(
        max_arrival_ts - config.allowed_lateness * SECOND, lit(frontier)
    )
    counts = struct(
        count("*").alias("n_ticks"),
        count_if(late).alias("n_late"),
        count_if(~late & (event_ts < frontier)).alias("n_overtaken"),
    )
    min_event_ts = F.min(when(~late, event_ts))
    return (
        ticks.agg(new_frontier, counts, min_event_ts)
        .toDF("frontier", "counts", "oldest")
        .first()
    )


def drop_late_ticks(
    job: StatefulStreamJob,
    ticks: DataFrame,
    state: JobState,
    config: Config,
    batch_id: int,
) -> AcceptedTicks:
    """Drop late ticks from a micro-batch and quarantine out-of-order ticks for replay."""
    stats = _compute_batch_stats(job, ticks, state.mark("frontier"), config, batch_id)
    on_time_df = ticks.where(~is_late(config))
    is_out_of_order = unix_micros("ts") < state.mark("frontier")
    if stats.counts.n_overtaken:
        job.set_aside("overtaken_ticks", on_time_df.where(is_out_of_order), batch_id)
    return AcceptedTicks(
        on_time_df.where(~is_out_of_order), stats.frontier, stats.counts.asDict()
    )


def compute_finalized_features(
    ticks: DataFrame, start: int, end: int, config: Config, id_column: str
) -> DataFrame:
    """Compute rolling features for the ticks between two frontiers, ``[start, end)``."""
    event_ts = unix_micros("ts")
    return rolling_features(ticks.where(event_ts < end), config, id_column).where(
        event_ts >= start
    )


def get_lookback_ticks(
    ticks: DataFrame, frontier: int, config: Config, id_column: str
) -> DataFrame:
    """Return the ticks needed to compute rows from ``frontier`` onward.

    The lookback covers one window, plus each product's latest tick before that window.
    """
    is_recent = unix_micros("ts") > frontier - config.window_size * SECOND
    latest_tick = max_by(
        struct(*ticks.columns), struct("ts", "sequence_num", id_column)
    )
    previous_ticks = (
        ticks.where(~is_recent).groupBy("product_id").agg(latest_tick.alias("tick"))
    )
    return ticks.where(is_recent).unionByName(previous_ticks.select("tick.*"))


class RollingFeatureJob(StatefulStreamJob):
    """Appends each tick's features to the ``features`` table once they are finalized."""

    needs_arrival_order = True
    state_schemas = {"ticks": TABLE_SCHEMAS["ticks"]}

    def __init__(
        self, spark: SparkSession, output: str, config: Config = DEFAULTS
    ) -> None:
        super().__init__(spark, output)
        self._config = config
        schema = feature_schema("tick_id", ("midprice", *FEATURES))
        self._features = BatchLog(spark, f"{output}/features", schema)

    def step(
        self, batch_df: DataFrame, state: JobState, batch_id: int
    ) -> tuple[JobState, Counts]:
        accepted = drop_late_ticks(self, batch_df, state, self._config, batch_id)
        ticks = state.tables["ticks"].unionByName(accepted.ticks)
        self._deliver(ticks, state.mark("frontier"), accepted.frontier, batch_id)
        lookback = get_lookback_ticks(ticks, accepted.frontier, self._config, "tick_id")
        return (
            JobState({"frontier": accepted.frontier}, {"ticks": lookback}),
            accepted.counts,
        )

    def flush(self, state: JobState) -> None:
        self._deliver(
            state.tables["ticks"], state.mark("frontier"), MAX_EPOCH_MICROS, FINAL_BATCH
        )

    def result(self) -> DataFrame:
        return self._features.read()

    def _deliver(
        self, ticks: DataFrame, start: int, end: int, batch_id: int | str
    ) -> None:
        self._features.append(
            compute_finalized_features(ticks, start, end, self._config, "tick_id"),
            batch_id,
        )


class TickDeduplicationJob(StatefulStreamJob):
    """Appends the first occurrence of each on-time tick to the ``ticks`` table.

    A tick's deduplication key is evicted from state once the frontier passes it. Out-of-order
    ticks are deduplicated against the output table instead.
    """

    needs_arrival_order = True
    state_schemas = {"seen": "product_id string, ts timestamp, sequence_num bigint"}

    def __init__(
        self, spark: SparkSession, output: str, config: Config = DEFAULTS
    ) -> None:
        super().__init__(spark, output)
        self._config = config
        self._ticks = BatchLog(spark, f"{output}/ticks", TABLE_SCHEMAS["ticks"])

    def step(
        self, batch_df: DataFrame, state: JobState, batch_id: int
    ) -> tuple[JobState, Counts]:
        stats = _compute_batch_stats(
            self, batch_df, state.mark("frontier"), self._config, batch_id
        )
        existing = seen_keys = state.tables["seen"]
        if stats.counts.n_overtaken:
            existing = self._ticks.read_others(batch_id).where(
                col("ts") >= instant(stats.oldest)
            )
        deduped = dedupe_ticks(batch_df.where(~is_late(self._config)))
        appended = self._ticks.append(
            deduped.join(existing, list(TICK_KEY), "left_anti"), batch_id
        )
        n_appended = appended.count()
        n_duplicates = stats.counts.n_ticks - stats.counts.n_late - n_appended
        retained_keys = seen_keys.unionByName(appended.select(*TICK_KEY)).where(
            unix_micros("ts") >= stats.frontier
        )
        counts = stats.counts.asDict() | {
            "n_repeated": n_duplicates,
            "n_kept": n_appended,
        }
        return JobState({"frontier": stats.frontier}, {"seen": retained_keys}), counts

    def flush(self, state: JobState) -> None:
        """No-op: ticks are emitted immediately, so nothing is buffered."""

    def result(self) -> DataFrame:
        return self._ticks.read()
