"""Base classes for streaming jobs: execution, recovery, counters and state management."""

from __future__ import annotations

import logging
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickvol.config import DEFAULTS, Config
from tickvol.errors import JobError
from tickvol.frames import create_local_df
from tickvol.sources import files
from tickvol.sources.tables import BatchLog, read_or_empty, save

log = logging.getLogger(__name__)

# Sentinel lower and upper bounds for any timestamp in a stream, in epoch microseconds.
MIN_EPOCH_MICROS = -(2**62)
MAX_EPOCH_MICROS = 2**62
FINAL_BATCH = "final"

Counts = dict[str, int]


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, counters and tables in one output directory.

    Spark replays the last uncommitted batch on restart, so every step must be idempotent.
    """

    output_mode = "append"
    needs_arrival_order = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def batch_limit(self, config: Config = DEFAULTS) -> int | None:
        """Return the maximum input bytes per micro-batch, or ``None`` for no limit.

        Jobs that need arrival order read all available input. Files written together overlap in
        time, so splitting them across batches would deliver their rows out of order.
        """
        return None if self.needs_arrival_order else config.max_batch_bytes

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Process all available input and stop, or keep triggering every ``interval`` if given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._handle)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
            .awaitTermination()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> Counts | None:
        """Write the results of one micro-batch and return its counters."""

    def finish(self) -> None:
        """Signal the end of input and flush any buffered rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return all output written so far."""

    def totals(self) -> dict[str, float]:
        """Return the counters summed over all batches, with the processing time in ``seconds``."""
        return self._totals_before(math.inf)[0]

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = time.monotonic()
        if counts := self.process(batch_df, batch_id):
            self._record(counts, batch_id, started_at)

    def _totals_before(self, batch_id: float) -> tuple[dict[str, float], str]:
        """Return the totals of all earlier batches and the path to write the next totals to.

        Running totals alternate between two files, so an interrupted write loses no data.
        """
        path_a, path_b = (f"{self.output}/counts/{slot}.json" for slot in (0, 1))
        candidates = [(-1, {}, path_a)]
        for path, other_path in ((path_a, path_b), (path_b, path_a)):
            if (snapshot := files.read_json(self.spark, path)) and snapshot[
                "batch"
            ] < batch_id:
                candidates.append((snapshot.pop("batch"), snapshot, other_path))
        return max(candidates, key=lambda candidate: candidate[0])[1:]

    def _record(self, counts: Counts, batch_id: int, started_at: float) -> None:
        elapsed = time.monotonic() - started_at
        totals, path = self._totals_before(batch_id)
        for name, count in {**counts, "seconds": elapsed}.items():
            totals[name] = totals.get(name, 0) + count
        files.write_json(self.spark, path, {**totals, "batch": batch_id})
        rates = ", ".join(
            f"{name} {n} ({n / elapsed:.0f}/s)" for name, n in counts.items()
        )
        log.info("%s, batch %s: %s", type(self).__name__, batch_id, rates)


@dataclass(frozen=True)
class JobState:
    """State carried between micro-batches: named timestamps, such as watermarks, and tables."""

    marks: Mapping[str, int] = field(default_factory=dict)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def mark(self, name: str) -> int:
        return self.marks.get(name, MIN_EPOCH_MICROS)


class StatefulStreamJob(StreamJob):
    """A streaming job that stores its state in Parquet tables, read and rewritten by every batch.

    Spark's keyed state would pin each product to one task and require reimplementing the features
    in Python. Storing state as rows lets micro-batches reuse the batch operators and distributes
    hot products across the cluster. State alternates between two directories, and a batch is
    committed once the marker file in its directory is written.
    """

    state_schemas: Mapping[str, str] = {}

    @abstractmethod
    def step(
        self, batch_df: DataFrame, state: JobState, batch_id: int
    ) -> tuple[JobState, Counts]:
        """Emit the rows finalized by this micro-batch and return the new state and counters."""

    @abstractmethod
    def flush(self, state: JobState) -> None:
        """Emit all buffered rows under the batch id ``FINAL_BATCH``."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if files.exists(self.spark, self._end_marker):
            raise JobError(
                f"the stream in {self.output} has ended and takes no more input"
            )
        started_at = time.monotonic()
        last_batch_id, state = self._restore()
        if batch_id <= last_batch_id:
            return
        state, counts = self.step(batch_df, state, batch_id)
        for name, table in state.tables.items():
            save(table, self._slot(batch_id), name)
        self._record(counts, batch_id, started_at)
        marker = {"batch": batch_id, "marks": state.marks}
        files.write_json(self.spark, f"{self._slot(batch_id)}/marker.json", marker)

    def finish(self) -> None:
        files.write_json(self.spark, self._end_marker, True)
        self.flush(self._restore()[1])

    def state(self) -> JobState:
        """Return the state as of the last committed batch."""
        return self._restore()[1]

    def set_aside(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write unprocessable rows to the dead-letter table ``name`` for a batch job to replay."""
        dead_letter_table = BatchLog(
            self.spark, f"{self.output}/{name}", df.schema.simpleString()
        )
        dead_letter_table.append(df, batch_id)

    def start_time(self, batch_id: int) -> int:
        """Return the batch's first attempt time in epoch microseconds, stable across retries."""
        path = f"{self.output}/state/started.json"
        first_attempt = files.read_json(self.spark, path)
        if not first_attempt or first_attempt["batch"] != batch_id:
            first_attempt = {"batch": batch_id, "time": time.time_ns() // 1000}
            files.write_json(self.spark, path, first_attempt)
        return first_attempt["time"]

    def _restore(self) -> tuple[int, JobState]:
        markers = (
            files.read_json(self.spark, f"{self._slot(slot)}/marker.json")
            for slot in (0, 1)
        )
        marker = max(
            filter(None, markers),
            key=lambda candidate: candidate["batch"],
            default=None,
        )
        schemas = self.state_schemas.items()
        if marker is None:
            return -1, JobState(
                {},
                {name: create_local_df(self.spark, [], ddl) for name, ddl in schemas},
            )
        state_dir = self._slot(marker["batch"])
        tables = {
            name: read_or_empty(self.spark, f"{state_dir}/{name}", ddl)
            for name, ddl in schemas
        }
        return marker["batch"], JobState(marker["marks"], tables)

    def _slot(self, batch_id: int) -> str:
        return f"{self.output}/state/{batch_id % 2}"

    @property
    def _end_marker(self) -> str:
        return f"{self.output}/state/ended.json"
