"""Replay a historical table as incremental loads or as a stream, for backtests and backfills."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from tickvol.functions.times import instant
from tickvol.sources.tables import BatchLog, read_parquet_stream
from tickvol.streaming.job import StreamJob

DEFAULT_NUM_LOADS = 2


def split_into_loads(
    df: DataFrame, arrival_column: str, num_loads: int = DEFAULT_NUM_LOADS
) -> list[DataFrame]:
    """Split a table into consecutive loads of similar size by a timestamp or position column."""
    is_timestamp = dict(df.dtypes)[arrival_column] == "timestamp"
    column = col(arrival_column)
    to_literal = instant if is_timestamp else lit
    positions = df.select(
        (unix_micros(column) if is_timestamp else column).alias("position")
    )
    probabilities = [i / num_loads for i in range(1, num_loads)]
    bounds = positions.approxQuantile("position", probabilities, 0.01) or [0] * len(
        probabilities
    )
    above_bound = [
        lit(True),
        *(column > to_literal(int(bound)) for bound in bounds),
        lit(False),
    ]
    return [
        df.where(lower & ~upper) for lower, upper in zip(above_bound, above_bound[1:])
    ]


def replay_as_stream(
    loads: Iterable[DataFrame], landing_dir: str, max_bytes: int | None = None
) -> Iterator[DataFrame]:
    """Append each load to ``landing_dir``, yielding a stream over it after each write."""
    for batch_id, load in enumerate(loads):
        spark = load.sparkSession
        BatchLog(spark, landing_dir, load.schema.simpleString()).append(load, batch_id)
        yield read_parquet_stream(spark, landing_dir, load.schema, max_bytes)


def run_to_completion(job: StreamJob, streams: Iterable[DataFrame]) -> DataFrame:
    """Run the job on each stream, resuming from its checkpoint, then finalize its result."""
    for stream in streams:
        job.run(stream)
    job.finish()
    return job.result()


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_column: str,
    encode: Callable[[DataFrame], DataFrame] = lambda load: load,
) -> DataFrame:
    """Replay a table through the job in ``arrival_column`` order and return the final result."""
    loads = map(encode, split_into_loads(df, arrival_column))
    return run_to_completion(
        job, replay_as_stream(loads, f"{job.output}/input", job.batch_limit())
    )
