"""Fixed-size hashed counters, aggregated over all rows of a DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickvol.session import get_shuffle_partitions

_SLICE_CELLS = 1 << 15
_SLICE_SCHEMA = "first long, width long, counts binary"


def count_cells(
    df: DataFrame,
    get_cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count how often each of ``size`` cell indices occurs in the arrays ``get_cells`` returns.

    Each task keeps one counter array. The arrays are summed slice by slice on the executors, so
    the driver receives ``size`` counts regardless of the number of rows or tasks. The result uses
    the smallest unsigned dtype that fits.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for cells in get_cells(batch):
                np.add.at(counts, cells, 1)
        for offset in range(0, size, _SLICE_CELLS):
            if (slice_counts := counts[offset : offset + _SLICE_CELLS]).any():
                yield _slice_to_batch(offset, slice_counts)

    spark = df.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partial_counts = df.coalesce(n_partitions).mapInArrow(
        count_partition, _SLICE_SCHEMA
    )
    summed = (
        partial_counts.repartition("first")
        .mapInArrow(_sum_slices, _SLICE_SCHEMA)
        .toArrow()
    )
    total = np.zeros(size, f"u{max(summed['width'].to_pylist(), default=1)}")
    for offset, counts in _read_slices(summed.to_batches()):
        total[offset : offset + len(counts)] = counts
    return total


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for offset, counts in _read_slices(batches):
        sums[offset] += counts
    return (_slice_to_batch(offset, counts) for offset, counts in sums.items())


def _slice_to_batch(offset: int, counts: np.ndarray) -> pa.RecordBatch:
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    row = {"first": offset, "width": downcast.itemsize, "counts": downcast.tobytes()}
    return pa.RecordBatch.from_pylist([row])


def _read_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for offset, width, counts in zip(*batch.columns):
            yield offset.as_py(), np.frombuffer(counts.as_buffer(), f"u{width}").astype(
                np.int64
            )
