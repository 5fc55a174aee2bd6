"""Read-only lookup tables, stored as sorted hash arrays that workers memory-map."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned

from tickvol.llm.arrays import runs
from tickvol.sources.files import make_dirs, task_file_system, resolve_task_dir

SHARD_ROWS = 1 << 19

# The five XXH64 primes, and the seed used by Spark's xxhash64.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42


@dataclass(frozen=True)
class HashArrays:
    """Integer ``columns`` indexed by a 64-bit key, sorted and sharded into equal key ranges.

    ``shards`` lists each shard's file name in ``folder`` and its row count.
    """

    folder: str
    columns: Sequence[str]
    shards: Sequence[tuple[str, int]]

    def __len__(self) -> int:
        return sum(n_rows for _, n_rows in self.shards)

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's row index (-1 if missing) and each column's values (0 if missing)."""
        order = np.argsort(keys)
        run_starts, run_lengths = runs(keys[order])
        unique_keys = keys[order[run_starts]]
        result = np.zeros((1 + len(self.columns), len(unique_keys)), np.int64)
        shard_ids = (unique_keys >> np.uint64(32)) * np.uint64(
            len(self.shards)
        ) >> np.uint64(32)
        bounds = np.searchsorted(
            shard_ids.view(np.int64), np.arange(len(self.shards) + 1)
        )
        row_offset = 0
        for (name, n_rows), low, high in zip(self.shards, bounds, bounds[1:]):
            if n_rows and high > low:
                shard_keys, *columns = _memory_map_shard(f"{self.folder}/{name}")
                indices = np.minimum(
                    np.searchsorted(shard_keys, unique_keys[low:high]), n_rows - 1
                )
                values = np.stack(
                    [row_offset + indices + 1, *(column[indices] for column in columns)]
                )
                result[:, low:high] = values * (
                    shard_keys[indices] == unique_keys[low:high]
                )
            row_offset += n_rows
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.repeat(np.arange(len(unique_keys)), run_lengths)
        result = result.take(inverse_indices, axis=1)
        return result[0] - 1, result[1:]


def write_hash_arrays(
    rows: DataFrame, folder: str, shard_rows: int = SHARD_ROWS
) -> HashArrays:
    """Write counts with a unique hash ``key`` to the URI ``folder``, one shard per task.

    Each task attempt writes its own file, and only files from successful attempts are referenced.
    """
    columns = [name for name in rows.columns if name != "key"]
    n_shards = max(1, math.ceil(rows.count() / shard_rows))

    def write_shard(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        arrays = {
            name: _downcast_counts(shard[name].to_numpy()[order]) for name in columns
        }
        batch = pa.record_batch({"key": keys[order], **arrays})
        name = f"{uuid.uuid4().hex}.arrow"
        file_system, path = resolve_task_dir(folder)
        with file_system.open_output_stream(f"{path}/{name}") as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)
        return pa.table(
            {"shard": shard["shard"][:1], "name": [name], "rows": [len(keys)]}
        )

    make_dirs(rows.sparkSession, folder)
    shard = shiftright(shiftrightunsigned("key", 32) * n_shards, 32)
    by_shard = rows.withColumn("shard", shard).groupBy("shard")
    manifest = by_shard.applyInArrow(
        write_shard, "shard long, name string, rows long"
    ).collect()
    files = {shard_id: (name, n_rows) for shard_id, name, n_rows in manifest}
    return HashArrays(
        folder, columns, [files.get(shard_id, ("", 0)) for shard_id in range(n_shards)]
    )


def xxhash64(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for long columns, so tasks can compute matching keys."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << np.uint64(bits) | values >> np.uint64(64 - bits)

    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    state = np.full(len(columns[0]), _SEED, np.uint64)
    for column in columns:
        state = (state + prime5 + 8) ^ rotate_left(
            column.view(np.uint64) * prime2, 31
        ) * prime1
        state = rotate_left(state, 27) * prime1 + prime4
        state = (state ^ state >> np.uint64(33)) * prime2
        state = (state ^ state >> np.uint64(29)) * prime3
        state ^= state >> np.uint64(32)
    return state


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - counts.max()))


def _memory_map_shard(uri: str) -> list[np.ndarray]:
    """Memory-map a shard's arrays, so all workers on a machine share them via the page cache.

    A remote shard is first copied to the executor's local directory, which Spark cleans up.
    """
    file_system, path = task_file_system(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        local_path = Path(SparkFiles.getRootDirectory(), Path(path).name)
        if not local_path.exists():
            temp_path = local_path.with_suffix(f".{uuid.uuid4().hex}")
            fs.copy_files(
                path, str(temp_path.absolute()), source_filesystem=file_system
            )
            temp_path.replace(local_path)
        path = str(local_path)
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return [column.to_numpy() for column in batch.columns]
