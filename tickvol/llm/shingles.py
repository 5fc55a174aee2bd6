"""Word shingle sets and their prefixes under several global orderings, for prefix filtering."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickvol.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    list_array,
    mixed,
    hash_words,
)
from tickvol.llm.counters import count_cells

_HASH_BUCKET_BITS = 20
_CHUNK_BYTES = 1 << 18
_PROFILE_SCHEMA = (
    "size long, digest binary, prefix array<long>, other_prefixes array<array<int>>"
)


def shingle_set(text: Column | str, words: int) -> Column:
    """Return the distinct 64-bit shingle hashes of a binary text column."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return list_array(list(_iter_shingle_sets(texts, words)), np.int64)

    return arrow_udf(hash_shingles, "array<long>")(text)


def compute_global_orderings(
    texts: DataFrame, words: int, n_orderings: int
) -> np.ndarray:
    """Count hashed document frequencies over the binary ``text`` column, one row per ordering.

    An ordering ranks shingles by their bucket count, then by hash. Each row uses a different hash
    function, so all orderings put frequent shingles last but permute rare ones independently.
    The table has a fixed size, and the similarity join stays exact despite bucket collisions.
    """
    multipliers = _hash_multipliers(n_orderings)

    def iter_bucket_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        shingle_sets = _iter_shingle_sets(batch["text"], words)
        return (
            _bucket_indices(shingles, multipliers).ravel() for shingles in shingle_sets
        )

    counts = count_cells(
        texts.select("text"), iter_bucket_indices, n_orderings << _HASH_BUCKET_BITS
    )
    return (
        np.minimum(counts, np.uint32(2**31 - 1))
        .astype(np.int32)
        .reshape(n_orderings, -1)
    )


def profile(
    text: Column | str, words: int, threshold: Fraction, orderings: Broadcast
) -> Column:
    """Return the ``size``, ``digest`` and per-ordering prefixes of a binary text's shingle set.

    If two sets have a similarity of at least ``threshold``, their prefixes overlap under every
    ordering. ``prefix`` uses the first ordering. ``other_prefixes`` are only used to filter
    candidates, so 32-bit hashes suffice.
    """

    def compute_profiles(texts: pa.Array) -> pa.Array:
        counts = orderings.value.ravel()
        multipliers = _hash_multipliers(len(orderings.value))
        sizes = []
        digests = []
        prefixes = []
        other_prefixes = []
        for shingles in _iter_shingle_sets(texts, words):
            size = len(shingles)
            sort_keys = counts[_bucket_indices(shingles, multipliers)].astype(
                np.int64
            ) << 32 | np.arange(size)
            prefix_keys = np.sort(sort_keys)[
                :, : size - math.ceil(threshold * size) + 1
            ]
            first, *rest = shingles[prefix_keys & 0xFFFFFFFF]
            sizes.append(size)
            digests.append(hashlib.sha256(shingles).digest()[:16])
            prefixes.append(first)
            other_prefixes.extend(rest)
        offsets = np.arange(len(texts) + 1) * (len(multipliers) - 1)
        fields = {
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "prefix": list_array(prefixes, np.int64),
            "other_prefixes": pa.ListArray.from_arrays(
                offsets, list_array(other_prefixes, np.int32)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return arrow_udf(compute_profiles, _PROFILE_SCHEMA)(text)


def _iter_shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text shorter than the shingle size produces one shingle, or none if it has no words.
    """
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        word_hashes, offsets = hash_words(chunk)
        lengths = np.diff(offsets)
        remaining_words = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
        hashes = word_hashes
        for shift in range(1, words):
            hashes = np.where(
                remaining_words > shift,
                mixed(hashes) + np.roll(word_hashes, -shift),
                hashes,
            )
        shingle_counts = np.maximum(lengths - words + 1, np.minimum(lengths, 1))
        for start, count in zip(offsets.tolist(), shingle_counts.tolist()):
            shingles = np.sort(hashes[start : start + count])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def _hash_multipliers(n_orderings: int) -> np.ndarray:
    return (
        mixed(np.arange(1, n_orderings + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        | np.uint64(1)
    )[:, None]


def _bucket_indices(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the shingles' indices into the flattened count table, one row per ordering."""
    buckets = (shingles * multipliers >> np.uint64(64 - _HASH_BUCKET_BITS)).view(
        np.int64
    )
    return buckets + (np.arange(len(multipliers)) << _HASH_BUCKET_BITS)[:, None]
