"""Exact substring deduplication using a suffix array partitioned across the cluster.

1. Texts are split into fragments so that equal substrings of ``min_length`` bytes fall in fragments
   with the same anchor. Only anchor hashes are shuffled to find the duplicated anchors.
2. Fragments with a duplicated anchor are partitioned by anchor. Each task sorts their suffixes and
   scans the longest common prefix (LCP) interval tree for all occurrences of maximal repeats.
3. An anchor with more than ``bucket_limit`` fragments is salted into buckets of about that size.
   The first occurrences in each salted bucket are then compared across buckets by a 128-bit hash.

Texts are compared as UTF-8 bytes, null is treated as empty, and matches never cross document
boundaries. "Earlier" means a smaller ``doc_id`` (nulls last) or a smaller offset in the same text.
Different texts with the same id are ordered by hash. Rows with identical id and text are treated
as one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvol.frames import broadcast_if_small, spread
from tickvol.llm.arrays import (
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    ranges,
    runs,
    rebatch_by_key,
)
from tickvol.llm.documents import (
    IDENTITY_COLUMNS,
    join_on_identity,
    key_to_doc_id,
    identity_columns,
    utf8,
)
from tickvol.llm.staging import Stage, scratch, materialize
from tickvol.llm.suffix_array import (
    Occurrences,
    split_into_fragments,
    find_repeats,
    extract_substrings,
)

MIN_LENGTH = 100
BUCKET_LIMIT = 4096

_BLOCK_FRAGMENTS = 1024
_ROWS_PER_BATCH = 1 << 16
_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "start"]
_POSITION_SCHEMA = "doc_key long, text_key long, start long"
_MATCH_SCHEMA = (
    f"{_POSITION_SCHEMA}, length long, first_key long, first_start long, window binary"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_maximal_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return groups of repeated substrings, with one ``doc_id, start`` row per occurrence.

    A group is keyed by its earliest occurrence: ``first_doc_id, first_start, length``. Repeats are
    maximal within fragments, which are shorter than 1.5 times ``min_length``, so a long passage is
    reported as a chain of overlapping groups. For anchors that exceed ``bucket_limit``, each
    repeated substring of ``min_length`` bytes forms its own group. Empty input returns no rows.
    """

    def emit_occurrences(block: pa.RecordBatch, matches: Occurrences) -> Iterator[dict]:
        is_salted = block["is_salted"].to_numpy(zero_copy_only=False)
        unsalted = Occurrences(
            *(values[~is_salted[matches.fragment]] for values in matches)
        )
        first = _get_position_columns(
            block, unsalted.first_fragment, unsalted.first_offset
        )
        group_key = {"first_key": first["doc_key"], "first_start": first["start"]}
        yield _get_position_columns(
            block, unsalted.fragment, unsalted.offset
        ) | group_key | {"length": unsalted.length}
        yield _get_unresolved_windows(
            block, min_length, np.zeros((len(block), min_length), bool)
        )

    with scratch(docs.sparkSession, "repeats") as stage:
        resolved, windows = _scan_repeats(
            docs, min_length, bucket_limit, emit_occurrences, stage
        )
        group_key = {
            "first_key": col("first.doc_key"),
            "first_start": col("first.start"),
        }
        matches = resolved.union(
            windows.withColumns(group_key).select(resolved.columns)
        )
        group_columns = [
            key_to_doc_id("first_key").alias("first_doc_id"),
            "first_start",
            "length",
        ]
        return materialize(
            matches.select(
                *group_columns, key_to_doc_id("doc_key").alias("doc_id"), "start"
            ),
            "repeats",
        )


def with_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``repeated_spans``: ranges covered by ``min_length``-byte substrings seen earlier.

    The ``start, end`` spans are half-open, sorted and maximal. A text with no repeats, such as a
    null or short one, gets an empty array. The result does not depend on ``bucket_limit``.
    """

    def emit_duplicate_spans(
        block: pa.RecordBatch, matches: Occurrences
    ) -> Iterator[dict]:
        is_duplicate = matches.fragment != matches.first_fragment
        starts = (matches.fragment * min_length + matches.offset)[is_duplicate]
        starts, ends = merge_spans(
            starts, starts + matches.length[is_duplicate] - min_length + 1
        )
        lengths = {"length": ends - starts + min_length - 1}
        yield _get_position_columns(block, *np.divmod(starts, min_length)) | lengths
        is_resolved = np.zeros((len(block), min_length), bool)
        is_resolved.ravel()[ranges(starts, ends - starts)] = True
        yield _get_unresolved_windows(block, min_length, is_resolved)

    with scratch(docs.sparkSession, "repeats") as stage:
        resolved, windows = _scan_repeats(
            docs, min_length, bucket_limit, emit_duplicate_spans, stage
        )
        windows = windows.where(struct(*_POSITION_COLUMNS) != col("first"))
        spans = resolved.union(windows.select(resolved.columns))
        span = struct("start", (col("start") + col("length")).alias("end"))
        merged = arrow_udf(_merge_spans_per_row, _SPANS_TYPE)(collect_list(span)).alias(
            "repeated_spans"
        )
        spans_by_doc = materialize(
            spans.groupBy(*IDENTITY_COLUMNS).agg(merged), "repeated-spans"
        )
    spans_or_empty = coalesce("repeated_spans", array().cast(_SPANS_TYPE))
    return join_on_identity(docs, spans_by_doc).withColumn(
        "repeated_spans", spans_or_empty
    )


def bytes_outside_spans(
    text: str, spans: str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be in ascending order.

    With ``whole_characters``, UTF-8 characters only partly covered by a span are kept intact.
    """

    def remove_spans(data: bytes, row_spans: list[dict[str, int]]) -> bytes:
        parts, position = [], 0
        for span in row_spans:
            start, end = span["start"], span["end"]
            while (
                whole_characters and start < end and _is_utf8_continuation(data, start)
            ):
                start += 1
            while whole_characters and start < end and _is_utf8_continuation(data, end):
                end -= 1
            parts.append(data[position:start])
            position = end
        return b"".join([*parts, data[position:]])

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist())
        return pa.array(
            (remove_spans(data.as_py(), row_spans) for data, row_spans in rows),
            texts.type,
        )

    return arrow_udf(remove_spans_batch, "binary")(utf8(text), spans)


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove previously seen substrings from each ``text``, keeping partly covered characters.

    All rows are retained, even if their text becomes empty. A null text stays null.
    """
    nested = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated = bytes_outside_spans(
        "text", "repeated_spans", whole_characters=True
    ).cast("string")
    row = col("row").withField("text", when(col("text").isNotNull(), deduplicated))
    return (
        with_repeated_spans(nested, min_length).select(row.alias("row")).select("row.*")
    )


def _scan_repeats(
    docs: DataFrame,
    window: int,
    bucket_limit: int,
    emit_rows: Callable[[pa.RecordBatch, Occurrences], Iterable[dict]],
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Build a suffix array for each block of buckets and pass its maximal repeats to ``emit_rows``.

    Returns two DataFrames: the emitted rows with a null ``window``, and the rows whose window was
    emitted more than once, joined to the position of its ``first`` occurrence.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _BLOCK_FRAGMENTS):
            ordered = batch.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
            block = ordered.take(
                runs(*(ordered[name].to_numpy() for name in _POSITION_COLUMNS))[0]
            )
            matches = find_repeats(block["text"], block["bucket"].to_numpy(), window)
            for columns in emit_rows(block, matches):
                n_rows = len(columns["start"])
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                yield pa.record_batch(null_columns | columns)

    if window < 2 or bucket_limit < 1:
        raise ValueError("min_length must be at least 2 and bucket_limit positive")
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    bucketed = _assign_buckets(
        stage(_find_shared_fragments(docs, window)), bucket_limit
    )
    rows = (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan_partition, schema)
    )
    hashes = {f"hash_{seed}": xxhash64(lit(seed), "window") for seed in range(2)}
    rows = stage(
        rows.withColumns(hashes | {"is_open": isnotnull("window")}).drop("window")
    )

    windows = rows.where("is_open")
    window_stats = windows.groupBy(*hashes).agg(
        F.min(struct(*_POSITION_COLUMNS)), count("*")
    )
    duplicates = window_stats.toDF(*hashes, "first", "count").where("count > 1")
    return rows.where("NOT is_open"), windows.join(duplicates, list(hashes))


def _assign_buckets(fragments: DataFrame, limit: int) -> DataFrame:
    """Assign each fragment a ``bucket`` by anchor, salting anchors with over ``limit`` rows."""
    bucket_counts = fragments.groupBy("anchor").agg(
        ceil(count("*") / limit).alias("buckets")
    )
    joined = fragments.join(
        broadcast_if_small(bucket_counts.where("buckets > 1")), "anchor", "left"
    )
    salt = coalesce(pmod(xxhash64(*_POSITION_COLUMNS), "buckets"), lit(0))
    bucket = col("anchor").bitwiseXOR(salt).alias("bucket")
    return joined.select(
        *_POSITION_COLUMNS, "text", bucket, isnotnull("buckets").alias("is_salted")
    )


def _find_shared_fragments(docs: DataFrame, window: int) -> DataFrame:
    """Return the fragments whose anchor occurs more than once, including their bytes."""
    texts = docs.select(*identity_columns(), utf8("text").alias("text"))
    # Salts depend on row order, so sort to keep them deterministic across task retries.
    ordered = spread(texts).sortWithinPartitions(*IDENTITY_COLUMNS)
    anchors = ordered.mapInArrow(
        partial(_list_anchors, window=window),
        f"{_POSITION_SCHEMA}, anchor long, salt long",
    )
    is_shared = (col("salt") > 0) | (
        count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    shared = anchors.withColumn("again", is_shared).where("again")
    starts_by_doc = shared.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set("start").alias("starts")
    )
    return texts.join(starts_by_doc, IDENTITY_COLUMNS).mapInArrow(
        partial(_fetch_fragments, window=window),
        f"{_POSITION_SCHEMA}, anchor long, text binary",
    )


def _list_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fragment's anchor, salting its third and later occurrences within a batch.

    Those occurrences are known duplicates, so they need not be co-located with the others. This
    limits skew, as each shuffle key gets at most two rows per batch.
    """
    for batch in batches:
        fragments = split_into_fragments(batch["text"], window)
        order = np.argsort(fragments.anchor, kind="stable")
        salt = np.empty_like(order)
        salt[order] = np.maximum(ranges(-1, runs(fragments.anchor[order])[1]), 0)
        for start in range(0, len(salt), _ROWS_PER_BATCH):
            chunk = slice(start, start + _ROWS_PER_BATCH)
            columns = {
                "start": fragments.start[chunk],
                "anchor": fragments.anchor[chunk],
                "salt": salt[chunk],
            }
            yield pa.record_batch(
                _get_identity_columns(batch, fragments.text[chunk]) | columns
            )


def _fetch_fragments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fragments = split_into_fragments(batch["text"], window)
        data, offsets = flatten_bytes(batch["text"])
        unique_indices = runs(*(batch[name].to_numpy() for name in IDENTITY_COLUMNS))[0]
        starts = batch["starts"].take(unique_indices)
        doc_indices = unique_indices[starts.value_parent_indices().to_numpy()]
        positions = offsets[fragments.text] + fragments.start
        selected = np.searchsorted(
            positions, np.sort(offsets[doc_indices] + starts.flatten().to_numpy())
        )
        for chunk_start in range(0, len(selected), _ROWS_PER_BATCH):
            chunk = selected[chunk_start : chunk_start + _ROWS_PER_BATCH]
            text = extract_substrings(data, positions[chunk], fragments.length[chunk])
            columns = {
                "start": fragments.start[chunk],
                "anchor": fragments.anchor[chunk],
                "text": text,
            }
            yield pa.record_batch(
                _get_identity_columns(batch, fragments.text[chunk]) | columns
            )


def _get_identity_columns(
    batch: pa.RecordBatch, indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[indices] for name in IDENTITY_COLUMNS}


def _get_position_columns(
    block: pa.RecordBatch, indices: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    return _get_identity_columns(block, indices) | {
        "start": block["start"].to_numpy()[indices] + offsets
    }


def _get_unresolved_windows(
    block: pa.RecordBatch, window: int, is_resolved: np.ndarray
) -> dict:
    """Return the windows of salted fragments for which ``is_resolved[fragment, offset]`` is false."""
    data, offsets = flatten_bytes(block["text"])
    counts = (np.diff(offsets) - window + 1) * block["is_salted"].to_numpy(
        zero_copy_only=False
    )
    indices, starts = np.nonzero((np.arange(window) < counts[:, None]) & ~is_resolved)
    lengths = np.full(len(indices), window)
    substrings = extract_substrings(data, offsets[indices] + starts, lengths)
    return _get_position_columns(block, indices, starts) | {
        "length": lengths,
        "window": substrings,
    }


def _merge_spans_per_row(spans: pa.Array) -> pa.Array:
    flat_spans = spans.flatten()
    row_offsets = spans.value_parent_indices().to_numpy() << 32
    starts, ends = merge_spans(
        *(row_offsets + field.to_numpy() for field in flat_spans.flatten())
    )
    fields = [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
    offsets = lengths_to_offsets(np.bincount(starts >> 32, minlength=len(spans)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
    )


def _is_utf8_continuation(data: bytes, position: int) -> bool:
    return position < len(data) and data[position] & 0xC0 == 0x80
