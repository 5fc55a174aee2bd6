"""Byte-level BPE as Spark expressions, producing the same token IDs as tiktoken.

A Python step pre-tokenizes a block of documents into words and deduplicates them. Higher-order
functions then apply the merges in rank order to each distinct word and reassemble each document
from its words' token IDs. There is no shuffle, so frequent words and duplicates cause no skew.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from tickvol.frames import spread
from tickvol.functions.numeric import holds
from tickvol.llm.arrays import flatten_bytes, iter_slices
from tickvol.llm.documents import unpack_rows, utf8
from tickvol.llm.vocabulary import Vocabulary
from tickvol.llm.word_lists import WordSplitter, release_unused_memory
from tickvol.session import session_setting

BLOCK_BYTES = 32 << 20

# Subtracted from ranks to make them negative, so they are distinct from token IDs and sort first.
_RANK_SHIFT = 1 << 30
_SHORT_WORD_BYTES = 48
_STEPS_PER_PASS = 1024


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each document's ``text`` with its token ``ids``, preserving the other columns.

    Null or empty text yields no IDs, invalid UTF-8 is read as U+FFFD, and special tokens are
    treated as plain text. Each word is encoded once per block of up to ``block_bytes`` of text.
    """
    row = struct("*").withField("text", lit("")).alias("row")
    packed_df = spread(docs_df.select(row, utf8("text").alias("text")))
    schema = StructType.fromDDL(
        "words array<array<short>>, word_numbers array<array<int>>"
    )
    pretokenize = partial(
        _split_blocks, splitter=WordSplitter(vocabulary), limit=block_bytes
    )
    blocks_df = packed_df.mapInArrow(
        pretokenize, schema.add("rows", ArrayType(packed_df.schema["row"].dataType))
    )

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(row: Column, word_indices: Column) -> Column:
            ids = flatten(transform(word_indices, lambda idx: encoded_words[idx]))
            return struct(row.alias("row"), ids.alias("ids"))

        return zip_with("rows", "word_numbers", assemble_document)

    encoded_df = blocks_df.select(
        inline(_let(encode_words("words", vocabulary), assemble_documents))
    )
    return unpack_rows(encoded_df, ["ids"]).drop("text")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. Returns null if the array is null or contains an unknown ID."""
    has_unknown_id = holds(
        (array_min(ids) < 0) | (array_max(ids) >= len(vocabulary.pieces))
    )
    return when(~has_unknown_id, _concat_pieces(ids, vocabulary.pieces))


def as_uint32(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Serialize token IDs as little-endian uint32, the format that training jobs read."""
    return _concat_pieces(
        ids, [n.to_bytes(4, "little") for n in range(len(vocabulary.pieces))]
    )


def truncate_plan_strings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that truncates expression arguments in query plan strings.

    Otherwise Spark prints the vocabulary (several megabytes) into every plan string of a query
    that encodes or decodes, and retains those strings after the query finishes.
    """
    return session_setting(spark, "spark.sql.debug.maxToStringFields", "1")


def encode_words(words: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each word in an array to token IDs. Words must be non-empty byte arrays."""
    ranks = vocabulary.ranks
    byte_ids = _literal([ranks[bytes([byte])] for byte in range(256)], "array<int>")

    def encode_with_rank_maps(rank_maps: Column) -> Column:
        def get_rank(left: Column, right: Column) -> Column:
            return rank_maps[left.bitwiseXOR(right)][left]

        def encode_word(word: Column) -> Column:
            return _apply_merges(transform(word, lambda byte: byte_ids[byte]), get_rank)

        return transform(words, encode_word)

    return transform(array(_rank_maps(vocabulary)), encode_with_rank_maps)[0]


def _apply_merges(
    byte_ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no mergeable pair remains.

    The aggregation state is one array that interleaves token IDs with the ranks of adjacent pairs
    (null if not mergeable). A merge splices the array and looks up only the new token's two pairs.
    """

    def interleave_ranks(ids: Column) -> Column:
        entries = transform(
            ids, lambda token, idx: array(get_rank(get(ids, idx - 1), token), token)
        )
        return flatten(entries)

    def extract_ids(state: Column) -> Column:
        return F.filter(state, lambda x: x >= 0)

    def merge_first(state: Column, pos: Column, token: Column) -> Column:
        left_rank = get_rank(get(state, pos - 4), token)
        right_rank = get_rank(token, get(state, pos + 2))
        head = F.slice(state, 1, pos - 3)
        tail = F.slice(state, pos + 3, size(state))
        return flatten(array(head, array(left_rank, token, right_rank), tail))

    def merge_all(state: Column, pos: Column, token: Column) -> Column:
        """Merge all occurrences of the pair at once, so a long run of one byte takes few steps."""
        serialized = format_string(
            "<%s>", array_join(extract_ids(state).cast("array<string>"), "><")
        )
        pair = format_string("<%d><%d>", state[pos - 2], state[pos])
        merged = replace(serialized, pair, format_string("<%d>", token))
        return _let(
            regexp_extract_all(merged, lit(r"\d+"), 0).cast("array<int>"),
            interleave_ranks,
        )

    def run_step(state: Column, _: Column) -> Column:
        def merge(pos: Column, token: Column) -> Column:
            first_merged = merge_first(state, pos, token)
            all_merged = merge_all(state, pos, token)
            return when(size(state) <= 2 * _SHORT_WORD_BYTES, first_merged).otherwise(
                all_merged
            )

        def merge_best_pair(min_rank: Column) -> Column:
            pos = array_position(state, min_rank).cast("int")
            merged = _let(
                pos,
                lambda pos: _let(
                    min_rank + _RANK_SHIFT, lambda token: merge(pos, token)
                ),
            )
            return when(min_rank < 0, merged).otherwise(state)

        return _let(array_min(state), merge_best_pair)

    def run_pass(state: Column, _: Column) -> Column:
        """Run a pass of merge steps, skipping finished words as even no-op steps copy the state."""
        n_steps = least(shiftright(size(state), 1) - 1, lit(_STEPS_PER_PASS))
        next_state = aggregate(array_repeat(lit(0), n_steps), state, run_step)
        return when(array_min(state) < 0, next_state).otherwise(state)

    def run_all_passes(ids: Column) -> Column:
        passes = sequence(lit(1), size(ids), lit(_STEPS_PER_PASS))
        return aggregate(passes, interleave_ranks(ids), run_pass, extract_ids)

    return _let(byte_ids, run_all_passes)


def _rank_maps(vocabulary: Vocabulary) -> Column:
    """Build a literal lookup table from token ID pairs to their shifted merge ranks.

    Spark map lookups are linear scans, so the table is bucketed into an array of small maps. The
    XOR of the two IDs selects the bucket, and the left ID is the key within it.
    """
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(1 << (len(ranks) - 1).bit_length())]
    for piece, rank in ranks.items():
        for split_idx in range(1, len(piece)):
            left = ranks.get(piece[:split_idx])
            right = ranks.get(piece[split_idx:])
            if left is not None and right is not None:
                buckets[left ^ right][left] = rank - _RANK_SHIFT
    nullable_buckets = [bucket or None for bucket in buckets]
    return _literal(nullable_buckets, "array<map<string, int>>").cast(
        "array<map<int, int>>"
    )


def _concat_pieces(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Concatenate the pieces indexed by ``ids``. Spark strings preserve arbitrary bytes."""
    lookup = _literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    token_bytes = transform(ids, lambda token_id: lookup[token_id])
    return array_join(token_bytes.cast("array<string>"), "").cast("binary")


def _literal(value: object, schema: str) -> Column:
    """Build a large constant from JSON, which the optimizer folds into a single literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _split_blocks(
    batches: Iterable[pa.RecordBatch], splitter: WordSplitter, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its distinct words and each document's word indices."""
    for batch in batches:
        for block_slice in iter_slices(flatten_bytes(batch["text"])[1], limit):
            words, word_indices = splitter.number_words(batch["text"][block_slice])
            data, offsets = flatten_bytes(words)
            words = pa.ListArray.from_arrays(offsets, data.astype(np.int16))
            columns = {
                "words": words,
                "word_numbers": word_indices,
                "rows": batch["row"][block_slice],
            }
            list_arrays = [
                pa.ListArray.from_arrays([0, len(column)], column)
                for column in columns.values()
            ]
            release_unused_memory()
            yield pa.record_batch(list_arrays, list(columns))
