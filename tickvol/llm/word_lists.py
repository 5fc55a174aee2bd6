"""Pre-tokenize a batch of texts into distinct words that byte-level BPE encodes independently."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex

from tickvol.llm.arrays import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from tickvol.llm.vocabulary import Vocabulary

_CHUNK_BYTES = 1 << 18
_NUM_BYTE_TRIGRAMS = 1 << 24

# Per chunk of texts: the dictionary IDs of their segments, and each text's offset into those IDs.
_EncodedChunks = list[tuple[np.ndarray, np.ndarray]]


class WordSplitter:
    """Splits texts by a vocabulary's pattern and at positions that no token can span."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = vocabulary.pieces
        trigrams = {piece[i : i + 3] for piece in pieces for i in range(len(piece) - 2)}
        self._word = regex.compile(vocabulary.pattern)
        self._triples = list(map(int.from_bytes, trigrams))
        self._pairs = [int.from_bytes(piece) for piece in pieces if len(piece) == 2]

    def number_words(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct words in binary ``texts``, and each text as a list of word IDs.

        The regex is the bottleneck, so it only runs on deduplicated space-delimited segments.
        """
        segments, text_chunks = _dictionary_encode(texts, _split_at_spaces)
        if not len(segments):
            return segments, pa.array([[]] * len(texts), pa.list_(pa.int32()))
        words, segment_chunks = _dictionary_encode(segments, self._cut_into_words)
        segment_word_ids = np.concatenate([ids for ids, _ in segment_chunks])
        lengths = np.concatenate(
            [np.diff(id_offsets) for _, id_offsets in segment_chunks]
        )
        starts = lengths_to_offsets(lengths)

        word_counts = [
            np.diff(lengths_to_offsets(lengths[ids])[id_offsets])
            for ids, id_offsets in text_chunks
        ]
        offsets = lengths_to_offsets(np.concatenate(word_counts))
        text_word_ids = np.empty(offsets[-1], np.int32)
        position = 0
        for ids, _ in text_chunks:
            word_ids = segment_word_ids[ranges(starts[ids], lengths[ids])]
            text_word_ids[position : position + len(word_ids)] = word_ids
            position += len(word_ids)
        return words, pa.ListArray.from_arrays(offsets, text_word_ids)

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [
            self._word.findall(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        word_lists = pa.array(matches, pa.list_(pa.string()))
        data, word_offsets = flatten_bytes(word_lists.values)
        return _split_at_positions(
            data,
            word_offsets[word_lists.offsets.to_numpy()],
            word_offsets,
            self._seams(data),
        )

    def _seams(self, data: np.ndarray) -> np.ndarray:
        """Find split positions that no token can span.

        A spanning token would either equal the bigram across the position or contain a trigram
        that includes it.
        """
        padded = np.pad(data, 1).astype(np.int32)
        bigrams = padded[1:-2] << 8 | padded[2:-1]
        candidates = np.flatnonzero(~self._occurs[_NUM_BYTE_TRIGRAMS + bigrams])
        left = padded[candidates] << 16 | bigrams[candidates]
        right = bigrams[candidates] << 8 | padded[candidates + 3]
        return candidates[~(self._occurs[left] | self._occurs[right])] + 1

    @cached_property
    def _occurs(self) -> np.ndarray:
        """Lookup table of byte trigrams found within a token, followed by bigrams that are tokens."""
        lookup = np.zeros(_NUM_BYTE_TRIGRAMS + (1 << 16), bool)
        lookup[self._triples] = lookup[_NUM_BYTE_TRIGRAMS:][self._pairs] = True
        return lookup


def release_unused_memory() -> None:
    """Release freed memory retained by allocators so the executor can use it for BPE merges."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible ASCII character (always a word boundary)."""
    data, offsets = flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    return _split_at_positions(
        data, offsets, np.flatnonzero(is_visible[:-1] & (data[1:] == 0x20)) + 1
    )


def _split_at_positions(
    data: np.ndarray, offsets: np.ndarray, *positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at ``positions`` and return the segments and each text's first segment index."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([offsets, *positions])] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _dictionary_encode(
    texts: pa.Array, split_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
) -> tuple[pa.Array, _EncodedChunks]:
    """Return the distinct segments produced by ``split_fn``, and the texts as segment IDs."""
    release_unused_memory()
    dictionaries, chunks = [], []
    for segments, id_offsets in map(split_fn, iter_chunks(texts, _CHUNK_BYTES)):
        encoded = segments.dictionary_encode()
        dictionaries.append(encoded.dictionary)
        chunks.append(
            (
                encoded.indices.to_numpy().astype(np.min_scalar_type(len(segments))),
                id_offsets,
            )
        )
    ends = np.cumsum([len(dictionary) for dictionary in dictionaries])
    dictionaries = pa.concat_arrays(dictionaries)
    release_unused_memory()
    unified = dictionaries.dictionary_encode()
    chunk_mappings = zip(np.split(unified.indices.to_numpy(), ends), chunks)
    return unified.dictionary, [
        (id_map[ids], id_offsets) for id_map, (ids, id_offsets) in chunk_mappings
    ]
