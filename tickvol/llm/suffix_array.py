"""Task-level repeat detection: split texts into fragments and scan their suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tickvol.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    binary_array,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    runs,
    hash_spans,
)

_WINDOWS_AT_ONCE = 1 << 16
_LEFT_DIVERSE = -1


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, byte offset, length and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


class Occurrences(NamedTuple):
    """Position and length of each maximal repeat occurrence, and where the repeat first occurs."""

    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first_fragment: np.ndarray
    first_offset: np.ndarray


def split_into_fragments(texts: pa.Array, window: int) -> Fragments:
    """Split texts into overlapping fragments so each ``window``-byte span is in exactly one.

    Each window selects an anchor, a little over half of its bytes, based only on its content
    (mod-sampling; Groot Koerkamp and Pibiri, 2024). Consecutive windows with the same anchor
    form a fragment, so identical windows always belong to fragments with identical anchors.
    """
    data, offsets = flatten_bytes(texts)
    changes = [np.empty((2, 0), np.int64), *_find_anchor_changes(data, offsets, window)]
    starts, anchors = np.concatenate(changes, axis=1)
    lengths = np.diff(starts, append=len(data) - window + 1) + window - 1
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_ids + 1]
    return Fragments(
        *(
            field[in_bounds]
            for field in (text_ids, starts - offsets[text_ids], lengths, anchors)
        )
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short spans of ``data`` into an Arrow binary array."""
    rows = _padded_rows(data, starts, lengths.max(initial=1))
    return binary_array(
        rows[np.arange(rows.shape[1]) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def find_repeats(fragments: pa.Array, anchors: np.ndarray, window: int) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``window`` bytes in ``fragments``.

    Fragments must be in corpus order. A repeat is maximal if its occurrences are neither all
    followed nor all preceded by the same byte. A fragment boundary always counts as a mismatch.
    """
    data, offsets = flatten_bytes(fragments)
    n_suffixes = np.where(
        _has_variants(fragments, anchors), np.diff(offsets) - window + 1, 1
    )
    fragment_ids = np.repeat(np.arange(len(fragments)), n_suffixes)
    offset = ranges(0, n_suffixes)
    starts = offsets[fragment_ids] + offset

    order, lcp = _enhanced_suffix_array(
        data, starts, offsets[fragment_ids + 1] - starts
    )
    lcp[lcp < window] = 0
    before = np.where(offset > 0, data[starts - 1].astype(np.int64), _LEFT_DIVERSE)[
        order
    ]
    is_candidate = _in_diverse_subtree(lcp, before)
    intervals = _find_maximal_intervals(
        lcp[is_candidate].tolist(), before[is_candidate].tolist()
    )
    interval_starts, sizes, depths = np.array(intervals, np.int64).reshape(-1, 3).T

    suffix_ids = order[is_candidate][ranges(interval_starts, sizes)]
    earliest = np.repeat(
        np.minimum.reduceat(suffix_ids, lengths_to_offsets(sizes)[:-1]), sizes
    )
    lengths = np.repeat(depths, sizes)
    return Occurrences(
        fragment_ids[suffix_ids],
        offset[suffix_ids],
        lengths,
        fragment_ids[earliest],
        offset[earliest],
    )


def _find_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield window starts where the anchor or text changes (row 0) and anchor hashes (row 1)."""
    seed = min(8, window // 2)
    modulus = (window - seed + 1) // 2
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for first_window in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        chunk_start = max(first_window - 1, 0)
        chunk = data[chunk_start : first_window + _WINDOWS_AT_ONCE + window - 1]
        positions = _find_minimizers(chunk, seed, 2 * modulus)[
            : len(chunk) - window + 1
        ]
        positions -= modulus * (positions - np.arange(len(positions)) >= modulus)
        is_start = np.diff(positions, prepend=-1) != 0
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(positions)]
                    )
                )
            ]
            - chunk_start
        ] = True
        is_start[: first_window - chunk_start] = False
        starts = np.flatnonzero(is_start)
        hashes = hash_spans(
            chunk, positions[starts], np.full(len(starts), window - modulus + 1)
        )
        yield np.stack([chunk_start + starts, hashes.view(np.int64)])


def _find_minimizers(data: np.ndarray, seed: int, choices: int) -> np.ndarray:
    """Locate the leftmost minimum ``seed``-byte hash in each window of ``choices`` positions."""
    position_mask = LOW_BYTE_MASKS[4]
    keys = (
        sliding_uint64(data) & LOW_BYTE_MASKS[seed]
    ) * GOLDEN_RATIO_64 & ~position_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & position_mask).view(np.int64)


def _padded_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    low = starts.min(initial=len(data))
    high = starts.max(initial=0) + width
    return sliding_window_view(np.pad(data[low:high], (0, width)), width)[starts - low]


def _has_variants(fragments: pa.Array, anchors: np.ndarray) -> np.ndarray:
    """Flag fragments that share their anchor with a non-identical fragment.

    For all other fragments, only the whole fragment can be a maximal repeat.
    """
    order = np.argsort(anchors)
    codes = fragments.dictionary_encode().indices.to_numpy()[order]
    starts, sizes = runs(anchors[order])
    has_variants = np.minimum.reduceat(codes, starts) != np.maximum.reduceat(
        codes, starts
    )
    return np.repeat(has_variants, sizes)[np.argsort(order)]


def _enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next."""
    order = (
        pc.sort_indices(extract_substrings(data, starts, lengths))
        .to_numpy()
        .view(np.int64)
    )
    rows = _padded_rows(data, starts[order], lengths.max() + 1)
    lengths = lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(lcp, 0)


def _in_diverse_subtree(lcp: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Flag suffixes to scan, skipping singletons and subtrees with a single preceding byte."""
    sizes = np.diff(np.flatnonzero(lcp == 0), prepend=-1)
    starts = lengths_to_offsets(sizes)[:-1]
    min_byte = np.minimum.reduceat(before, starts)
    max_byte = np.maximum.reduceat(before, starts)
    return np.repeat(
        (sizes > 1) & ((min_byte != max_byte) | (min_byte == _LEFT_DIVERSE)), sizes
    )


def _find_maximal_intervals(
    lcp: list[int], before: list[int]
) -> list[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up (Abouelhoda et al., 2004).

    Each open interval on the stack tracks the byte that precedes all its suffixes so far, or
    ``_LEFT_DIVERSE`` if they differ. Returns the start, size and depth of left-diverse intervals.
    """
    intervals, stack = [], []
    depth, start, common_byte = 0, 0, _LEFT_DIVERSE
    for end, (next_depth, byte) in enumerate(zip(lcp, before)):
        child_start = end
        while next_depth < depth:
            if byte != common_byte:
                byte = _LEFT_DIVERSE
            if byte == _LEFT_DIVERSE:
                intervals.append((start, end - start + 1, depth))
            child_start = start
            depth, start, common_byte = stack.pop()
        if next_depth > depth:
            stack.append((depth, start, common_byte))
            depth = next_depth
            start = child_start
            common_byte = byte
        elif byte != common_byte:
            common_byte = _LEFT_DIVERSE
    return intervals
