"""Multi-pattern wildcard matching using bit-parallel Shift-And (Baeza-Yates and Gonnet, 1992)."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tickvol.llm.arrays import flatten_bytes

_TOKEN_PATTERN = re.compile(rb"\\.|\*+|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 18
_ANY = np.ones(256, bool)
_NOT_SLASH = np.arange(256) != ord("/")
_CONTINUATION = np.arange(256) >> 6 == 0b10


def escaped(text: str) -> str:
    """Escape ``text`` so that it matches literally when used as a pattern."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


class Automaton:
    """Matches whole texts against all patterns at once, in one step per byte.

    ``?`` matches any character except a slash, ``*`` any sequence without a slash, and ``**`` any
    sequence. A backslash escapes the next character.

    The state has a start bit for each pattern and a bit for each of its fixed positions, packed
    into 64-bit words. Each byte value has two masks: one for transitions from the preceding bit,
    and one for wildcard self-loops.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        tokenized = [_TOKEN_PATTERN.findall(pattern.encode()) for pattern in patterns]
        n_bits = sum(
            1 + sum(token[:1] != b"*" for token in tokens) for tokens in tokenized
        )
        n_words = n_bits // 64 + 1
        self._advance, self._hold = np.zeros((2, 256, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        last_bits, bit = [], -1
        for tokens in tokenized:
            _set_bit(self._start, bit := bit + 1)
            for token in tokens:
                if token[:1] == b"*":
                    _set_bit(self._hold, bit, _NOT_SLASH if token == b"*" else _ANY)
                elif token == b"?":
                    _set_bit(self._advance, bit := bit + 1, _NOT_SLASH & ~_CONTINUATION)
                    _set_bit(self._hold, bit, _CONTINUATION)
                else:
                    _set_bit(self._advance[token[-1]], bit := bit + 1)
            _set_bit(self._accept, bit)
            last_bits.append(bit)
        self._last_bits = np.array(last_bits, np.int64)
        self._undecided = ~(self._accept & np.bitwise_and.reduce(self._hold))

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        data, offsets = flatten_bytes(texts)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._run(data, offsets[start : start + batch_size + 1]) & self._accept
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_index)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            pattern_index = np.searchsorted(self._last_bits, lowest_set_bit)
            matches[start : start + batch_size] = np.where(bits != 0, pattern_index, -1)
        return matches

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute final states in lockstep, stopping each text once its result cannot change."""
        final_states = np.tile(self._start, (len(offsets) - 1, 1))
        rows = np.arange(len(final_states))
        position = offsets[:-1]
        state = final_states.copy()
        while len(rows):
            is_active = (position < offsets[rows + 1]) & (state & self._undecided).any(
                axis=1
            )
            final_states[rows[~is_active]] = state[~is_active]
            rows = rows[is_active]
            position = position[is_active]
            state = state[is_active]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            byte, position = data[position], position + 1
            state = shifted & self._advance[byte] | state & self._hold[byte]
        return final_states


def _set_bit(masks: np.ndarray, bit: int, where: np.ndarray | bool = True) -> None:
    masks[..., bit // 64] |= np.uint64(1 << bit % 64) * where
