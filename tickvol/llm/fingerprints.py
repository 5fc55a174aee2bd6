"""Fingerprints for computing paragraph-level diffs between two versions of a document.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of paragraph
digests. Subtracting two tables cancels the shared paragraphs, and peeling the difference recovers
the rest. A table can be folded to any smaller size, so decoding starts small and doubles the size
until it succeeds. This requires only the fingerprints, not the original texts.

A paragraph is a non-blank line with surrounding whitespace stripped; a null text has no paragraphs.
Paragraphs are compared as a multiset: order is ignored, but duplicates count.
"""

from __future__ import annotations

import base64
import struct
from collections import Counter
from collections.abc import Iterable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from tickvol.llm.documents import utf8

_NUM_HASHES = 3
_MIN_WIDTH = 2
_UINT32_MASK = (1 << 32) - 1
_DIGESTS_TYPE = pa.list_(pa.string())
_DIFFERENCE_TYPE = pa.struct(
    {"removed": _DIGESTS_TYPE, "added": _DIGESTS_TYPE, "likeness": pa.float64()}
)


class Sketch:
    """An invertible Bloom lookup table with ``width`` cells per hash function.

    Cells are interleaved so the table can be folded. Each stores a signed entry count and the XOR
    of its entries. An entry has a 64-bit paragraph digest in its high bits and a 32-bit checksum in
    its low bits; the checksum detects cells that hold a single entry.
    """

    def __init__(self, counts: list[int], sums: list[int]) -> None:
        self.counts, self.sums = counts, sums
        self.width = len(counts) // _NUM_HASHES

    @classmethod
    def of(cls, digests: Iterable[int], width: int) -> Sketch:
        sketch = cls([0] * _NUM_HASHES * width, [0] * _NUM_HASHES * width)
        for digest in digests:
            sketch._toggle(*_encode_entry(digest, width), 1)
        return sketch

    @classmethod
    def parse(cls, text: str) -> Sketch:
        data = base64.b64decode(text)
        cells = list(struct.iter_unpack("<iQI", data))
        return cls(
            [n for n, _, _ in cells],
            [digest << 32 | checksum for _, digest, checksum in cells],
        )

    def __str__(self) -> str:
        cells = (
            struct.pack("<iQI", n, x >> 32, x & _UINT32_MASK)
            for n, x in zip(self.counts, self.sums)
        )
        return base64.b64encode(b"".join(cells)).decode()

    def __sub__(self, other: Sketch) -> Sketch:
        counts = [a - b for a, b in zip(self.counts, other.counts, strict=True)]
        return Sketch(counts, [a ^ b for a, b in zip(self.sums, other.sums)])

    @property
    def n_entries(self) -> int:
        return sum(self.counts) // _NUM_HASHES

    def resized(self, width: int) -> Sketch:
        """Return the sketch resized to ``width``, folding to shrink or rebuilding to grow."""
        if width > self.width:
            if (entries := self.peel()) is None:
                raise ValueError("the fingerprint is damaged")
            return Sketch.of(entries, width)
        counts, sums = self.counts, self.sums
        while (half := len(counts) // 2) >= _NUM_HASHES * width:
            counts = [a + b for a, b in zip(counts, counts[half:])]
            sums = [a ^ b for a, b in zip(sums, sums[half:])]
        return Sketch(counts, sums)

    def peel(self) -> dict[int, int] | None:
        """Return a digest-to-sign mapping, or None if the table is too full to decode."""
        residual = Sketch(self.counts.copy(), self.sums.copy())
        decoded = {}
        pending = [cell for cell, n in enumerate(residual.counts) if n in (1, -1)]
        while pending:
            cell = pending.pop()
            if (sign := residual.counts[cell]) in (1, -1):
                entry, cells = _encode_entry(
                    digest := residual.sums[cell] >> 32, self.width
                )
                if (
                    entry == residual.sums[cell]
                    and cell in cells
                    and digest not in decoded
                ):
                    decoded[digest] = sign
                    residual._toggle(entry, cells, -sign)
                    pending += cells
        return None if any(residual.sums) or any(residual.counts) else decoded

    def _toggle(self, entry: int, cells: list[int], sign: int) -> None:
        for cell in cells:
            self.counts[cell] += sign
            self.sums[cell] ^= entry


def fingerprint(text: Column | str) -> Column:
    """Return the smallest decodable sketch with at least one cell per paragraph, as base64."""

    def fingerprint_text(data: bytes) -> str:
        digests = _paragraph_digests(data)
        sketches = (
            Sketch.of(digests, width) for width in _candidate_widths(len(digests))
        )
        return str(next(sketch for sketch in sketches if sketch.peel() is not None))

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_text(data.as_py()) for data in texts), pa.string())

    return arrow_udf(fingerprint_batch, "string")(utf8(text))


def paragraph_digests(text: Column | str) -> Column:
    """Return each paragraph's hex digest in order, for mapping a diff back to its paragraphs."""

    def digest_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_to_hex(_paragraph_digests(data.as_py())) for data in texts), _DIGESTS_TYPE
        )

    return arrow_udf(digest_batch, "array<string>")(utf8(text))


def diff_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Return the digests ``removed`` and ``added`` between two fingerprints, and their ``likeness``.

    ``likeness`` is the Jaccard similarity of their paragraphs, or 1 if both have none. The result
    is null if either fingerprint is null.
    """

    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pairs = zip(old_batch.to_pylist(), new_batch.to_pylist())
        diffs = (
            _compare(Sketch.parse(a), Sketch.parse(b)) if a and b else None
            for a, b in pairs
        )
        return pa.array(diffs, _DIFFERENCE_TYPE)

    schema = "removed array<string>, added array<string>, likeness double"
    return arrow_udf(diff_batch, schema)(old, new)


def _compare(old: Sketch, new: Sketch) -> dict:
    widths = _candidate_widths(abs(old.n_entries - new.n_entries))
    attempts = ((old.resized(width) - new.resized(width)).peel() for width in widths)
    signs = next(decoded for decoded in attempts if decoded is not None)
    removed = sorted(digest for digest, sign in signs.items() if sign > 0)
    added = sorted(digest for digest, sign in signs.items() if sign < 0)
    union_size = old.n_entries + len(added)
    similarity = (old.n_entries - len(removed)) / union_size if union_size else 1.0
    return {
        "removed": _to_hex(removed),
        "added": _to_hex(added),
        "likeness": similarity,
    }


def _candidate_widths(n_entries: int) -> Iterable[int]:
    """Yield power-of-two widths, starting at the smallest with at least one cell per entry."""
    widths = (_MIN_WIDTH << doublings for doublings in count())
    return (width for width in widths if _NUM_HASHES * width >= n_entries)


def _encode_entry(digest: int, width: int) -> tuple[int, list[int]]:
    """Return the digest packed with its checksum, and its cell index for each hash function."""
    bits = xxh3_128_intdigest(digest.to_bytes(8))
    cells = [(bits >> 32 * i) % width * _NUM_HASHES + i for i in range(_NUM_HASHES)]
    return digest << 32 | bits >> 32 * _NUM_HASHES, cells


def _paragraph_digests(data: bytes) -> list[int]:
    digests, occurrences = [], Counter()
    for paragraph in filter(None, map(bytes.strip, data.splitlines())):
        digests.append(xxh3_64_intdigest(paragraph, seed=occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def _to_hex(digests: Iterable[int]) -> list[str]:
    return [f"{digest:016x}" for digest in digests]
