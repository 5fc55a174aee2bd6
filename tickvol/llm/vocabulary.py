"""The vocabulary of a byte-level BPE tokenizer."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

from tickvol.errors import JobError

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used to train the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (also the token ID), and the pre-tokenization pattern.

    Assumes standard BPE training: every byte is a token and each longer token merges two earlier
    ones. As in all common patterns, a word may begin with a space but must end before the next one.
    """

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({piece for piece in self.pieces if len(piece) == 1}) != 256:
            raise JobError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with one base64 token and its rank per line, by default from ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise JobError("name a vocabulary file or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
        raise JobError(f"the ranks in {file} must run from 0 without gaps")
    return Vocabulary(
        tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))), pattern
    )
