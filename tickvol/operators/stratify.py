"""Planning a stratified temporal split from class counts alone.

The rows of each class are ranked in time order. Each split is assigned ranges of these ranks, and
a swap reassigns the start or end of a range from one split to another.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

from tickvol.config import Config, to_exact_fraction

SPLITS = ("train", "val", "test")

# Spike transfers as (destination, sources), applied in order. The first source above target is used.
_TRANSFERS = (("val", ("train", "test")), ("test", ("train",)), ("test", ("val",)))


class _ClassOrder:
    """The time-ordered rows of one class, stored as contiguous (size, split name) segments."""

    def __init__(self, sizes: Mapping[str, int]) -> None:
        self._stretches = [(sizes[name], name) for name in SPLITS]

    def held_by(self, name: str) -> int:
        return sum(size for size, split_name in self._stretches if split_name == name)

    def hand_over(
        self, source: str, destination: str, max_rows: int, latest: bool
    ) -> int:
        """Move up to ``max_rows`` of the source's earliest or latest rows; return the count moved."""
        direction = -1 if latest else 1
        moved, segments = 0, []
        for size, split_name in self._stretches[::direction]:
            to_move = min(size, max_rows - moved) if split_name == source else 0
            segments += [(to_move, destination), (size - to_move, split_name)]
            moved += to_move
        self._stretches = [segment for segment in segments[::direction] if segment[0]]
        return moved

    def ranges(self) -> list[tuple[range, str]]:
        """Return the rank range and split name of each segment."""
        start, result = 0, []
        for size, split_name in self._stretches:
            result.append((range(start, start + size), split_name))
            start += size
        return result


def rebalance(
    counts: Mapping[tuple[str, int], int], config: Config
) -> dict[int, list[tuple[range, str]]]:
    """Plan each label's (rank range, split name) segments from row counts per split and label."""
    counts = Counter(counts)
    negatives, positives = (
        _ClassOrder({name: counts[name, label] for name in SPLITS}) for label in (0, 1)
    )
    targets = _spike_targets(counts, config)
    for destination, sources in _TRANSFERS:
        shortfall = targets[destination] - positives.held_by(destination)
        source = next(
            (name for name in sources if positives.held_by(name) > targets[name]), None
        )
        if shortfall > 0 and source:
            source_is_earlier = SPLITS.index(source) < SPLITS.index(destination)
            moved = positives.hand_over(
                source, destination, shortfall, latest=source_is_earlier
            )
            negatives.hand_over(destination, source, moved, latest=False)
    return {0: negatives.ranges(), 1: positives.ranges()}


def _spike_targets(counts: Counter, config: Config) -> dict[str, int]:
    """Compute each split's proportional spike count, subject to the minimum positive ratio.

    The shares come from floating-point subtraction (e.g. 0.19999999999999996 for test) and the
    counts are floored, so a count that would be an exact integer can end up one lower.
    """
    test_share = 1 - config.train_test_split
    shares = (
        1 - config.validation_split - test_share,
        config.validation_split,
        test_share,
    )
    total_spikes = sum(counts[name, 1] for name in SPLITS)

    def clamp_to_minimum(name: str, spikes: float) -> int:
        size = counts[name, 0] + counts[name, 1]
        return max(
            math.floor(spikes),
            math.floor(size * to_exact_fraction(config.min_positive_ratio)),
            1,
        )

    targets = {
        name: clamp_to_minimum(name, total_spikes * share)
        for name, share in zip(SPLITS, shares)
    }
    scale = min(total_spikes / sum(targets.values()), 1)
    return {
        name: clamp_to_minimum(name, spikes * scale) for name, spikes in targets.items()
    }
