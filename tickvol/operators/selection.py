"""Exact order statistics without sorting or shuffling the table.

Spark's ``percentile`` collects every distinct value in one task. Here a coarse histogram locates
the key range containing each target rank. Only those ranges are subdivided, until they are small
enough to sort or contain a single value. The table is scanned twice regardless of its size, and
the data collected to the driver is bounded by the number of histogram bins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    signum,
    struct,
    try_divide,
    try_subtract,
    when,
)

from tickvol.config import to_exact_fraction
from tickvol.frames import materialize, create_local_df
from tickvol.functions.numeric import finite_or_null
from tickvol.functions.times import HOUR

SORTABLE_ROWS = 250_000
SUBDIVISIONS = 2048
BINS_PER_OCTAVE = 16


@dataclass
class Selection:
    """The size of an ordered series and its keys at selected zero-based ranks."""

    size: int = 0
    keys: dict[int, tuple] = field(default_factory=dict)

    def percentile(self, percent: float) -> float | None:
        """Return the linearly interpolated percentile, or None for an empty series."""
        if not self.size:
            return None
        position = (self.size - 1) * to_exact_fraction(percent) / 100
        (low,), (high,) = (
            self.keys[math.floor(position)],
            self.keys[math.ceil(position)],
        )
        return low + (high - low) * float(position % 1)


@dataclass(frozen=True)
class _KeyRange:
    """Consecutive rows of a series, between ``low`` and ``high`` in every key column."""

    series: int
    coarse_bin: int
    low: tuple
    high: tuple
    first_rank: int
    size: int
    ranks: tuple[int, ...]

    @property
    def is_mixed(self) -> bool:
        return self.low != self.high

    @property
    def is_too_large(self) -> bool:
        return self.is_mixed and self.size > SORTABLE_ROWS


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    get_ranks: Callable[[int, int], Iterable[int]],
    series: Column | None = None,
) -> dict[int, Selection]:
    """Find the keys at the given ranks of one or a few series.

    ``keys`` are finite double, integer or timestamp columns; timestamps are returned as epoch
    microseconds. ``series`` gives each row's integer series ID and must have a small, fixed set of
    values. ``get_ranks(series_id, size)`` returns the target ranks. Rows with a null first key or
    series are skipped. Looking up a series with no rows returns an empty selection.
    """
    search = _RankSearch(rows, keys, lit(0) if series is None else series)
    selections: dict[int, Selection] = defaultdict(Selection)
    key_ranges = []
    for series_id, bins in search.coarse_histograms().items():
        size = selections[series_id].size = sum(bin_row.size for bin_row in bins)
        key_ranges += _find_ranges_for_ranks(
            set(get_ranks(series_id, size)), bins, series_id, first_rank=0
        )

    if any(key_range.is_too_large for key_range in key_ranges):
        search.keep_only([key_range for key_range in key_ranges if key_range.is_mixed])
    while oversized := [
        key_range for key_range in key_ranges if key_range.is_too_large
    ]:
        key_ranges = [
            key_range for key_range in key_ranges if key_range not in oversized
        ] + search.subdivide(oversized)

    for key_range in key_ranges:
        if not key_range.is_mixed:
            selections[key_range.series].keys.update(
                dict.fromkeys(key_range.ranks, key_range.low)
            )
    if ranges_to_sort := [key_range for key_range in key_ranges if key_range.is_mixed]:
        for series_id, rank, key in search.sort_and_pick(ranges_to_sort):
            selections[series_id].keys[rank] = tuple(key)
    return selections


def series_percentiles(
    rows: DataFrame, value: Column | str, percents: Sequence[float], series: Column
) -> dict[int, Selection]:
    """Select the finite values needed to compute the given percentiles for each series."""

    def iter_interpolation_ranks(_: int, size: int) -> Iterator[int]:
        for percent in percents:
            position = (size - 1) * to_exact_fraction(percent) / 100
            yield from (math.floor(position), math.ceil(position))

    values = rows.select(finite_or_null(value).alias("value"), series.alias("series"))
    return order_statistics(values, ["value"], iter_interpolation_ranks, col("series"))


def percentiles(
    rows: DataFrame, value: Column | str, percents: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated percentiles of a column's finite values."""
    selection = series_percentiles(rows, value, percents, lit(0))[0]
    return [selection.percentile(percent) for percent in percents]


def _find_ranges_for_ranks(
    ranks: Iterable[int], bins: list[Row], series_id: int, first_rank: int
) -> Iterator[_KeyRange]:
    for bin_row in sorted(bins, key=lambda row: row.bin):
        if bin_ranks := tuple(
            rank for rank in ranks if 0 <= rank - first_rank < bin_row.size
        ):
            low = tuple(bin_row.low)
            high = tuple(bin_row.high)
            yield _KeyRange(
                series_id,
                bin_row.coarse_bin,
                low,
                high,
                first_rank,
                bin_row.size,
                bin_ranks,
            )
        first_rank += bin_row.size


def _magnitude_bin(value: str) -> str:
    """Return SQL for a log-scale bin index that is non-decreasing in the value."""
    smallest_exponent = -1075
    octaves = f"coalesce(log2(abs(double({value}))) - {smallest_exponent}, 0D)"
    return f"bigint(signum({value})) * ceil({octaves} * {BINS_PER_OCTAVE})"


class _RankSearch:
    """Multi-pass histogram search that narrows the key ranges containing the target ranks."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], series: Column) -> None:
        dtypes = dict(rows.dtypes)
        self._by_time = dtypes[keys[0]] == "timestamp"
        self._names = [f"key_{position}" for position in range(len(keys))]
        key_types = ["double" if dtypes[key] == "double" else "bigint" for key in keys]
        self._key_type = (
            f"struct<{', '.join(map(' '.join, zip(self._names, key_types)))}>"
        )
        key_exprs = [
            f"{'unix_micros' if dtypes[key] == 'timestamp' else data_type}({key})"
            for key, data_type in zip(keys, key_types)
        ]
        coarse_bin = (
            f"{key_exprs[0]} DIV {HOUR}"
            if self._by_time
            else _magnitude_bin(key_exprs[0])
        )
        self._rows = (
            rows.withColumn("series", series)
            .where(f"{keys[0]} IS NOT NULL AND series IS NOT NULL")
            .selectExpr(
                f"{keys[0]} AS first_key",
                "series",
                f"{coarse_bin} AS coarse_bin",
                *(f"{expr} AS {name}" for expr, name in zip(key_exprs, self._names)),
            )
        )

    def coarse_histograms(self) -> dict[int, list[Row]]:
        return self._histograms(self._rows, "series", col("coarse_bin"))

    def keep_only(self, key_ranges: list[_KeyRange]) -> None:
        """Materialize the keys in these ranges so that later passes do not rescan the table."""
        self._rows = materialize(self._inside(key_ranges).select(*self._rows.columns))

    def subdivide(self, key_ranges: list[_KeyRange]) -> list[_KeyRange]:
        """Split each range into equal-width bins on its first non-constant key column."""
        positions = []
        for name in self._names:
            low = col(f"cell_low.{name}")
            high = col(f"cell_high.{name}")
            width = try_subtract(high, low)
            position = try_divide(try_subtract(name, low), width)
            # If the width of an integer range overflows, split the range at zero first.
            positions.append(when(width.isNull(), signum(name)).otherwise(position))
        fine_bin = floor(coalesce(*positions) * SUBDIVISIONS)
        histograms = self._histograms(self._inside(key_ranges), "cell", fine_bin)
        return [
            subrange
            for range_id, key_range in enumerate(key_ranges)
            for subrange in _find_ranges_for_ranks(
                key_range.ranks,
                histograms[range_id],
                key_range.series,
                key_range.first_rank,
            )
        ]

    def sort_and_pick(self, key_ranges: list[_KeyRange]) -> list[Row]:
        row_number = (
            f"row_number() OVER (PARTITION BY cell ORDER BY {', '.join(self._names)})"
        )
        return (
            self._inside(key_ranges)
            .withColumn("rank", F.expr(f"first_rank + {row_number} - 1"))
            .where("array_contains(ranks, rank)")
            .select("series", "rank", struct(*self._names))
            .collect()
        )

    def _histograms(
        self, rows: DataFrame, group_col: str, bin_index: Column
    ) -> dict[int, list[Row]]:
        bins = rows.groupBy(group_col, "coarse_bin", bin_index.alias("bin")).agg(
            count("*").alias("size"),
            struct(*map(F.min, self._names)).alias("low"),
            struct(*map(F.max, self._names)).alias("high"),
        )
        histograms = defaultdict(list)
        for bin_row in bins.collect():
            histograms[bin_row[group_col]].append(bin_row)
        return histograms

    def _inside(self, key_ranges: list[_KeyRange]) -> DataFrame:
        """Return the rows in the given key ranges. There is at most one range per target rank."""
        bounds = create_local_df(
            self._rows.sparkSession,
            (
                (range_id, r.series, r.coarse_bin, r.low, r.high, r.first_rank, r.ranks)
                for range_id, r in enumerate(key_ranges)
            ),
            f"cell int, series int, coarse_bin bigint, cell_low {self._key_type}, "
            f"cell_high {self._key_type}, first_rank bigint, ranks array<bigint>",
        )
        predicates = (
            f"{name} BETWEEN cell_low.{name} AND cell_high.{name}"
            for name in self._names
        )
        return (
            self._rows.where(self._scan_filter(key_ranges))
            .join(broadcast(bounds), ["series", "coarse_bin"])
            .where(" AND ".join(predicates))
        )

    def _scan_filter(self, key_ranges: list[_KeyRange]) -> str:
        """Build a pushdown predicate. Tables are sorted by time, so time filters can skip files."""
        lows = [r.low[0] for r in key_ranges]
        highs = [r.high[0] for r in key_ranges]
        if not self._by_time:
            suffix = "D" if isinstance(lows[0], float) else "L"
            return f"first_key BETWEEN {min(lows)}{suffix} AND {max(highs)}{suffix}"
        return " OR ".join(
            f"first_key BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
            for low, high in zip(lows, highs)
        )
