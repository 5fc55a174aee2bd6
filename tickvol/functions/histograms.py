"""Cumulative histograms stored as arrays: element i counts the values at or below bound i.

Columns are passed as names or SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr


def cumulative_counts(value: str, bounds: Sequence[str | float]) -> Column:
    """Aggregate values into one cumulative count per bound, followed by the total count."""
    counts = ", ".join(f"count_if({value} <= double({bound}))" for bound in bounds)
    return expr(f"array({counts}, count({value}))")


def sum_counts_elementwise(counts: str, size: int) -> Column:
    """Aggregate count arrays of length ``size`` into their element-wise sum."""
    sums = ", ".join(f"sum(get({counts}, {index}))" for index in range(size))
    return expr(f"array({sums})")


def total_count(counts: str) -> Column:
    """Return the number of values in a cumulative histogram."""
    return element_at(counts, -1)


def bucket_counts(counts: str) -> Column:
    """Convert a cumulative histogram to per-bucket counts."""
    return expr(f"transform({counts}, (n, i) -> n - coalesce(get({counts}, i - 1), 0))")


def bucket_quantile(counts: str, bounds: Sequence[float], quantile: float) -> Column:
    """Estimate a quantile of non-negative values by linear interpolation within its bucket.

    The overflow bucket has no upper bound, so a quantile that falls in it is capped at the last
    bound. Returns null for an empty histogram.
    """
    total = f"element_at({counts}, -1)"
    rank = f"{quantile}D * {total}"
    cases, lower, n_lower = [], 0.0, "0"
    for index, upper in enumerate(bounds):
        n_upper = f"get({counts}, {index})"
        offset = f"try_divide({upper - lower}D * ({rank} - {n_lower}), {n_upper} - {n_lower})"
        cases.append(f"WHEN {n_upper} >= {rank} THEN {lower}D + {offset}")
        lower, n_lower = upper, n_upper
    return expr(f"if({total} > 0, CASE {' '.join(cases)} ELSE {lower}D END, NULL)")
