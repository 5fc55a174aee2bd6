"""Two-sample statistics computed from counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    greatest,
    lit,
    log,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from tickvol.functions.histograms import bucket_counts, total_count
from tickvol.functions.numeric import safe_divide

MIN_PROPORTION = 1e-4
MIN_P_VALUE = 1e-12


def population_stability_index(reference: str, current: str) -> Column:
    """Compute the PSI of two cumulative histograms, or null if either is null."""

    def psi_term(p: Column, q: Column) -> Column:
        p = greatest(p, lit(MIN_PROPORTION))
        q = greatest(q, lit(MIN_PROPORTION))
        return (q - p) * log(q / p)

    return _sum_over_bins(reference, current, psi_term)


def jensen_shannon(reference: str, current: str) -> Column:
    """Compute the Jensen-Shannon divergence of two cumulative histograms, in nats."""

    def js_term(p: Column, q: Column) -> Column:
        mixture = (p + q) / 2
        kl_terms = (coalesce(x * log(try_divide(x, mixture)), lit(0.0)) for x in (p, q))
        return sum(kl_terms) / 2

    return _sum_over_bins(reference, current, js_term)


def kolmogorov_p_value(statistic: Column) -> Column:
    """Compute the asymptotic p-value of a scaled Kolmogorov-Smirnov statistic.

    For statistics of at least 0.1, 100 terms of the alternating series are exact in double
    precision. Below 0.1, the p-value is 1 to the same precision.
    """

    def add_term(acc: Column, k: Column) -> Column:
        return acc + 2 * F.pow(-1, k - 1) * exp(-2 * k * k * statistic * statistic)

    p_value = aggregate(sequence(lit(1), lit(100)), lit(0.0), add_term)
    return (
        when((statistic < 0.1) | (p_value > 1), 1.0)
        .when(p_value < MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )


def chi_squared(
    count_a: Column, size_a: Column, count_b: Column, size_b: Column
) -> Column:
    """Compute Pearson's chi-squared statistic for two proportions, or 0 if they are equal.

    No continuity correction is applied.
    """
    difference = try_divide(count_a, size_a) - try_divide(count_b, size_b)
    pooled = try_divide(count_a + count_b, size_a + size_b)
    effective_size = try_divide(size_a.cast("double") * size_b, size_a + size_b)
    return safe_divide(difference * difference * effective_size, pooled * (1 - pooled))


def _sum_over_bins(
    reference: str, current: str, term_fn: Callable[[Column, Column], Column]
) -> Column:
    def to_proportions(counts: str) -> Column:
        return transform(
            bucket_counts(counts), lambda n: try_divide(n, total_count(counts))
        )

    terms = zip_with(to_proportions(reference), to_proportions(current), term_fn)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)
