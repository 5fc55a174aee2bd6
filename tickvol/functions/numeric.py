"""Numeric helpers that treat null, NaN and infinity as missing and never raise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    nanvl,
    regexp_extract,
    signum,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# A decimal number with optional sign, exponent and surrounding whitespace.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def double(value: float | None) -> Column:
    """Create a double literal, using a typed null for ``None``."""
    return lit(None).cast("double") if value is None else lit(float(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Impute null, NaN and infinity with 0, as is done for model inputs."""
    return finite_or_null(value).otherwise(0.0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double; other input (``1d``, ``NaN``) yields null."""
    number = regexp_extract(text, DECIMAL_PATTERN, 0).try_cast("double")
    # The modulo is NaN only on overflow and, unlike a comparison, parses the string only once.
    return nanvl(number % math.inf, lit(None))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Compute the group mean, with no rounding error if all values are equal."""
    return when(has_multiple_values(value), avg(value)).otherwise(F.min(value))


def sample_std(value: Column | str) -> Column:
    """Compute the group's sample standard deviation: exactly 0 if constant, null if n < 2."""
    return stddev_samp(value) * flag(has_multiple_values(value))


def population_std(value: Column | str) -> Column:
    """Compute the group's population standard deviation: exactly 0 if constant."""
    return stddev_pop(value) * flag(has_multiple_values(value))


def correlation(a: Column | str, b: Column | str) -> Column:
    """Compute the Pearson correlation of two columns, which must be null on the same rows.

    Returns null if either column is constant, where Spark's ``corr`` would raise or return
    floating-point noise.
    """
    coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(
        has_multiple_values(a) & has_multiple_values(b), clamp_coefficient(coefficient)
    )


def clamp_coefficient(coefficient: Column) -> Column:
    """Clamp a coefficient to [-1, 1] to correct for rounding error."""
    return when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
