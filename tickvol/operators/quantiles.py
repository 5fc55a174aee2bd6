"""Exact percentiles for any number of groups of any size.

Rows are counted per distinct value, then cumulative counts are computed over balanced slices. For
a few known groups, :mod:`tickvol.operators.selection` computes percentiles without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickvol.functions.aggregates import GroupTotal, Sum
from tickvol.functions.times import floor_to
from tickvol.operators.running import balanced_slices, with_running_aggregates


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Compute cumulative counts per group and distinct value for this module's aggregates.

    Nulls are not counted. If ``df`` is expensive to compute, pass a cheaper DataFrame with a
    similar value distribution as ``like`` to determine the slice boundaries.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count(value_col).alias("ties"))
    aggregates = {"reached": Sum("ties"), "size": GroupTotal("ties")}
    slices = balanced_slices(df if like is None else like, [value_col])
    return with_running_aggregates(
        counts_df, keys, [value_col], aggregates, slices=slices
    ).withColumnRenamed(value_col, "value")


def linear_percentile(percent: int) -> Column:
    """Aggregate :func:`rank_values` output to a linearly interpolated percentile."""
    rank_hundredths = (col("size") - 1) * percent
    low = _value_at_rank(rank_hundredths)
    high = _value_at_rank(rank_hundredths + 99)
    return low + (high - low) * (F.max(rank_hundredths % 100) / 100)


def indexed_percentile(percent: int) -> Column:
    """Aggregate :func:`rank_values` output to the sorted value at ``size * percent // 100``."""
    return _value_at_rank(col("size") * percent)


def _value_at_rank(rank_hundredths: Column) -> Column:
    """Return the value at the zero-based rank ``rank_hundredths // 100``."""
    return F.min(
        when(col("reached") * 100 > floor_to(rank_hundredths, 100), col("value"))
    )
