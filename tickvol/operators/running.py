"""Running aggregates over ordered groups of any size.

A plain window sorts a whole group in one task. Given ``slices``, :func:`with_running_aggregates`
splits each group into consecutive slices, applies the window within each slice and merges in the
preceding slices from a one-row summary per slice, so a skewed group is spread across all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tickvol.frames import with_sql
from tickvol.functions.aggregates import Aggregate, Frame, Over
from tickvol.session import get_shuffle_partitions

SLICES_PER_TASK = 8
MAX_SLICES = 16_384
# Number of rows sampled per slice to estimate the slice boundaries.
SAMPLES_PER_SLICE = 100


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    frame: Frame = Frame.THROUGH_ROW,
    slices: Sequence[Column] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates per group of non-null ``keys``, sorted by ascending ``order_cols``.

    ``slices`` are slice index expressions: the first depends only on the first order column, the
    others split its ties, and together they must be non-decreasing in sort order. Calendar periods
    and the result of :func:`balanced_slices` both qualify. Omit them only if the groups are known
    to be small. The slices are shuffled into ``num_partitions`` partitions; by default Spark
    chooses the number.
    """
    if not slices:
        window = Over(keys, order_cols, frame)
        return with_sql(
            df, {name: agg.over(window) for name, agg in aggregates.items()}
        )

    slice_cols = [f"_slice_{level}" for level in range(len(slices))]
    partition_cols = [*keys, *slice_cols]
    # Make the indices non-nullable. Otherwise the join adds a null filter to one side, and the two
    # sides can no longer reuse their input's shuffle.
    slice_indices = (coalesce(index.cast("bigint"), lit(0)) for index in slices)
    sliced = df.withColumns(dict(zip(slice_cols, slice_indices)))
    preceding_slices_window = Over(
        keys or [_constant_partition_key(slice_cols[0])],
        slice_cols,
        Frame.BEFORE_TIES if frame is Frame.BEFORE_TIES else Frame.BEFORE_ROW,
    )
    prefix_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    summaries = sliced.groupBy(*partition_cols).agg(
        *(
            expr(f"{agg.summary(order_cols)} AS {name}")
            for name, agg in prefix_aggs.items()
        )
    )
    prefixes = with_sql(
        summaries,
        {
            name: agg.carry(name, preceding_slices_window)
            for name, agg in prefix_aggs.items()
        },
    )
    partitioned = (
        sliced.repartition(num_partitions, *partition_cols)
        if num_partitions
        else sliced
    )
    # The window already partitions the rows by the join keys, so only the summaries are shuffled.
    joined = with_running_aggregates(
        partitioned, partition_cols, order_cols, aggregates, frame
    ).join(prefixes.hint("shuffle_hash"), partition_cols)
    merge_exprs = {
        name: agg.merge(f"_carried_{name}", name) for name, agg in aggregates.items()
    }
    return with_sql(joined, merge_exprs).drop(*slice_cols, *prefix_aggs)


def global_window(column: str) -> WindowSpec:
    """Return a window over all rows of a bounded-size summary table, given a non-null column."""
    return Window.partitionBy(expr(_constant_partition_key(column)))


def balanced_slices(df: DataFrame, order_cols: Sequence[str]) -> list[Column]:
    """Return evenly sized slices for :func:`with_running_aggregates`, regardless of data skew.

    As in Spark's range partitioning, the boundaries are approximate quantiles of the first order
    column, which must be numeric; they affect only the partitioning, never the result. A value with
    more than one slice's worth of rows gets its own slice, which is split by the next order column.
    """
    column, *tie_breakers = order_cols
    n_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    n_samples = n_slices * SAMPLES_PER_SLICE
    sample = df.select(column).sample(n_samples / max(df.count(), n_samples), seed=0)
    bounds = sample.approxQuantile(
        column, [step / n_slices for step in range(1, n_slices)], 0.25 / n_slices
    )
    skewed_values = [bound for bound, count in Counter(bounds).items() if count > 1]
    if dict(sample.dtypes)[column] != "double":
        # From 2**53 on, distinct integers can round to the same double, so they are not true ties.
        skewed_values = [value for value in skewed_values if abs(value) < 2**53]
    if not (skewed_values and tie_breakers):
        return [_slice_index(column, bounds)]
    is_skewed = col(column).cast("double").isin(skewed_values)
    sub_slices = balanced_slices(df.where(is_skewed), tie_breakers)
    return [
        _slice_index(
            column,
            bounds + [math.nextafter(value, math.inf) for value in skewed_values],
        ),
        *(when(is_skewed, sub_slice).otherwise(0) for sub_slice in sub_slices),
    ]


def _slice_index(column: str, bounds: Sequence[float]) -> Column:
    """Count the distinct bounds at or below a column's value using binary search; 0 for null."""
    bounds = sorted(set(bounds)) or [0.0]
    bounds_sql = f"cast(split('{','.join(map(repr, bounds))}', ',') AS array<double>)"
    strides = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    step_sql = f"reached + if(get({bounds_sql}, reached + stride - 1) <= double({column}), stride, 0)"
    return expr(f"aggregate(array({strides}), 0, (reached, stride) -> {step_sql})")


def _constant_partition_key(column: str) -> str:
    """Return a window partition key that has the same value for every row.

    This suppresses Spark's warning about unpartitioned windows, which is only relevant for tables
    that grow with the data.
    """
    return f"xxhash64({column}) * 0"
