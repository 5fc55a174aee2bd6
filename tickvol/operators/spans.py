"""Merge overlapping time intervals into contiguous periods."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tickvol.functions.numeric import holds
from tickvol.functions.times import period_start


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    bound_cols: tuple[str, str],
    min_length: int,
    extra_aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge overlapping or adjacent spans into one row per key and contiguous period.

    ``bound_cols`` are the start and end columns, which must be at least ``min_length`` microseconds
    apart. ``extra_aggregates`` maps each additional column to an aggregate that can be reapplied to
    its partial results, such as a sum.

    Spans that start in the same ``min_length`` time bucket all overlap, so they are merged before
    the shuffle. The window then processes one row per key and bucket, even for heavily skewed keys.
    """
    start_col, end_col = bound_cols
    aggregates = {start_col: F.min, end_col: F.max, **extra_aggregates}
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    buckets = spans.groupBy(
        *keys, period_start(start_col, min_length).alias("_block")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_block")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_opens", ~holds(col(start_col) <= previous_max_end))
        .withColumn("_period", count_if("_opens").over(window))
        .groupBy(*keys, "_period")
        .agg(*agg_exprs)
        .drop("_period")
    )
