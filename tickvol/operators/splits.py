"""Time-based splitting of feature rows and spike labelling.

All products share one ordering by ``ts`` and row id. Instead of assigning row numbers, only the
boundary keys are looked up, and each split is a range predicate on those keys. Applying a split
needs no shuffle, and period filters are pushed down to the Parquet scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.functions.numeric import double, finite_or_null, flag
from tickvol.operators.selection import Selection, order_statistics, percentiles
from tickvol.operators.stratify import SPLITS, rebalance
from tickvol.schemas import TARGET

# Mathematically equal targets can differ slightly due to floating-point error.
COMPUTED_TARGET_TOLERANCE = 1e-9

# Maps each period name to a predicate on timestamp and row id.
Periods = Mapping[Hashable, Column]


@dataclass(frozen=True)
class Split:
    """A train/validation/test split, with the spike threshold ``tau`` computed on train."""

    source: DataFrame
    periods: Periods
    tau: float | None
    id_column: str = "row_id"
    tolerance: float = 0.0

    @property
    def label(self) -> Column:
        return spike_label(self.tau, self.tolerance)

    @cached_property
    def rows(self) -> DataFrame:
        """The source rows with ``split_name``, ``label`` and ``tau`` columns added."""
        return self.source.withColumns(
            {
                "split_name": period_name(self.periods),
                "label": self.label,
                "tau": double(self.tau),
            }
        )

    def part(self, *names: str) -> DataFrame:
        """Return :attr:`rows` filtered to the named splits."""
        return self.rows.where(reduce(or_, (self.periods[name] for name in names)))


def spike_label(tau: float | None, tolerance: float = 0.0) -> Column:
    """Return 1 if target >= ``tau`` within a relative tolerance, else 0 (also if either is missing)."""
    if tau is None:
        return lit(0)
    return flag(finite_or_null(TARGET) >= tau - tolerance * abs(tau))


def periods(
    df: DataFrame,
    get_ranges: Callable[[int], Mapping[Hashable, range]],
    id_column: str = "row_id",
) -> Periods:
    """Build a predicate per period; ``get_ranges`` maps the row count to time-ordered rank ranges."""

    def get_boundaries(_: int, size: int) -> set[int]:
        bounds = {
            bound
            for ranks in get_ranges(size).values()
            for bound in (ranks.start, ranks.stop)
        }
        return bounds - {0, size}

    selection = order_statistics(df, ["ts", id_column], get_boundaries)[0]
    return {
        name: _in_rank_range(selection, ranks, id_column)
        for name, ranks in get_ranges(selection.size).items()
    }


def split_periods(
    df: DataFrame, config: Config = DEFAULTS, id_column: str = "row_id"
) -> Periods:
    """Build the ``train``, ``val`` and ``test`` predicates; test gets the rounding remainder."""

    def get_ranges(n: int) -> dict[str, range]:
        train_end = math.floor(n * config.train_share)
        val_end = train_end + math.floor(n * config.val_share)
        return dict(
            zip(
                SPLITS, (range(train_end), range(train_end, val_end), range(val_end, n))
            )
        )

    return periods(df, get_ranges, id_column)


def class_periods(
    df: DataFrame,
    label: Column,
    get_ranges: Callable[[int, int], Sequence[tuple[range, Hashable]]],
    id_column: str,
) -> Periods:
    """Build period predicates from time-ordered rank ranges within each class.

    ``get_ranges(label, size)`` returns the (rank range, period name) pairs for that class.
    """

    def get_boundaries(value: int, size: int) -> set[int]:
        return {ranks.start for ranks, _ in get_ranges(value, size)} - {0, size}

    predicates = defaultdict(lambda: lit(False))
    for value, selection in order_statistics(
        df, ["ts", id_column], get_boundaries, label
    ).items():
        for ranks, name in get_ranges(value, selection.size):
            predicates[name] |= (label == value) & _in_rank_range(
                selection, ranks, id_column
            )
    return predicates


def period_name(predicates: Periods) -> Column:
    """Return the name of the first period that matches the row, or null."""
    return coalesce(*(when(predicate, name) for name, predicate in predicates.items()))


def with_split_name(df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Add a ``split_name`` column using the unstratified temporal split."""
    return df.withColumn("split_name", period_name(split_periods(df, config)))


def select_batch_scoring_rows(df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Select the latest rows for batch scoring, as many as fit strictly below the test share."""

    def get_ranges(n: int) -> dict[str, range]:
        return {"newest": range(n - max(math.ceil(n * config.test_share) - 1, 0), n)}

    return df.where(periods(df, get_ranges)["newest"])


def temporal_split(
    df: DataFrame,
    config: Config = DEFAULTS,
    id_column: str = "row_id",
    tolerance: float = 0.0,
) -> Split:
    """Split strictly by time. The threshold is computed from the training rows only."""
    predicates = split_periods(df, config, id_column)
    return Split(
        df, predicates, _threshold(df, predicates, config), id_column, tolerance
    )


def stratify_split(temporal: Split, config: Config = DEFAULTS) -> Split:
    """Swap rows near the boundaries so that validation and test get their share of spikes.

    The swaps are planned from the six (split, label) counts, as rank ranges within each class.
    The threshold is then recomputed from the updated training rows.
    """
    df = temporal.source
    class_counts = temporal.rows.groupBy("split_name", "label").count().collect()
    plan = rebalance(
        {(name, label): count for name, label, count in class_counts}, config
    )
    rebalanced = class_periods(
        df, temporal.label, lambda label, _: plan[label], temporal.id_column
    )
    predicates = {name: rebalanced[name] for name in SPLITS}
    return replace(temporal, periods=predicates, tau=_threshold(df, predicates, config))


def split_by_strategy(
    df: DataFrame,
    config: Config = DEFAULTS,
    id_column: str = "row_id",
    tolerance: float = 0.0,
) -> Split:
    """Split the rows according to ``config.split_strategy``."""
    temporal = temporal_split(df, config, id_column, tolerance)
    return (
        temporal
        if config.split_strategy == "temporal"
        else stratify_split(temporal, config)
    )


def stratified_folds(
    df: DataFrame, num_folds: int, id_column: str = "row_id"
) -> Column:
    """Return a zero-based fold index that gives each fold a contiguous slice of each class."""

    def get_ranges(_: int, size: int) -> list[tuple[range, int]]:
        bounds = [
            math.ceil(Fraction(size * fold, num_folds)) for fold in range(num_folds + 1)
        ]
        return [
            (range(bounds[fold], bounds[fold + 1]), fold) for fold in range(num_folds)
        ]

    return period_name(class_periods(df, col("label"), get_ranges, id_column))


def class_balance(splits: Mapping[str, Split]) -> DataFrame:
    """Compute class counts and ratios per strategy and split."""
    positives = count_if(col("label") == 1)
    negatives = count_if(col("label") == 0)
    balance_dfs = [
        split.rows.groupBy(lit(strategy).alias("strategy"), "split_name", "tau").agg(
            positives.alias("n_positive"),
            negatives.alias("n_negative"),
            avg("label").alias("positive_ratio"),
            try_divide(negatives, positives).alias("imbalance_ratio"),
            ((positives > 0) & (negatives > 0)).alias("both_classes"),
        )
        for strategy, split in splits.items()
    ]
    return reduce(DataFrame.unionByName, balance_dfs)


def _threshold(df: DataFrame, predicates: Periods, config: Config) -> float | None:
    return percentiles(
        df.where(predicates["train"]), TARGET, [config.threshold_percentile]
    )[0]


def _in_rank_range(selection: Selection, ranks: range, id_column: str) -> Column:
    """Build a predicate matching rows whose rank in time order is within ``ranks``."""

    def rank_at_least_sql(rank: int) -> str:
        if not 0 < rank < selection.size:
            return str(rank == 0)
        micros, row_id = selection.keys[rank]
        boundary = f"timestamp_micros({micros}L)"
        return f"(ts > {boundary} OR ts = {boundary} AND `{id_column}` >= {row_id}L)"

    return expr(
        f"{rank_at_least_sql(ranks.start)} AND NOT {rank_at_least_sql(ranks.stop)}"
    )
