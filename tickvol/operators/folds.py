"""Rolling-origin cross-validation: train on all rows before a cutoff, test on the next period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, element_at, explode, lit, sequence

from tickvol.config import DEFAULTS, Config
from tickvol.functions.numeric import double, finite_or_null, flag
from tickvol.operators.selection import series_percentiles
from tickvol.operators.splits import period_name, periods
from tickvol.schemas import TARGET


@dataclass(frozen=True)
class Folds:
    """Training and test rows with their ``fold``, its threshold ``tau`` and the derived ``label``.

    A training row appears once for every fold that it precedes. Rows are replicated on the fly
    during each scan, so all folds are fitted in the same passes over the data.
    """

    numbers: range
    train: DataFrame
    test: DataFrame


def rolling_origin_folds(
    rows: DataFrame, config: Config = DEFAULTS, n_folds: int = 5
) -> Folds:
    """Split the later half of the rows into equal-sized test periods, numbered from 1."""

    def get_period_ranges(n: int) -> dict[int, range]:
        cutoffs = [
            0,
            *((n_folds + fold) * n // (2 * n_folds) for fold in range(n_folds + 1)),
        ]
        return {
            period: range(cutoffs[period], cutoffs[period + 1])
            for period in range(n_folds + 1)
        }

    fold_numbers = range(1, n_folds + 1)
    period_filters = periods(rows, get_period_ranges)
    period = period_name(period_filters)
    train = rows.where(~period_filters[n_folds]).withColumn(
        "fold", explode(sequence(period + 1, lit(n_folds)))
    )
    test = rows.where(~period_filters[0]).withColumn("fold", period)

    percentile = config.threshold_percentile
    fold_stats = series_percentiles(train, TARGET, [percentile], col("fold"))
    thresholds = array(
        *(double(fold_stats[fold].percentile(percentile)) for fold in fold_numbers)
    )
    tau = element_at(thresholds, col("fold"))
    label_columns = {"tau": tau, "label": flag(finite_or_null(TARGET) >= tau)}
    return Folds(
        fold_numbers, train.withColumns(label_columns), test.withColumns(label_columns)
    )
