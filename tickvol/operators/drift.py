"""Drift metrics comparing a current distribution with a reference distribution.

Most functions take *windowed* rows, whose ``window_name`` is ``reference``, ``current`` or null.
Null, NaN and infinite values are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.frames import broadcast_if_small, materialize, create_local_df
from tickvol.functions.aggregates import Frame, GroupTotal, Max, Sum
from tickvol.functions.divergence import (
    chi_squared,
    jensen_shannon,
    kolmogorov_p_value,
    population_stability_index,
)
from tickvol.functions.histograms import cumulative_counts
from tickvol.functions.numeric import finite_or_null, holds, mean, population_std
from tickvol.operators.ranking import DEFAULT_THRESHOLD, filter_finite_scores
from tickvol.operators.running import (
    global_window,
    balanced_slices,
    with_running_aggregates,
)
from tickvol.operators.selection import order_statistics
from tickvol.operators.splits import period_name, periods, split_periods
from tickvol.schemas import FEATURES_AND_TARGET

COMPARISONS = ("train_test", "early_late")
# A column has drifted at or above DRIFT_SCORE; retraining is recommended above RETRAIN_SCORE.
DRIFT_SCORE = 0.1
RETRAIN_SCORE = 0.3
DATASET_DRIFT_SHARE = 0.5
SIGNIFICANCE = 0.05
BINS = 10
DECILE_EDGES_SCHEMA = "column_no int, column_name string, edges array<double>"


def with_windows(
    rows: DataFrame, comparison: str = "train_test", config: Config = DEFAULTS
) -> DataFrame:
    """Add ``window_name`` to compare train with test, or equal-sized first and last periods."""
    if comparison not in COMPARISONS:
        raise ValueError(f"comparison must be one of {COMPARISONS}, not {comparison!r}")

    def get_early_late_ranges(n: int) -> dict[str, range]:
        size = max(math.floor(n * (config.train_share - config.val_share) / 2), 0)
        return {"reference": range(size), "current": range(n - size, n)}

    if comparison == "early_late":
        window_filters = periods(rows, get_early_late_ranges)
    else:
        splits = split_periods(rows, config)
        window_filters = {"reference": splits["train"], "current": splits["test"]}
    return rows.withColumn("window_name", period_name(window_filters))


def drift_scores(
    windowed: DataFrame, columns: Sequence[str] = FEATURES_AND_TARGET
) -> DataFrame:
    """Compute each column's Wasserstein distance in reference standard deviations; flag drift."""
    values = _windowed_values(windowed, columns)
    reference = _value_in_window(True)
    current = _value_in_window(False)
    moments = values.groupBy("column_no").agg(
        mean(reference).alias("reference_mean"),
        mean(current).alias("current_mean"),
        population_std(reference).alias("reference_std"),
    )
    shift = col("current_mean") - col("reference_mean")
    score = try_divide("distance", "reference_std")
    drifted = holds(score >= DRIFT_SCORE)
    n_drifted = count_if(drifted).over(global_window("column_name"))
    metrics = _column_distances(values).join(moments, "column_no")
    return _include_all_columns(metrics, columns).select(
        "column_name",
        "n_reference",
        "n_current",
        "reference_mean",
        "current_mean",
        coalesce(try_divide(100 * shift, F.abs("reference_mean")), shift).alias(
            "mean_change"
        ),
        score.alias("drift_score"),
        drifted.alias("drifted"),
        holds(score > RETRAIN_SCORE).alias("retrain"),
        n_drifted.cast("int").alias("n_drifted"),
        (n_drifted / len(columns)).alias("drift_share"),
        (n_drifted / len(columns) >= DATASET_DRIFT_SHARE).alias("dataset_drift"),
    )


def ks_test(
    windowed: DataFrame, columns: Sequence[str] = FEATURES_AND_TARGET
) -> DataFrame:
    """Compute each column's exact two-sample Kolmogorov-Smirnov statistic and asymptotic p-value."""
    effective_size = expr(
        "try_divide(double(n_reference) * n_current, n_reference + n_current)"
    )
    return (
        _include_all_columns(
            _column_distances(_windowed_values(windowed, columns)), columns
        )
        .select("column_name", "n_reference", "n_current", "ks_statistic")
        .withColumn(
            "p_value", kolmogorov_p_value(col("ks_statistic") * sqrt(effective_size))
        )
        .withColumn("drifted", holds(col("p_value") < SIGNIFICANCE))
    )


def binned_divergence(
    windowed: DataFrame, columns: Sequence[str] = FEATURES_AND_TARGET
) -> DataFrame:
    """Compute each column's PSI and Jensen-Shannon divergence, binned by reference deciles."""
    edges = decile_edges(windowed.where("window_name = 'reference'"), columns)
    histograms = (
        decile_counts(
            windowed.dropna(subset="window_name"), columns, edges, ["window_name"]
        )
        .groupBy("column_no")
        .pivot("window_name", ["reference", "current"])
        .agg(first("counts"))
    )
    return edges.join(histograms, "column_no", "left").select(
        "column_name",
        population_stability_index("reference", "current").alias("psi"),
        jensen_shannon("reference", "current").alias("js_divergence"),
    )


def decile_edges(reference: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its nine exact decile edges, or null if it has no values."""

    def get_decile_ranks(_: int, size: int) -> list[int]:
        return [math.ceil(Fraction(edge * size, BINS)) - 1 for edge in range(1, BINS)]

    column_stats = order_statistics(
        _values(reference, columns), ["value"], get_decile_ranks, col("column_no")
    )
    edges = {
        column_no: [
            selection.keys[rank][0]
            for rank in get_decile_ranks(column_no, selection.size)
        ]
        for column_no, selection in column_stats.items()
    }
    rows = (
        (column_no, name, edges.get(column_no))
        for column_no, name in enumerate(columns)
    )
    return create_local_df(reference.sparkSession, rows, DECILE_EDGES_SCHEMA)


def decile_counts(
    rows: DataFrame, columns: Sequence[str], edges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute cumulative histogram ``counts`` per group and ``column_no``, binned by ``edges``."""
    bounds = [f"edges[{position}]" for position in range(BINS - 1)]
    return (
        _values(rows, columns, *keys)
        .join(broadcast(edges.select("column_no", "edges")), "column_no")
        .groupBy(*keys, "column_no")
        .agg(cumulative_counts("value", bounds).alias("counts"))
    )


def model_output_drift(
    scored: DataFrame,
    preferred_reference: str = "logistic",
    flagged: Column | None = None,
) -> DataFrame:
    """Compare each model's scores, predictions and labels with those of a reference model.

    The reference is ``preferred_reference`` if it has scores, otherwise the first model by name.
    Its score counts are included once per comparison. ``flagged`` is the condition for a positive
    prediction and defaults to ``score >= 0.5``.
    """
    flagged = col("score") >= DEFAULT_THRESHOLD if flagged is None else flagged
    scored = filter_finite_scores(scored)
    model_name = col("model_name")
    model_counts = scored.groupBy(model_name).agg(
        count("*").alias("n"),
        count_if(flagged).alias("flagged"),
        count_if(col("label") == 1).alias("positive"),
    )
    model_counts = materialize(model_counts)
    reference = model_counts.orderBy(
        model_name != preferred_reference, model_name
    ).first() or ("", 0, 0, 0)
    model_pairs = model_counts.where(model_name != reference[0]).select(
        model_name.alias("compared"),
        struct(*map(lit, reference))
        .cast(model_counts.schema.simpleString())
        .alias("reference"),
        struct(*model_counts.columns).alias("current"),
    )
    pair_members = model_pairs.select(
        "compared",
        explode(array("reference.model_name", "compared")).alias("model_name"),
    )
    is_current = model_name == col("compared")
    n = col("n")
    values = scored.withColumnRenamed("score", "value")
    counts = (
        values.groupBy(model_name, "value")
        .agg(count("*").alias("n"))
        .join(broadcast_if_small(pair_members), "model_name")
        .groupBy("compared", "value")
        .agg(
            F.sum(when(is_current, 0).otherwise(n)).alias("in_reference"),
            F.sum(when(is_current, n).otherwise(0)).alias("in_current"),
        )
    )
    distances = distribution_distances(
        counts, ["compared"], balanced_slices(values, ["value"])
    )

    def compute_chi_squared(count_field: str) -> Column:
        names = (
            f"{side}.{field}"
            for side in ("reference", "current")
            for field in (count_field, "n")
        )
        return chi_squared(*map(col, names))

    return distances.join(model_pairs, "compared").select(
        "current.model_name",
        col("reference.model_name").alias("reference_model"),
        "n_reference",
        "n_current",
        col("ks_statistic").alias("score_ks"),
        col("distance").alias("score_distance"),
        compute_chi_squared("flagged").alias("prediction_chi2"),
        compute_chi_squared("positive").alias("label_chi2"),
    )


def distribution_distances(
    counts: DataFrame, keys: Sequence[str], slices: Sequence[Column]
) -> DataFrame:
    """Compute ``ks_statistic`` and the Wasserstein ``distance`` between two ECDFs per group.

    ``counts`` has one row per group and ``value``, with its frequencies in ``in_reference``
    and ``in_current``. Both metrics are null if either sample is empty.
    """
    running_counts = with_running_aggregates(
        counts,
        keys,
        ["value"],
        {
            "previous": Max("value"),
            "reference_below": Sum("in_reference"),
            "current_below": Sum("in_current"),
            "n_reference": GroupTotal("in_reference"),
            "n_current": GroupTotal("in_current"),
        },
        Frame.BEFORE_ROW,
        slices,
    )
    ecdf_diff = F.abs(
        try_divide("reference_below", "n_reference")
        - try_divide("current_below", "n_current")
    )
    step_width = col("value") - coalesce("previous", "value")
    return running_counts.groupBy(*keys).agg(
        F.sum("in_reference").alias("n_reference"),
        F.sum("in_current").alias("n_current"),
        F.max(ecdf_diff).alias("ks_statistic"),
        F.sum(ecdf_diff * step_width).alias("distance"),
    )


def _values(
    rows: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_no`` and ``value``, keeping only finite values."""
    unpivoted = rows.select(
        *id_columns, posexplode(array(*columns)).alias("column_no", "value")
    )
    return unpivoted.where(finite_or_null("value").isNotNull())


def _windowed_values(windowed: DataFrame, columns: Sequence[str]) -> DataFrame:
    tagged = windowed.withColumn("is_reference", col("window_name") == "reference")
    return _values(tagged.dropna(subset="window_name"), columns, "is_reference")


def _value_in_window(is_reference: bool) -> Column:
    return when(col("is_reference") == is_reference, col("value"))


def _column_distances(values: DataFrame) -> DataFrame:
    counts = values.groupBy("column_no", "value").agg(
        count(_value_in_window(True)).alias("in_reference"),
        count(_value_in_window(False)).alias("in_current"),
    )
    return distribution_distances(
        counts, ["column_no"], balanced_slices(values, ["value"])
    )


def _include_all_columns(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_names = create_local_df(
        metrics.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return column_names.join(metrics, "column_no", "left").fillna(
        {"n_reference": 0, "n_current": 0}
    )
