"""Spike threshold selection: candidate percentiles and the resulting label distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    grouping,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.functions.numeric import double, finite_or_null, holds, sample_std
from tickvol.functions.times import MINUTE, period_start
from tickvol.operators.selection import percentiles, series_percentiles
from tickvol.operators.splits import (
    COMPUTED_TARGET_TOLERANCE,
    Split,
    period_name,
    spike_label,
    split_periods,
    with_split_name,
)
from tickvol.operators.stratify import SPLITS
from tickvol.schemas import TARGET

CANDIDATE_PERCENTILES = (50.0, 75.0, 90.0, 95.0, 97.5, 99.0, 99.5, 99.9)
SCENARIO_PERCENTILES = (85, 90, 95)
ESTIMATED_PERCENTILES = (85, 90, 95, 99)


def percentile_table(
    df: DataFrame, percents: Sequence[float] = CANDIDATE_PERCENTILES
) -> DataFrame:
    """Compute target percentiles over the whole table and count the rows at or above each."""
    counts_df = _count_spikes(df, [], percents, percentiles(df, TARGET, percents))
    return counts_df.select(
        "threshold_percentile",
        "tau",
        col("n_positive").alias("n_at_or_above"),
        _positive_pct().alias("pct_at_or_above"),
    )


def threshold_sweep(
    df: DataFrame,
    config: Config = DEFAULTS,
    percents: Sequence[float] = SCENARIO_PERCENTILES,
) -> DataFrame:
    """Count spikes per temporal split and overall (``all``), using whole-table thresholds."""
    taus = percentiles(df, TARGET, percents)
    return (
        _count_spikes(with_split_name(df, config), ["split_name"], percents, taus)
        .withColumn("split_name", explode(array("split_name", lit("all"))))
        .groupBy("threshold_percentile", "split_name", "tau")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
        .withColumn("positive_pct", _positive_pct())
    )


def label_scenarios(
    df: DataFrame,
    config: Config = DEFAULTS,
    percents: Sequence[float] = SCENARIO_PERCENTILES,
) -> DataFrame:
    """Report each split's positives and whether it can be evaluated, per training percentile."""
    predicates = split_periods(df, config)
    taus = percentiles(df.where(predicates["train"]), TARGET, percents)
    in_split = {name: col("split_name") == name for name in SPLITS}

    def build_scenario(percent: float, tau: float | None) -> Column:
        is_spike = spike_label(tau) == 1
        spike_counts = {name: count_if(in_split[name] & is_spike) for name in SPLITS}
        return struct(
            lit(percent).alias("threshold_percentile"),
            double(tau).alias("tau"),
            *(spike_counts[name].alias(f"{name}_positives") for name in SPLITS),
            *(
                try_divide(spike_counts[name], count_if(in_split[name])).alias(
                    f"{name}_ratio"
                )
                for name in SPLITS
            ),
            *(
                (spike_counts[name] > 0).alias(f"can_eval_{name}")
                for name in ("val", "test")
            ),
        )

    return (
        df.withColumn("split_name", period_name(predicates))
        .agg(array(*map(build_scenario, percents, taus)).alias("scenarios"))
        .select(inline("scenarios"))
    )


def split_analysis(df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Summarize each split's time range, volatility and spikes at the train and per-split thresholds."""
    percent = config.threshold_percentile
    split_df = with_split_name(df, config)
    split_index = (array_position(lit(list(SPLITS)), col("split_name")) - 1).cast("int")
    selections = series_percentiles(split_df, TARGET, [percent], split_index)
    taus = [double(selections[i].percentile(percent)) for i in range(len(SPLITS))]
    train_tau = taus[0]
    split_tau = get(array(*taus), split_index)
    target = finite_or_null(TARGET)
    return split_df.groupBy("split_name").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg(target).alias("mean_volatility"),
        sample_std(target).alias("std_volatility"),
        F.max(target).alias("max_volatility"),
        train_tau.alias("train_tau"),
        split_tau.alias("own_tau"),
        count_if(target >= train_tau).alias("n_spikes"),
        count_if(target >= split_tau).alias("n_own_spikes"),
        holds(F.max(target) < train_tau).alias("max_below_tau"),
    )


def spike_timeline(split: Split) -> DataFrame:
    """Aggregate volatility and spikes per minute and split to show when spikes occurred."""
    target = finite_or_null(TARGET)
    return split.rows.groupBy(
        period_start("ts", MINUTE).alias("minute_start"), "split_name"
    ).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_spikes"),
        avg(target).alias("mean_volatility"),
        F.max(target).alias("max_volatility"),
        double(split.tau).alias("tau"),
    )


def spike_rates(df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Return each product's spike rate from computed targets, using a global threshold."""
    (tau,) = percentiles(df, TARGET, [config.threshold_percentile])
    label = spike_label(tau, COMPUTED_TARGET_TOLERANCE)
    return df.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        count(TARGET).alias("n_targets"),
        F.sum(label).alias("n_spikes"),
        avg(label).alias("spike_rate"),
        F.max(TARGET).alias("max_volatility"),
        double(tau).alias("tau"),
    )


def estimate_thresholds(
    df: DataFrame,
    percents: Sequence[float] = ESTIMATED_PERCENTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate per-product and overall thresholds in one pass, with rank error <= ``1/accuracy``."""
    targets_df = df.select("product_id", finite_or_null(TARGET).alias(TARGET)).dropna(
        subset=TARGET
    )
    is_overall = grouping("product_id") == 1
    estimates_df = targets_df.rollup("product_id").agg(
        when(is_overall, "all").otherwise("product").alias("grain"),
        count("*").alias("n_values"),
        percentile_approx(TARGET, [p / 100 for p in percents], accuracy).alias("tau"),
        lit(list(percents)).alias("threshold_percentile"),
    )
    return estimates_df.select(
        "grain",
        coalesce("product_id", lit("")).alias("product_id"),
        "n_values",
        inline(arrays_zip("threshold_percentile", "tau")).alias(
            "threshold_percentile", "tau"
        ),
    ).select("grain", "product_id", "threshold_percentile", "n_values", "tau")


def _count_spikes(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[float],
    taus: Sequence[float | None],
) -> DataFrame:
    """Count rows and spikes per group for every threshold in a single pass."""
    candidates = [
        struct(
            lit(percent).alias("threshold_percentile"),
            double(tau).alias("tau"),
            count_if(spike_label(tau) == 1).alias("n_positive"),
        )
        for percent, tau in zip(percents, taus)
    ]
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), array(*candidates).alias("candidates"))
        .select(*keys, "n_rows", inline("candidates"))
    )


def _positive_pct() -> Column:
    return try_divide(100 * col("n_positive"), col("n_rows"))
