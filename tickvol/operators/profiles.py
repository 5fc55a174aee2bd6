"""Descriptive statistics of the feature table. Null, NaN and infinite values count as missing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.frames import materialize_summary, create_local_df
from tickvol.functions.aggregates import Count
from tickvol.functions.numeric import (
    correlation,
    double,
    finite_or_null,
    finite_or_zero,
    sample_std,
    has_multiple_values,
    clamp_coefficient,
)
from tickvol.functions.times import seconds_between
from tickvol.operators.running import (
    global_window,
    balanced_slices,
    with_running_aggregates,
)
from tickvol.operators.selection import percentiles, series_percentiles
from tickvol.operators.splits import Split, spike_label, with_split_name
from tickvol.schemas import FEATURES, FEATURES_AND_TARGET, TARGET

SUMMARY_PERCENTILES = (25, 50, 75, 95, 99)
QUARTILES = (25, 50, 75)
# Absolute tolerance for floating-point error in a mean that is theoretically 0.
ROUNDING_NOISE = 1e-15


def extent_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_rows``, ``first_ts`` and ``last_ts``."""
    return [
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def window_extents(windowed_df: DataFrame) -> DataFrame:
    """Return the row count and time range of each ``window_name``."""
    return (
        windowed_df.dropna(subset="window_name")
        .groupBy("window_name")
        .agg(*extent_aggregates())
    )


def target_summary(df: DataFrame) -> DataFrame:
    """Summarise the table's row count, time range and target distribution in a single row."""
    target = finite_or_null(TARGET)
    percentile_values = percentiles(df, TARGET, SUMMARY_PERCENTILES)
    return df.agg(
        *extent_aggregates(),
        seconds_between(F.min("ts"), F.max("ts")).alias("duration_s"),
        count_if(target.isNull()).alias("n_missing"),
        count_if(target == 0).alias("n_zero"),
        count_if(target > 0).alias("n_above_zero"),
        avg(target).alias("mean_value"),
        sample_std(target).alias("std_value"),
        F.min(target).alias("min_value"),
        F.max(target).alias("max_value"),
        *(
            double(value).alias(f"p{p}")
            for p, value in zip(SUMMARY_PERCENTILES, percentile_values)
        ),
    )


def target_ecdf(df: DataFrame) -> DataFrame:
    """Compute the target's empirical CDF as sort position divided by the total input row count."""
    order_by = [TARGET, "row_id"]
    targets_df = df.where(finite_or_null(TARGET).isNotNull()).select("row_id", TARGET)
    ranked_df = with_running_aggregates(
        targets_df,
        [],
        order_by,
        {"sort_position": Count(TARGET)},
        slices=balanced_slices(targets_df, order_by),
    )
    return ranked_df.withColumn("cdf", try_divide("sort_position", lit(df.count())))


def target_histogram(
    df: DataFrame, config: Config = DEFAULTS, bins: int = 50
) -> DataFrame:
    """Compute a density histogram of the target for each time split, including empty bins."""
    targets_df = with_split_name(df, config).where(finite_or_null(TARGET).isNotNull())
    margin = when(has_multiple_values(TARGET), 0.0).otherwise(0.5)
    low = F.min(TARGET) - margin
    high = F.max(TARGET) + margin
    bin_params = (
        targets_df.groupBy("split_name")
        .agg(low, (high - low) / bins, count("*"))
        .collect()
    )
    bin_params_df = create_local_df(
        df.sparkSession,
        bin_params,
        "split_name string, low double, width double, total bigint",
    )
    bin_index = floor(try_divide(col(TARGET) - col("low"), col("width")))
    counts_df = (
        targets_df.join(broadcast(bin_params_df), "split_name")
        .groupBy(
            "split_name", least(bin_index, lit(bins - 1)).cast("int").alias("bin_no")
        )
        .agg(count("*").alias("n_values"))
    )
    return (
        bin_params_df.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .join(counts_df, ["split_name", "bin_no"], "left")
        .fillna({"n_values": 0})
        .selectExpr(
            "split_name",
            "bin_no",
            "low + bin_no * width AS bin_low",
            "low + bin_no * width + width AS bin_high",
            "n_values",
            "try_divide(n_values, total * width) AS density",
        )
    )


def column_profiles(
    windowed_df: DataFrame, columns: Sequence[str] = FEATURES_AND_TARGET
) -> DataFrame:
    """Compute each column's counts, moments and exact quartiles, per window and for ``all`` rows.

    The input ``window_name`` is ``reference``, ``current`` or null.
    """
    windows = ("all", "reference", "current")
    groups = [(window, column) for window in windows for column in columns]
    window_index = (
        array_position(lit(list(windows)), col("window_name")).cast("int") - 1
    )
    long_df = (
        windowed_df.select(
            "ts", *columns, explode(array(lit(0), window_index)).alias("window_no")
        )
        .dropna(subset="window_no")
        .select(
            "ts", "window_no", posexplode(array(*columns)).alias("column_no", "value")
        )
        .select(
            "ts",
            (col("window_no") * len(columns) + col("column_no")).alias("cell_no"),
            finite_or_null("value").alias("value"),
        )
    )
    group_quartiles = series_percentiles(long_df, "value", QUARTILES, col("cell_no"))
    quartiles_df = create_local_df(
        windowed_df.sparkSession,
        (
            (i, *group, *map(group_quartiles[i].percentile, QUARTILES))
            for i, group in enumerate(groups)
        ),
        "cell_no int, window_name string, column_name string, p25 double, p50 double, p75 double",
    )
    stats_df = long_df.groupBy("cell_no").agg(
        *extent_aggregates(),
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_missing"),
        avg("value").alias("mean_value"),
        sample_std("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats_df.join(broadcast(quartiles_df), "cell_no").select(
        *(
            "window_name",
            "column_name",
            "n_rows",
            "first_ts",
            "last_ts",
            "n_values",
            "n_missing",
        ),
        *("mean_value", "std_value", "min_value", "p25", "p50", "p75", "max_value"),
    )


def correlations(df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Compute pairwise-complete Pearson correlations between the features, target and label."""
    (tau,) = percentiles(df, TARGET, [config.threshold_percentile])
    variables_df = df.select(
        *(finite_or_null(name).alias(name) for name in FEATURES_AND_TARGET),
        spike_label(tau).cast("double").alias("volatility_spike"),
    )
    pairs = list(combinations_with_replacement(variables_df.columns, 2))
    correlations_df = _pairwise_correlations(variables_df, pairs)
    matrix_df = create_local_df(
        df.sparkSession,
        sorted(
            {
                (i, *names)
                for i, pair in enumerate(pairs)
                for names in (pair, pair[::-1])
            }
        ),
        "pair_no int, column_a string, column_b string",
    )
    return (
        matrix_df.join(correlations_df, "pair_no", "left")
        .fillna({"n_pairs": 0})
        .drop("pair_no")
    )


def feature_diagnostics(split: Split) -> DataFrame:
    """Report train-to-test drift per feature, ranked by correlation with the test label."""
    long_df = split.part("train", "test").select(
        (col("split_name") == "test").alias("is_test"),
        "label",
        posexplode(array(*FEATURES)).alias("feature_no", "value"),
    )
    is_test = col("is_test")
    imputed_value = finite_or_zero("value")
    train_value = when(~is_test, imputed_value)
    test_value = when(is_test, imputed_value)
    stats_df = long_df.groupBy("feature_no").agg(
        count_if(is_test & finite_or_null("value").isNull()).alias("test_missing"),
        avg(train_value).alias("train_mean"),
        avg(test_value).alias("test_mean"),
        sample_std(train_value).alias("train_std"),
        sample_std(test_value).alias("test_std"),
        correlation(test_value, when(is_test, col("label"))).alias("label_correlation"),
    )
    feature_names_df = create_local_df(
        long_df.sparkSession, enumerate(FEATURES), "feature_no int, feature_name string"
    )
    rank_window = global_window("feature_name").orderBy(
        desc_nulls_last("label_correlation"), "feature_name"
    )
    return (
        feature_names_df.join(stats_df, "feature_no", "left")
        .fillna({"test_missing": 0})
        .withColumn("correlation_rank", row_number().over(rank_window))
        .drop("feature_no")
    )


def compare_feature_tables(
    live_df: DataFrame,
    replayed_df: DataFrame,
    id_column: str = "tick_id",
    tolerance: float = 1e-9,
) -> DataFrame:
    """Reconcile two feature tables, counting unmatched and differing rows per product."""

    def is_close_sql(a: str, b: str) -> str:
        return f"({a} <=> {b} OR abs({a} - {b}) <= {tolerance} * abs({b}) + {ROUNDING_NOISE})"

    match_conditions = (is_close_sql(f"a.{name}", f"b.{name}") for name in FEATURES)
    in_live = "a IS NOT NULL"
    in_replay = "b IS NOT NULL"
    count_conditions = {
        "n_live": in_live,
        "n_replayed": in_replay,
        "n_only_live": f"NOT {in_replay}",
        "n_only_replayed": f"NOT {in_live}",
        "n_different": f"{in_live} AND {in_replay} AND ({' AND '.join(match_conditions)}) IS NOT TRUE",
    }
    join_keys = ["product_id", id_column]
    return (
        live_df.select(*join_keys, struct(*FEATURES).alias("a"))
        .join(
            replayed_df.select(*join_keys, struct(*FEATURES).alias("b")),
            join_keys,
            "full",
        )
        .groupBy("product_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def _pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` by ``pair_no`` without exploding each row per pair.

    Rows are grouped by null pattern, and products of deviations are summed around each group's
    means. Each pair then pools the groups in which both of its variables are non-null.
    """
    columns = df.columns
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
    with_pattern_df = df.withColumn("pattern", expr(null_mask_sql))
    stat_exprs = [
        f"{func}({name}) AS {func}_{name}"
        for name in columns
        for func in ("avg", "min", "max")
    ]
    # At most one row per subset of the variables.
    stats_df = materialize_summary(
        with_pattern_df.groupBy("pattern").agg(
            *map(expr, ["count(*) AS n", *stat_exprs])
        )
    )
    comoment_exprs = (
        f"sum(({a} - avg_{a}) * ({b} - avg_{b})) AS {a}_by_{b}" for a, b in pairs
    )
    comoments_df = (
        with_pattern_df.join(broadcast(stats_df), "pattern")
        .groupBy("pattern")
        .agg(*map(expr, comoment_exprs))
    )

    def build_stats_sql(name: str) -> str:
        return f"struct(avg_{name} AS mean, min_{name} AS low, max_{name} AS high, {name}_by_{name} AS squares)"

    def build_mean_offset_sql(name: str) -> str:
        over_clause = "OVER (PARTITION BY pair_no)"
        return f"{name}.mean - sum(n * {name}.mean) {over_clause} / sum(n) {over_clause} AS {name}_offset"

    def build_norm_sql(name: str) -> str:
        pooled_norm = f"sqrt(sum({name}.squares + n * {name}_offset * {name}_offset))"
        return f"if(min({name}.low) < max({name}.high), {pooled_norm}, NULL)"

    stack_args = (
        f"{i}, {build_stats_sql(a)}, {build_stats_sql(b)}, {a}_by_{b}"
        for i, (a, b) in enumerate(pairs)
    )
    coefficient = f"try_divide(sum(mixed + n * a_offset * b_offset), {build_norm_sql('a')} * {build_norm_sql('b')})"
    return (
        comoments_df.join(broadcast(stats_df), "pattern")
        .selectExpr(
            "n",
            f"stack({len(pairs)}, {', '.join(stack_args)}) AS (pair_no, a, b, mixed)",
        )
        .where("mixed IS NOT NULL")
        .selectExpr("*", build_mean_offset_sql("a"), build_mean_offset_sql("b"))
        .groupBy("pair_no")
        .agg(
            F.sum("n").alias("n_pairs"),
            clamp_coefficient(expr(coefficient)).alias("correlation"),
        )
    )
