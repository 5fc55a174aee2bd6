"""Optional tick and feature cleaning: deduplication, quote and gap filling, outlier capping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from tickvol.frames import materialize, with_sql
from tickvol.functions.aggregates import Last, Max
from tickvol.functions.numeric import double, finite_or_null, flag
from tickvol.functions.quotes import midprice
from tickvol.functions.times import SECOND, floor_to
from tickvol.operators.selection import series_percentiles
from tickvol.operators.timeline import Timeline, apply_over_timeline
from tickvol.schemas import (
    FEATURE_NUMERIC_COLUMNS,
    FEATURES,
    QUANTITY_COLUMNS,
    QUOTE_COLUMNS,
    TARGET,
)

# Sequence numbers reset on every connection, so the key also needs the product and timestamp.
TICK_KEY = ("product_id", "ts", "sequence_num")


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the earliest received and counting occurrences in ``n_copies``."""
    non_key_columns = [name for name in ticks.columns if name not in TICK_KEY]
    first_copy = min_by(struct(*non_key_columns), struct("received_at", "tick_id"))
    return (
        ticks.groupBy(*TICK_KEY)
        .agg(first_copy.alias("first_copy"), count("*").alias("n_copies"))
        .select("*", "first_copy.*")
        .select(*ticks.columns, "n_copies")
    )


def forward_fill_quotes(ticks: DataFrame, max_age_seconds: int = 60) -> DataFrame:
    """Forward-fill invalid quotes and quantities per product, for up to ``max_age_seconds``."""
    max_age = max_age_seconds * SECOND
    valid_values = {
        **{name: when(finite_or_null(name) > 0, col(name)) for name in QUOTE_COLUMNS},
        **{
            name: when(finite_or_null(name) >= 0, col(name))
            for name in QUANTITY_COLUMNS
        },
    }

    def forward_fill(rows: DataFrame, timeline: Timeline) -> DataFrame:
        last_values = {f"last_{name}": Last(name) for name in valid_values}
        last_times = {
            f"{name}_time": Max("micros").where(f"{name} IS NOT NULL")
            for name in valid_values
        }
        can_fill = {
            name: f"{name} IS NULL AND micros - {name}_time <= {max_age}"
            for name in valid_values
        }
        filled = {
            name: f"if({condition}, last_{name}, {name})"
            for name, condition in can_fill.items()
        }
        n_filled = " + ".join(
            f"if({condition}, 1, 0)" for condition in can_fill.values()
        )
        return with_sql(
            timeline.before(rows, last_values | last_times),
            {**filled, "n_filled": n_filled},
        )

    validated = ticks.select("tick_id", *TICK_KEY, *valid_values).withColumns(
        valid_values
    )
    rows = apply_over_timeline(
        validated, ["sequence_num", "tick_id"], forward_fill, back=max_age
    )
    return rows.select("tick_id", "ts", "product_id", *valid_values, "n_filled")


def fill_tick_gaps(ticks: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Resample midprices to a one-second grid, forward-filling and interpolating short gaps.

    Each tick generates the grid points since the previous tick, which avoids building a full
    grid over long gaps.
    """
    max_gap = max_gap_seconds * SECOND
    bid = finite_or_null("best_bid")
    ask = finite_or_null("best_ask")
    quote = struct("tick_id", midprice(bid, ask).alias("midprice"))
    quotes = materialize(
        ticks.where((bid > 0) & (ask > 0))
        .groupBy("product_id", "ts")
        .agg(max_by(quote, struct("sequence_num", "tick_id")).alias("quote"))
        .select("product_id", "ts", "quote.*")
    )

    def resample(rows: DataFrame, timeline: Timeline) -> DataFrame:
        tick_sql = "struct(micros, tick_id, midprice)"
        current_time = col("micros")
        previous_time = col("previous.micros")
        start = floor_to(previous_time, SECOND) + SECOND
        end = floor_to(least(current_time, previous_time + max_gap) - 1, SECOND)
        gap_times = when(start <= end, sequence(start, end, lit(SECOND))).otherwise(
            array()
        )
        on_grid = current_time % SECOND == 0
        grid_times = when(on_grid, array_append(gap_times, current_time)).otherwise(
            gap_times
        )
        grid_time = col("second")
        previous_price = col("previous.midprice")
        interpolated = when(grid_time == current_time, col("midprice")).when(
            current_time - previous_time <= max_gap,
            previous_price
            + (col("midprice") - previous_price)
            * try_divide(grid_time - previous_time, current_time - previous_time),
        )
        return (
            timeline.before(rows, {"previous": Last(tick_sql)})
            .withColumn("second", explode(grid_times))
            .withColumn("source", expr(f"if(second = micros, {tick_sql}, previous)"))
            .withColumn("interpolated_midprice", interpolated)
        )

    return apply_over_timeline(
        quotes, ["tick_id"], resample, predecessor="true"
    ).select(
        "product_id",
        timestamp_micros("second").alias("grid_ts"),
        col("source.tick_id").alias("source_tick_id"),
        col("source.midprice").alias("filled_midprice"),
        "interpolated_midprice",
    )


def cap_outliers(rows: DataFrame, percentile: float = 99.9) -> DataFrame:
    """Cap each feature at its exact percentile and count the capped values in each row."""
    values = rows.select(posexplode(array(*FEATURES)).alias("feature_no", "value"))
    feature_stats = series_percentiles(values, "value", [percentile], col("feature_no"))
    caps = {
        name: double(feature_stats[i].percentile(percentile))
        for i, name in enumerate(FEATURES)
    }

    def exceeds_cap(name: str) -> Column:
        return finite_or_null(name) > caps[name]

    return rows.withColumns(
        {
            **{
                name: when(exceeds_cap(name), caps[name]).otherwise(
                    finite_or_null(name)
                )
                for name in caps
            },
            "n_capped": sum(flag(exceeds_cap(name)) for name in caps),
        }
    )


def with_target_origin(rows: DataFrame) -> DataFrame:
    """Null out NaN and infinite values and add ``target_row_id`` where the target is non-null."""
    cleaned = rows.withColumns(
        {name: finite_or_null(name) for name in FEATURE_NUMERIC_COLUMNS}
    )
    return cleaned.withColumn("target_row_id", when(isnotnull(TARGET), col("row_id")))


def get_latest_feature_rows(rows: DataFrame) -> DataFrame:
    """Return the last written row per product and timestamp, with the latest non-null target.

    Input and output both have the ``target_row_id`` from :func:`with_target_origin`, so results
    can be merged incrementally with more rows in any order.
    """
    return rows.groupBy("product_id", "ts").agg(
        F.max("row_id").alias("row_id"),
        *(max_by(name, "row_id").alias(name) for name in ("midprice", *FEATURES)),
        max_by(TARGET, "target_row_id").alias(TARGET),
        F.max("target_row_id").alias("target_row_id"),
    )


def find_long_gaps(ticks: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find gaps between a product's consecutive ticks that exceed ``max_gap_seconds``."""

    def detect_gaps(rows: DataFrame, timeline: Timeline) -> DataFrame:
        lagged = timeline.before(rows, {"previous": Last("micros")})
        return lagged.where(f"micros - previous > {max_gap_seconds * SECOND}")

    tick_times = ticks.select("product_id", "ts", "tick_id")
    return apply_over_timeline(
        tick_times, ["tick_id"], detect_gaps, predecessor="true"
    ).selectExpr(
        "product_id",
        "timestamp_micros(previous) AS last_ts",
        "ts AS resumed_ts",
        f"(unix_micros(ts) - previous) / {SECOND} AS duration_s",
    )
