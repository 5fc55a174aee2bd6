"""Service-level objectives (SLOs) over five-minute sliding windows of the request log.

Requests are pre-aggregated per minute, so only those counts are exploded into their five windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickvol.functions.aggregates import Count, Max
from tickvol.functions.histograms import (
    bucket_quantile,
    cumulative_counts,
    sum_counts_elementwise,
    total_count,
)
from tickvol.functions.times import DAY, MINUTE, period_start
from tickvol.operators.requests import (
    LATENCY_BOUNDS,
    LATENCY_BUCKETS,
    PERCENTILES,
    dedupe_requests,
    is_error,
    request_minute,
    valid_latency,
)
from tickvol.operators.running import with_running_aggregates

WINDOW_MINUTES = 5
# SLO thresholds: P95 latency in seconds, its warning level, and the error ratio.
LATENCY_OBJECTIVE = 0.8
LATENCY_WARNING = 0.2
ERROR_OBJECTIVE = 0.01
# An incident is major if it exceeds this error ratio or this many consecutive latency breaches.
MAJOR_ERROR_RATIO = 0.05
MAJOR_BREACH_MINUTES = 10
# Minimum number of consecutive breaching windows for each rule to raise an alert.
ALERT_AFTER = {"latency_slo": 6, "latency_warning": 5, "error_ratio": 5}

WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp, n_requests bigint, n_errors bigint, n_slow bigint, "
    "latency_counts array<bigint>"
)


def window_counts(requests: DataFrame, lead_in: bool = False) -> DataFrame:
    """Aggregate deduplicated requests into additive counts per window (``WINDOW_COUNTS_SCHEMA``).

    With ``lead_in``, also include the empty window just before each run of consecutive windows,
    with null counts.
    """
    cleaned_requests = requests.withColumn("latency_s", valid_latency())
    minute_counts = cleaned_requests.groupBy(request_minute()).agg(
        count("*").alias("n_requests"),
        count_if(is_error()).alias("n_errors"),
        expr(f"count_if(latency_s > {LATENCY_OBJECTIVE}D) AS n_slow"),
        cumulative_counts("latency_s", LATENCY_BOUNDS).alias("latency_counts"),
    )

    window_filter = f"FILTER (WHERE age < {WINDOW_MINUTES})"
    sums = (
        f"sum({name}) {window_filter} AS {name}"
        for name in ("n_requests", "n_errors", "n_slow")
    )
    histogram = sum_counts_elementwise(
        f"if(age < {WINDOW_MINUTES}, latency_counts, NULL)", LATENCY_BUCKETS
    )
    return (
        minute_counts.withColumn(
            "age", explode(lit(list(range(WINDOW_MINUTES + lead_in))))
        )
        .withColumn("start", expr(f"unix_micros(minute_start) - age * {MINUTE}L"))
        .groupBy(timestamp_micros("start").alias("window_start"))
        .agg(*map(expr, sums), histogram.alias("latency_counts"))
    )


def latency_percentile(percent: int) -> Column:
    """Return a percentile of ``latency_counts``, interpolated in its bucket to match dashboards."""
    return bucket_quantile("latency_counts", LATENCY_BOUNDS, percent / 100)


def p95_within(limit: float) -> Column:
    """Check that ``p95_s`` is at most ``limit``, ignoring rounding error from the interpolation."""
    return F.round("p95_s", 9) <= limit


def with_objectives(windows: DataFrame) -> DataFrame:
    """Add the error ratio and P95 to window counts, and flag whether each meets its SLO."""
    return (
        windows.withColumn("error_ratio", try_divide("n_errors", "n_requests"))
        .withColumn("error_slo_met", col("error_ratio") < ERROR_OBJECTIVE)
        .withColumn("p95_s", latency_percentile(95))
        .withColumn("latency_slo_met", p95_within(LATENCY_OBJECTIVE))
    )


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """Compute P50, P95 and P99 for every window that has latency data."""
    return (
        _request_log_window_counts(requests)
        .select(
            "window_start",
            total_count("latency_counts").alias("n_timed"),
            *(
                latency_percentile(percent).alias(f"p{percent}_s")
                for percent in PERCENTILES
            ),
        )
        .where("n_timed > 0")
        .withColumn("slo_met", p95_within(LATENCY_OBJECTIVE))
    )


def alerts(requests: DataFrame) -> DataFrame:
    """Group consecutive breaching windows per rule and flag the groups that raise an alert."""
    breach_conditions = {
        "latency_slo": ~p95_within(LATENCY_OBJECTIVE),
        "latency_warning": ~p95_within(LATENCY_WARNING),
        "error_ratio": col("error_ratio") > ERROR_OBJECTIVE,
    }
    rules = [
        struct(
            lit(name).alias("rule_name"),
            lit(ALERT_AFTER[name]).alias("alert_after"),
            is_breached.alias("breached"),
        )
        for name, is_breached in breach_conditions.items()
    ]
    breaching_windows = (
        with_objectives(_request_log_window_counts(requests))
        .select("window_start", inline(array(*rules)))
        .where("breached")
    )
    numbered_windows = with_running_aggregates(
        breaching_windows,
        ["rule_name"],
        ["window_start"],
        {"number": Count("window_start")},
        slices=[period_start("window_start", DAY)],
    )
    # Gaps and islands: start minute minus row number is constant across consecutive windows.
    island_id = unix_micros("window_start") - col("number") * MINUTE
    return (
        numbered_windows.groupBy("rule_name", island_id.alias("series"))
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            count("*").alias("n_windows"),
            (count("*") >= F.max("alert_after")).alias("alert"),
        )
        .drop("series")
    )


def incident_severity(requests: DataFrame) -> DataFrame:
    """Classify each window from ``P0`` (total outage) to ``P3`` (isolated faults), or as ``ok``."""
    start_micros = unix_micros("window_start")
    windows = with_running_aggregates(
        with_objectives(_request_log_window_counts(requests, lead_in=True)),
        [],
        ["window_start"],
        {
            "last_calm": Max("unix_micros(window_start)").where(
                "latency_slo_met IS NOT FALSE"
            )
        },
        slices=[period_start("window_start", DAY)],
    )
    error_ratio = col("error_ratio")
    breach_minutes = col("breach_minutes")
    severity = (
        when(error_ratio == 1, "P0")
        .when(
            (error_ratio > MAJOR_ERROR_RATIO) | (breach_minutes > MAJOR_BREACH_MINUTES),
            "P1",
        )
        .when((error_ratio >= ERROR_OBJECTIVE) | (breach_minutes > 0), "P2")
        .when((error_ratio > 0) | (col("n_slow") > 0), "P3")
        .otherwise("ok")
    )
    return (
        windows.dropna(subset="n_requests")
        .withColumn(
            "breach_minutes",
            ((start_micros - col("last_calm")) / MINUTE).cast("bigint"),
        )
        .select(
            "window_start",
            "n_requests",
            error_ratio,
            breach_minutes,
            severity.alias("severity"),
        )
    )


def _request_log_window_counts(requests: DataFrame, lead_in: bool = False) -> DataFrame:
    return window_counts(
        dedupe_requests(requests, "ts", "status_code", "latency_s"), lead_in
    )
