"""Traffic, error and latency metrics from the scoring service's request log.

The log may contain duplicate rows. Every function counts each request once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    substring_index,
    try_divide,
    when,
)

from tickvol.frames import materialize
from tickvol.functions.aggregates import Frame, Last, Sum
from tickvol.functions.histograms import bucket_counts, cumulative_counts
from tickvol.functions.numeric import finite_or_null, holds, population_std
from tickvol.functions.times import DAY, HOUR, MINUTE, period_start, seconds_between
from tickvol.operators.quantiles import (
    indexed_percentile,
    linear_percentile,
    rank_values,
)
from tickvol.operators.running import with_running_aggregates

# Inclusive upper bounds of the service's latency buckets, in seconds; the last bucket is unbounded.
LATENCY_BOUNDS = (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0, 2.0)
LATENCY_BUCKETS = len(LATENCY_BOUNDS) + 1
PERCENTILES = (50, 95, 99)


def valid_latency() -> Column:
    """Return ``latency_s`` if it is finite and non-negative, otherwise null."""
    return when(finite_or_null("latency_s") >= 0, col("latency_s")).alias("latency_s")


def is_error() -> Column:
    """Flag server errors (5xx), excluding client errors and requests with no response."""
    return holds(col("status_code").startswith("5")).alias("is_error")


def is_success() -> Column:
    """Flag requests that were scored successfully (status 200)."""
    return holds(col("status_code") == "200").alias("is_success")


def dedupe_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests, selecting the given columns and setting invalid latencies to null.

    Rows that share a request ID are exact duplicates, so only the selected columns are shuffled.
    """
    cleaned_df = requests.withColumn("latency_s", valid_latency())
    return cleaned_df.select("request_id", *columns).distinct()


def request_minute() -> Column:
    """Truncate the request timestamp to the UTC minute, aliased as ``minute_start``."""
    return period_start("ts", MINUTE).alias("minute_start")


def request_rates(requests: DataFrame) -> DataFrame:
    """Count requests and errors per minute and compute their per-second rates."""
    return (
        dedupe_requests(requests, request_minute(), is_error())
        .groupBy("minute_start")
        .agg(count("*").alias("n_requests"), count_if("is_error").alias("n_errors"))
        .selectExpr(
            "*", "n_requests / 60 AS request_rate", "n_errors / 60 AS error_rate"
        )
    )


def status_breakdown(requests: DataFrame) -> DataFrame:
    """Count requests per minute, status and error type, with a running total per status."""
    filled_df = requests.fillna("none", ["status_code", "error_type"])
    counts_df = (
        dedupe_requests(filled_df, request_minute(), "status_code", "error_type")
        .groupBy("minute_start", "status_code", "error_type")
        .agg(count("*").alias("n_requests"), (count("*") / 60).alias("per_second"))
    )
    running_totals_df = with_running_aggregates(
        counts_df,
        ["status_code"],
        ["minute_start", "error_type"],
        {"so_far": Sum("n_requests")},
        slices=[period_start("minute_start", DAY)],
    )
    minute_end_total = F.max("so_far").over(
        Window.partitionBy("status_code", "minute_start")
    )
    return running_totals_df.select(
        *counts_df.columns, minute_end_total.alias("status_total")
    )


def latency_histogram(requests: DataFrame) -> DataFrame:
    """Compute a latency histogram per instance, with cumulative and per-bucket counts."""
    counts = cumulative_counts("latency_s", LATENCY_BOUNDS)
    bucket_labels = lit([*map(str, LATENCY_BOUNDS), "+Inf"])
    buckets = inline(arrays_zip(bucket_labels, "counts", bucket_counts("counts")))
    return (
        dedupe_requests(requests, "instance_name", "latency_s")
        .dropna(subset="latency_s")
        .groupBy("instance_name")
        .agg(counts.alias("counts"))
        .select(
            "instance_name", buckets.alias("upper_bound", "n_cumulative", "n_in_bucket")
        )
    )


def load_report(requests: DataFrame) -> DataFrame:
    """Compute success rate, throughput and exact latency statistics for each served model."""
    deduped_df = dedupe_requests(
        requests.fillna("none", ["model_var"]),
        "model_var",
        "ts",
        is_success(),
        "latency_s",
    )
    request_count = count("*")
    success_count = count_if("is_success")
    traffic_df = deduped_df.groupBy("model_var").agg(
        request_count.alias("n_requests"),
        success_count.alias("n_success"),
        (request_count - success_count).alias("n_failed"),
        (100 * success_count / request_count).alias("success_pct"),
        try_divide(request_count, seconds_between(F.min("ts"), F.max("ts"))).alias(
            "throughput"
        ),
        F.min("latency_s").alias("min_s"),
        avg("latency_s").alias("mean_s"),
        F.max("latency_s").alias("max_s"),
        population_std("latency_s").alias("std_s"),
    )
    percentiles_df = (
        rank_values(
            deduped_df,
            ["model_var"],
            "latency_s",
            like=requests.select(valid_latency()),
        )
        .groupBy("model_var")
        .agg(
            linear_percentile(50).alias("median_s"),
            linear_percentile(95).alias("p95_linear_s"),
            linear_percentile(99).alias("p99_linear_s"),
            *(
                indexed_percentile(percent).alias(f"p{percent}_s")
                for percent in PERCENTILES
            ),
        )
    )
    return traffic_df.join(percentiles_df, "model_var", "left")


def error_causes(requests: DataFrame) -> DataFrame:
    """Summarise failed requests by cause, the part of ``error_text`` before the first colon."""
    cause = substring_index("error_text", ":", 1).alias("cause")
    return (
        dedupe_requests(
            requests.dropna(subset="error_text"), cause, "instance_name", "ts"
        )
        .groupBy("cause")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("instance_name").alias("n_instances"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def serving_history(requests: DataFrame) -> DataFrame:
    """Return contiguous periods in which an instance served one model version or had none loaded.

    Requests with a null ``model_version`` are ignored. Periods are numbered from 1 per instance.
    """
    model_cols = ("model_var", "model_version", "loaded_from")
    model_state = f"struct({', '.join(model_cols)})"
    keys = ["instance_name"]
    order_by = ["ts", "request_id"]
    hourly_slices = [period_start("ts", HOUR)]
    deduped_df = dedupe_requests(
        requests.dropna(subset="model_version"), *keys, "ts", *model_cols, is_error()
    )
    lagged_df = with_running_aggregates(
        deduped_df,
        keys,
        order_by,
        {"previous": Last(model_state)},
        Frame.BEFORE_ROW,
        hourly_slices,
    )
    aggregates = {"period_no": Sum(f"int(previous IS DISTINCT FROM {model_state})")}
    return (
        with_running_aggregates(
            materialize(lagged_df), keys, order_by, aggregates, slices=hourly_slices
        )
        .groupBy(*keys, "period_no", *model_cols)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_requests"),
            count_if("is_error").alias("n_errors"),
        )
        .withColumn("model_missing", holds(col("loaded_from") == "none"))
    )
