"""Metrics from periodic service scrapes: health checks, counters and consumer offsets.

A sample may be delivered more than once, so every function deduplicates its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    day,
    expr,
    forall,
    get,
    greatest,
    isnotnull,
    last_day,
    lit,
    trunc,
    try_divide,
    when,
    zip_with,
)

from tickvol.functions.aggregates import Frame, GroupTotal, Last, Sum
from tickvol.functions.histograms import sum_counts_elementwise
from tickvol.functions.times import DAY, HOUR, MINUTE, SECOND, period_start, utc_date
from tickvol.operators.requests import LATENCY_BUCKETS
from tickvol.operators.running import with_running_aggregates
from tickvol.operators.slo import latency_percentile

AVAILABILITY_PER_MILLE = 999
SCRAPE_SECONDS = 5
MAX_CONSUMER_LAG = 1000


def availability(scrapes: DataFrame) -> DataFrame:
    """Compute each instance's daily uptime, outage count and longest outage."""
    day_keys = ("instance_name", "scrape_day")
    checks = scrapes.select(
        "instance_name", utc_date("ts").alias("scrape_day"), "ts", "up"
    )
    # Gaps and islands: failed scrapes with the same running count of successes form one outage.
    running_up_count = {"stretch": Sum("int(up = 1)")}
    islands = (
        with_running_aggregates(
            checks.distinct(),
            day_keys,
            ["ts"],
            running_up_count,
            slices=[period_start("ts", HOUR)],
        )
        .groupBy(*day_keys, "stretch")
        .agg(expr("count_if(up = 1) AS ups"), expr("count_if(up != 1) AS downs"))
    )
    n_up = F.sum("ups")
    n_scrapes = expr("sum(ups + downs)")
    return islands.groupBy(*day_keys).agg(
        n_scrapes.alias("n_scrapes"),
        n_up.alias("n_up"),
        (n_up / n_scrapes).alias("availability"),
        (1000 * n_up >= AVAILABILITY_PER_MILLE * n_scrapes).alias("slo_met"),
        count_if(col("downs") > 0).alias("n_outages"),
        F.max("downs").alias("longest_outage"),
    )


def downtime_budget(scrapes: DataFrame) -> DataFrame:
    """Compute how much of the availability error budget is consumed per instance and UTC month.

    The budget covers the whole month. A failed scrape counts as one scrape interval of downtime;
    missing scrapes are ignored. A ``burn_rate`` of 1 exhausts the budget exactly at month end.
    ``exhausted_at`` is the timestamp of the first scrape that exceeded the budget.
    """
    month_keys = ("instance_name", "month_start")
    checks = scrapes.select(
        "instance_name",
        trunc(utc_date("ts"), "month").alias("month_start"),
        "ts",
        expr("int(NOT up <=> 1) AS down"),
    )
    allowed_per_mille = 1000 - AVAILABILITY_PER_MILLE
    budget = day(last_day("month_start")) * (DAY // SECOND) * allowed_per_mille / 1000
    running_downtime = {"spent": Sum(f"down * {SCRAPE_SECONDS}")}
    return (
        with_running_aggregates(
            checks.distinct(),
            month_keys,
            ["ts"],
            running_downtime,
            slices=[period_start("ts", HOUR)],
        )
        .groupBy(*month_keys)
        .agg(
            budget.alias("budget_s"),
            F.max("spent").alias("downtime_s"),
            (budget - F.max("spent")).alias("remaining_s"),
            (1000 * F.sum("down") / (allowed_per_mille * count("*"))).alias(
                "burn_rate"
            ),
            F.min(when(col("spent") > budget, col("ts"))).alias("exhausted_at"),
        )
    )


def counter_rates(scrapes: DataFrame) -> DataFrame:
    """Compute fleet-wide request rate, error ratio and P95 per minute, handling counter resets."""
    is_complete = (
        (col("up") == 1)
        & isnotnull("requests_total")
        & (array_size("latency_buckets") == LATENCY_BUCKETS)
        & forall("latency_buckets", isnotnull)
    )
    totals = array("requests_total", coalesce("errors_total", lit(0)))
    samples = (
        scrapes.where(is_complete)
        .select(
            "instance_name", "ts", concat(totals, "latency_buckets").alias("counters")
        )
        .distinct()
    )
    sample_pairs = with_running_aggregates(
        samples,
        ["instance_name"],
        ["ts"],
        {"previous": Last("counters")},
        Frame.BEFORE_ROW,
        [period_start("ts", HOUR)],
    ).dropna(subset="previous")
    minute_counts = (
        sample_pairs.withColumn(
            "increases", zip_with("counters", "previous", _counter_increase)
        )
        .groupBy(period_start("ts", MINUTE).alias("minute_start"))
        .agg(
            sum_counts_elementwise("increases", 2 + LATENCY_BUCKETS).alias("increases")
        )
        .select(
            "minute_start",
            get("increases", 0).alias("n_requests"),
            get("increases", 1).alias("n_errors"),
            F.slice("increases", 3, LATENCY_BUCKETS).alias("latency_counts"),
        )
    )
    return minute_counts.withColumns(
        {
            "request_rate": col("n_requests") / 60,
            "error_ratio": try_divide("n_errors", "n_requests"),
            "p95_s": latency_percentile(95),
        }
    ).drop("latency_counts")


def lag_alerts(offsets: DataFrame, max_lag: int = MAX_CONSUMER_LAG) -> DataFrame:
    """Find contiguous periods in which a consumer group's lag exceeded ``max_lag`` messages."""
    consumer_keys = ["consumer_group", "topic"]
    lag = greatest(col("end_offset") - col("committed_offset"), lit(0))
    lag_totals = (
        offsets.dropna(subset="committed_offset")
        .select(*consumer_keys, "partition_no", "ts", lag.alias("lag"))
        .distinct()
        .groupBy(*consumer_keys, "ts")
        .agg(F.sum("lag").alias("lag"))
    )
    is_healthy = f"lag <= {max_lag}"
    # Gaps and islands: samples with the same running count of healthy samples form one period.
    healthy_counts = {
        "calm_before": Sum(f"int({is_healthy})"),
        "calm_in_all": GroupTotal(f"int({is_healthy})"),
    }
    return (
        with_running_aggregates(
            lag_totals,
            consumer_keys,
            ["ts"],
            healthy_counts,
            slices=[period_start("ts", HOUR)],
        )
        .where(f"NOT {is_healthy}")
        .groupBy(*consumer_keys, "calm_before")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_readings"),
            F.max("lag").alias("max_lag"),
            (col("calm_before") == F.max("calm_in_all")).alias("ongoing"),
        )
        .drop("calm_before")
    )


def _counter_increase(current: Column, previous: Column) -> Column:
    """Return a counter's increase, treating any decrease as a reset to zero."""
    return when(current < previous, current).otherwise(current - previous)
