"""Health monitoring queries for the scoring service and topic consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.operators import requests, scrapes, sketches, slo
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load, save


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and server errors per minute."""
    return requests.request_rates(load(spark, data_dir, "api_requests"))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by minute, status and error type, with running totals per status."""
    return requests.status_breakdown(load(spark, data_dir, "api_requests"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a latency histogram per instance using the service's buckets."""
    return requests.latency_histogram(load(spark, data_dir, "api_requests"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P50, P95 and P99 latency in five-minute sliding windows and check the 800 ms SLO."""
    return slo.latency_quantiles(load(spark, data_dir, "api_requests"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save hourly latency sketches and estimate hourly and daily percentiles to within 1%."""
    sketches_df = sketches.hourly_latency_sketches(
        load(spark, data_dir, "api_requests")
    )
    return sketches.estimate_latency_percentiles(
        save(sketches_df, new_workspace_path(spark, "latency"), "hours")
    )


def slo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SLO breach periods and identify those long enough to trigger an alert."""
    return slo.alerts(load(spark, data_dir, "api_requests"))


def incident_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify severity per five-minute sliding window by errors and latency breach duration."""
    return slo.incident_severity(load(spark, data_dir, "api_requests"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report success rate, throughput and exact latency statistics for each served model."""
    return requests.load_report(load(spark, data_dir, "api_requests"))


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed requests by cause, based on the error message prefix."""
    return requests.error_causes(load(spark, data_dir, "api_requests"))


def serving_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instance's releases, rollbacks and periods with no model loaded."""
    return requests.serving_history(load(spark, data_dir, "api_requests"))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each instance's daily uptime against the 99.9% SLO."""
    return scrapes.availability(load(spark, data_dir, "metric_scrapes"))


def downtime_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the burn rate of each instance's monthly downtime budget under the 99.9% SLO."""
    return scrapes.downtime_budget(load(spark, data_dir, "metric_scrapes"))


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute request rate, error ratio and P95, handling counter resets on restart."""
    return scrapes.counter_rates(load(spark, data_dir, "metric_scrapes"))


def consumer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a consumer group's lag exceeded 1,000 messages."""
    return scrapes.lag_alerts(load(spark, data_dir, "consumer_offsets"))
