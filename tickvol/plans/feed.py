"""Queries on the raw exchange feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.frames import spread
from tickvol.jobs.feed import parse_and_quarantine_messages
from tickvol.operators import feed
from tickvol.session import new_workspace_path
from tickvol.sources.tables import load


def check_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five messages with their fields, and check that the feed has at least ten."""
    return feed.sample_topic(_load_feed_messages(spark, data_dir))


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first ticker entry of each usable message into a typed tick."""
    return feed.parse_ticks(_load_feed_messages(spark, data_dir))


def parse_all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every ticker entry so that no quotes are lost from snapshots or batched messages."""
    return feed.parse_all_tickers(_load_feed_messages(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages with their quarantine reason and raw payload for inspection."""
    return parse_and_quarantine_messages(
        _load_feed_messages(spark, data_dir), new_workspace_path(spark, "quarantine")
    )


def _load_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "feed_messages"))
