"""Batch jobs that process recorded feed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tickvol.config import DEFAULTS, Config
from tickvol.errors import JobError
from tickvol.frames import materialize
from tickvol.jobs.reports import collect_records, write_report
from tickvol.operators.features import training_set
from tickvol.operators.feed import (
    classify_messages,
    extract_invalid_messages,
    extract_ticks,
)
from tickvol.operators.profiles import target_summary
from tickvol.sources.archive import assign_unique_message_ids, scan_archive
from tickvol.sources.tables import save, save_by_day


def parse_and_quarantine_messages(feed: DataFrame, output_dir: str) -> DataFrame:
    """Parse the feed once, write ``ticks`` and ``quarantine``, and return the quarantined rows."""
    invalid_payload = when(isnotnull("reason"), col("payload")).alias("payload")
    classified = materialize(
        classify_messages(feed).select(
            "message_id", "received_at", "tick", "reason", invalid_payload
        )
    )
    save(extract_ticks(classified), output_dir, "ticks")
    quarantine = save(extract_invalid_messages(classified), output_dir, "quarantine")
    counts_by_reason = dict(quarantine.groupBy("reason").count().collect())
    write_report(feed.sparkSession, output_dir, "quarantine_counts", counts_by_reason)
    return quarantine


def replay_archive(
    spark: SparkSession,
    patterns: Sequence[str],
    output_dir: str,
    config: Config = DEFAULTS,
    allow_empty: bool = True,
) -> DataFrame:
    """Rebuild the ``features`` table from raw NDJSON files and report input and output statistics.

    If the files yield no feature rows and ``allow_empty`` is false, raises ``JobError`` and leaves
    the table unchanged.
    """
    scan = scan_archive(spark, patterns)
    lines = materialize(
        classify_messages(scan.feed).select(
            "message_id", "received_at", "tick", "reason", "file", "is_bare", "defect"
        )
    )
    bare, enveloped = (
        extract_ticks(lines.where(cond)) for cond in ("is_bare", "NOT is_bare")
    )
    features = training_set(
        enveloped.union(assign_unique_message_ids(bare)), config, "message_id"
    )
    if not allow_empty and features.isEmpty():
        raise JobError(
            f"the {extract_ticks(lines).count()} ticks in the raw files yield no features"
        )
    table = save_by_day(features, output_dir, "features")
    read_stats = lines.selectExpr(
        "count(*) AS n_lines",
        "count_if(defect = 'blank') AS n_blank",
        "count_if(defect = 'malformed') AS n_malformed",
        "count_if(defect IS NULL AND reason IS NOT NULL) AS n_rejected",
        "count(tick) AS n_ticks",
        f"{scan.n_files} - count(DISTINCT file) AS n_unreadable_or_empty_files",
    )
    report = {
        "read": collect_records(read_stats)[0],
        "written": collect_records(target_summary(table))[0],
    }
    write_report(spark, output_dir, "replay", report)
    return table
