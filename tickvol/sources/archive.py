"""Read and write the NDJSON archive of raw feed messages.

Each line is an envelope ``{"message_id", "received_at", "payload"}`` with a string payload.
Bare messages (no envelope) can also be read if they have an ingestion or event timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tickvol.errors import JobError
from tickvol.frames import with_pushdown_barrier, create_local_df, spread
from tickvol.functions.times import ISO_OPTIONS, parse_iso
from tickvol.sources import files
from tickvol.sources.tables import partition_overwrite_writer

ARCHIVE_LINE_SCHEMA = (
    "message_id bigint, received_at string, payload string, ingestion_timestamp string, "
    "timestamp string"
)
ARCHIVE_SCHEMA = (
    "message_id bigint, message_key string, channel string, received_at timestamp, "
    "ingest_day string, payload string"
)
# Maps the columns of an ingested message to their names in a feed or an envelope.
FEED_COLUMN_MAPPING = {"ingestion_timestamp": "received_at", "message": "payload"}


@dataclass(frozen=True)
class ArchiveScan:
    """Archive lines parsed into a feed DataFrame, and the number of input files.

    The feed also has ``file``, ``is_bare`` and ``defect`` (``blank``, ``malformed`` or null)
    columns. Duplicate bare lines share an ID until :func:`assign_unique_message_ids` is applied.
    """

    feed: DataFrame
    n_files: int


def write_archive(
    messages_df: DataFrame, archive_dir: str, batch_id: int | str
) -> None:
    """Archive messages partitioned by UTC day and batch. A rerun overwrites its own partitions."""
    envelopes_df = messages_df.withColumnsRenamed(FEED_COLUMN_MAPPING).withColumn(
        "batch", lit(batch_id)
    )
    partition_overwrite_writer(envelopes_df, "ingest_day", "batch").options(
        **ISO_OPTIONS
    ).json(archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the messages written by :func:`write_archive`."""
    envelopes_df = create_local_df(spark, [], ARCHIVE_SCHEMA)
    if files.exists(spark, archive_dir):
        reader = spark.read.schema(ARCHIVE_SCHEMA).options(**ISO_OPTIONS)
        envelopes_df = reader.json(archive_dir).select(*envelopes_df.columns)
    return envelopes_df.withColumnsRenamed(
        {new: old for old, new in FEED_COLUMN_MAPPING.items()}
    )


def scan_archive(spark: SparkSession, patterns: Sequence[str]) -> ArchiveScan:
    """Scan files, directories or glob patterns. A read error skips the rest of that file."""
    paths = sorted(
        {path for pattern in patterns for path in files.glob_paths(spark, pattern)}
    )
    if not paths:
        raise JobError(f"no raw files match {', '.join(patterns)}")
    raw_df = spark.read.options(ignoreCorruptFiles=True, recursiveFileLookup=True).text(
        paths
    )
    lines_df = spread(
        raw_df.select("value", xxhash64("_metadata.file_path").alias("file"))
    )
    is_envelope = isnotnull("line.message_id") & isnotnull("line.received_at")
    received_at = coalesce(
        "line.received_at", "line.ingestion_timestamp", "line.timestamp"
    )
    message = struct(
        # A bare message has no log offset, so use a content hash as its ID.
        when(is_envelope, col("line.message_id")).otherwise(xxhash64("value")),
        parse_iso(received_at),
        when(is_envelope, col("line.payload")).otherwise(col("value")),
    ).cast("struct<message_id bigint, received_at timestamp, payload string>")
    defect = when(col("value").rlike(r"^\s*\z"), "blank").otherwise("malformed")
    is_valid = isnotnull("entry.received_at")
    parsed_df = with_pushdown_barrier(
        lines_df, "line", from_json("value", ARCHIVE_LINE_SCHEMA)
    )
    feed_df = with_pushdown_barrier(parsed_df, "entry", message).select(
        "entry.message_id",
        "entry.received_at",
        when(is_valid, col("entry.payload")).alias("payload"),
        "file",
        (~is_envelope).alias("is_bare"),
        when(~is_valid, defect).alias("defect"),
    )
    return ArchiveScan(feed_df, len(raw_df.inputFiles()))


def assign_unique_message_ids(df: DataFrame) -> DataFrame:
    """Assign a distinct ``message_id`` to each duplicate row, independent of row order."""
    counts_df = df.groupBy(*df.columns).count()
    numbered_df = counts_df.withColumn("copy", explode(expr("sequence(1L, count)")))
    return numbered_df.withColumn("message_id", xxhash64("message_id", "copy")).select(
        *df.columns
    )
