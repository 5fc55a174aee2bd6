"""File-backed and Kafka topics, and JSON serialization for their messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
)

from tickvol.config import KAFKA_PREFIX
from tickvol.frames import with_pushdown_barrier
from tickvol.functions.times import ISO_OPTIONS, instant, parse_iso
from tickvol.schemas import (
    FEATURE_MESSAGE_SCHEMA,
    FEATURE_NUMERIC_COLUMNS,
    FEATURES,
    PREDICTION_MESSAGE_SCHEMA,
)
from tickvol.sources import files
from tickvol.sources.tables import BatchLog, read_parquet_stream

# This is the feed message schema plus a key, so the feed operators can read any topic.
RECORD_SCHEMA = (
    "message_id bigint, received_at timestamp, message_key string, payload string"
)
_JSON_OPTIONS = {**ISO_OPTIONS, "ignoreNullFields": "false"}
_LATEST_OFFSETS_SUFFIX = "?startingOffsets=latest"
# Typical message size, used to convert a byte limit to Kafka's per-batch message limit.
_MESSAGE_BYTES = 512


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published exactly once."""

    spark: SparkSession
    path: str
    from_latest: bool = False

    def read(self) -> DataFrame:
        """Read all records from the start of the topic."""
        return BatchLog(self.spark, self.path, RECORD_SCHEMA).read()

    def stream(
        self, max_bytes: int | None = None, progress_dir: str | None = None
    ) -> DataFrame:
        """Stream the records in micro-batches of up to ``max_bytes``.

        With ``from_latest``, existing files are skipped. The start position is persisted in the
        consumer's ``progress_dir``, so a restart does not miss records published since then.
        """
        records = read_parquet_stream(self.spark, self.path, RECORD_SCHEMA, max_bytes)
        if not self.from_latest:
            return records
        start_position = progress_dir and files.read_json(
            self.spark, f"{progress_dir}/start.json"
        )
        if not start_position:
            start_position = {"after": files.get_last_modified(self.spark, self.path)}
            if progress_dir:
                files.write_json(
                    self.spark, f"{progress_dir}/start.json", start_position
                )
        return records.where(
            col("_metadata.file_modification_time") > instant(start_position["after"])
        )

    def publish(self, records: DataFrame, batch_id: int | str) -> bool:
        """Publish the batch unless it is already committed, and return whether it was written."""
        batch_log = BatchLog(self.spark, self.path, RECORD_SCHEMA)
        if is_new := not batch_log.holds(batch_id):
            batch_log.append(records, batch_id)
        return is_new


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. A retried batch may be published twice.

    ``options``, such as ``startingOffsets`` or ``maxOffsetsPerTrigger``, configure the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all records from the earliest offset."""
        options = self._reader_options() | {"startingOffsets": "earliest"}
        return from_kafka(self.spark.read.load(format="kafka", **options))

    def stream(
        self, max_bytes: int | None = None, progress_dir: str | None = None
    ) -> DataFrame:
        """Stream the records, starting from the earliest offset by default.

        Micro-batches are limited to roughly ``max_bytes``. ``progress_dir`` is unused because the
        connector checkpoints its own starting offsets.
        """
        rate_limit = (
            {"maxOffsetsPerTrigger": -(-max_bytes // _MESSAGE_BYTES)}
            if max_bytes
            else {}
        )
        options = rate_limit | self._reader_options()
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, records: DataFrame, batch_id: int | str) -> bool:
        """Publish the records and return ``True``, since batches are never skipped."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        kafka_df = records.selectExpr("message_key AS key", "payload AS value")
        kafka_df.write.save(format="kafka", **{**options, **self.options})
        return True

    def _reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from a ``kafka://host:port/name?option=value`` URI or a directory path.

    Directory paths also support one Kafka option: ``?startingOffsets=latest``.
    """
    if not uri.startswith(KAFKA_PREFIX):
        topic_dir = uri.removesuffix(_LATEST_OFFSETS_SUFFIX)
        return FolderTopic(spark, topic_dir, from_latest=topic_dir != uri)
    parts = urlsplit(uri)
    return KafkaTopic(
        spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, with ``(offset << 16) + partition`` as the id.

    ``received_at`` uses the message's ``ingestion_timestamp`` when present, so latency in upstream
    jobs does not cause the message to be treated as late.
    """
    ingestion_ts = get_json_object(col("value").cast("string"), "$.ingestion_timestamp")
    return kafka_df.withColumn("stamp", ingestion_ts).select(
        (shiftleft("offset", 16) + col("partition")).alias("message_id"),
        coalesce(parse_iso(col("stamp")), "timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def feature_records(features: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Serialize feature rows to JSON messages keyed by product."""
    return _encode_records(
        features,
        id_column,
        col("product_id"),
        _build_feature_struct(features, id_column),
    )


def decode_features(records: DataFrame) -> DataFrame:
    """Parse feature messages. ``is_readable`` is false for those that do not match the schema."""
    schema = f"{FEATURE_MESSAGE_SCHEMA}, _corrupt_record string"
    return with_pushdown_barrier(
        records, "message", from_json("payload", schema)
    ).select(
        coalesce("message.row_id", "message_id").alias("row_id"),
        parse_iso(col("message.timestamp")).alias("ts"),
        "message.product_id",
        *(f"message.{name}" for name in FEATURE_NUMERIC_COLUMNS),
        (isnotnull("message") & isnull("message._corrupt_record")).alias("is_readable"),
    )


def encode_predictions(
    scored_df: DataFrame, model_type: str, id_column: str = "row_id"
) -> DataFrame:
    """Serialize scored rows to unkeyed JSON messages with the input features nested inside."""
    envelope = struct(
        current_timestamp().alias("timestamp"),
        col("ts").alias("feature_timestamp"),
        "product_id",
        "prediction",
        col("probability").alias("score"),
        "probability",
        lit(model_type).alias("model_type"),
        _build_feature_struct(scored_df, id_column).alias("features"),
    )
    return _encode_records(scored_df, id_column, lit(None).cast("string"), envelope)


def decode_predictions(records: DataFrame) -> DataFrame:
    """Parse prediction messages, including the ``row_id`` and ``feature_ts`` of the scored row."""
    return records.select(
        from_json("payload", PREDICTION_MESSAGE_SCHEMA).alias("message")
    ).select(
        "message.features.row_id",
        parse_iso(col("message.feature_timestamp")).alias("feature_ts"),
        *(
            f"message.{name}"
            for name in ("product_id", "prediction", "score", "probability")
        ),
        "message.model_type",
        "message.features",
    )


def to_prediction_log(records: DataFrame) -> DataFrame:
    """Convert prediction messages to prediction log rows, keyed by message id.

    A malformed message keeps its id and has nulls in all other columns.
    """
    return records.withColumn(
        "message", from_json("payload", PREDICTION_MESSAGE_SCHEMA)
    ).select(
        col("message_id").alias("prediction_id"),
        parse_iso(col("message.timestamp")).alias("ts"),
        parse_iso(col("message.feature_timestamp")).alias("feature_ts"),
        *(
            f"message.{name}"
            for name in ("product_id", "prediction", "score", "probability")
        ),
        "message.model_type",
        when(
            isnotnull("message.features"),
            struct(*(col(f"message.features.{name}").alias(name) for name in FEATURES)),
        ).alias("features"),
    )


def _build_feature_struct(features: DataFrame, id_column: str) -> Column:
    return struct(
        col(id_column).alias("row_id"),
        col("ts").alias("timestamp"),
        "product_id",
        *(name for name in FEATURE_NUMERIC_COLUMNS if name in features.columns),
    )


def _encode_records(
    df: DataFrame, id_column: str, key: Column, message: Column
) -> DataFrame:
    return df.select(
        col(id_column).alias("message_id"),
        current_timestamp().alias("received_at"),
        key.alias("message_key"),
        to_json(message, _JSON_OPTIONS).alias("payload"),
    )
