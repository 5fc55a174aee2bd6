"""Classify exchange feed messages and parse them into ticks.

A feed has ``message_id``, ``received_at`` and the raw ``payload``. Except for
:func:`sample_topic`, all functions are row-wise and support batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    json_object_keys,
    lit,
    nullif,
    regexp_extract,
    replace,
    row_number,
    struct,
    when,
)

from tickvol.frames import with_pushdown_barrier
from tickvol.functions.numeric import parse_number
from tickvol.functions.times import format_iso, parse_iso, utc_day
from tickvol.operators.payloads import (
    json_integer,
    json_string,
    duplicate_keys_allowed,
    with_json_object,
)
from tickvol.operators.running import global_window
from tickvol.schemas import (
    ROUTED_MESSAGE_SCHEMA,
    TICK_NUMERIC_COLUMNS,
    TICKER_MESSAGE_SCHEMA,
)

# Matches connection control messages by their top-level channel or type.
_IS_CONTROL_SQL = """(
    message.channel = 'heartbeats' OR message.type IN ('heartbeat', 'subscriptions', 'error')
) IS TRUE"""


def classify_messages(feed: DataFrame) -> DataFrame:
    """Add ``tick`` for valid messages, a rejection ``reason`` for invalid ones, and ``is_control``.

    Only a message's first ticker entry is used. Tick and reason are both null for other channels.
    """
    entries = "flatten(array_compact(message.events.tickers))"
    first_entry = f"get(filter({entries}, entry -> entry['type'] = 'ticker'), 0)"
    messages = _with_header(feed).selectExpr(
        "*",
        "message IS NOT NULL AS is_object",
        "message.channel",
        f"{_IS_CONTROL_SQL} AS is_control",
        f"if(message.channel = 'ticker', {first_entry}, NULL) AS entry",
    )
    reason = f"""
        CASE WHEN NOT is_object THEN if(payload RLIKE r'\\S', 'bad_json', 'blank')
             WHEN tick IS NULL THEN if(channel = 'ticker' AND NOT is_control, 'no_ticker', NULL)
             WHEN tick.ts IS NULL THEN 'bad_timestamp'
             WHEN NOT ({_has_all_numbers("tick")}) THEN 'bad_number' END
    """
    tick = when(isnotnull("entry"), struct("ts", *_entry_fields(), "sequence_num"))
    return (
        with_pushdown_barrier(messages, "tick", tick)
        .withColumn("reason", expr(reason))
        .selectExpr(
            *feed.columns,
            "if(reason IS NULL, tick, NULL) AS tick",
            "reason",
            "is_control",
        )
    )


def extract_ticks(classified: DataFrame) -> DataFrame:
    """Extract ticks from classified messages, keeping ``message_id`` and ``received_at``."""
    return classified.where("tick IS NOT NULL").select(
        "message_id", "tick.*", "received_at"
    )


def extract_invalid_messages(classified: DataFrame) -> DataFrame:
    """Return messages classified as invalid, with their rejection reason and raw payload."""
    invalid = classified.where("reason IS NOT NULL")
    return invalid.select("message_id", "received_at", "reason", "payload")


def parse_ticks(feed: DataFrame) -> DataFrame:
    """Parse the first ticker entry of each valid message into a typed tick."""
    return extract_ticks(classify_messages(feed)).drop("received_at")


def parse_all_tickers(feed: DataFrame) -> DataFrame:
    """Explode messages into one tick per valid ticker entry, with its position in the message."""
    events = "if(message.channel = 'ticker' AND ts IS NOT NULL, message.events.tickers, NULL)"
    header_columns = ("message_id", "ts", "sequence_num")
    entries = (
        _with_header(feed)
        .selectExpr(*header_columns, f"posexplode({events}) AS (event_no, entries)")
        .selectExpr(
            *header_columns, "event_no", "posexplode(entries) AS (ticker_no, entry)"
        )
        .where("entry['type'] = 'ticker'")
    )
    return (
        with_pushdown_barrier(entries, "quote", struct(*_entry_fields()))
        .where(_has_all_numbers("quote"))
        .select("message_id", "event_no", "ticker_no", "ts", "quote.*", "sequence_num")
    )


def stamp_messages(feed: DataFrame) -> DataFrame:
    """Add ``message_key`` and insert the ingestion timestamp into the JSON ``message``.

    ``skipped_as`` is ``control`` or ``unreadable`` for messages that should be dropped.
    """
    skipped_as = (
        f"if(message IS NULL, 'unreadable', if({_IS_CONTROL_SQL}, 'control', NULL))"
    )
    routing = struct(
        _message_key().alias("message_key"),
        "message.channel",
        col("received_at").alias("ingestion_timestamp"),
        replace(utc_day("received_at"), lit("-")).alias("ingest_day"),
        _stamped_payload().alias("message"),
        expr(skipped_as).alias("skipped_as"),
    )
    parsed = with_json_object(feed, "payload", "message", ROUTED_MESSAGE_SCHEMA)
    with duplicate_keys_allowed(feed):
        return with_pushdown_barrier(parsed, "routing", routing).select(
            "message_id", "routing.*"
        )


def filter_market_messages(stamped: DataFrame) -> DataFrame:
    """Keep only the market data messages from the output of :func:`stamp_messages`."""
    return stamped.where("skipped_as IS NULL").drop("skipped_as")


def sample_topic(
    feed: DataFrame, min_messages: int = 10, n_samples: int = 5
) -> DataFrame:
    """Return the first ``n_samples`` messages with their field names and topic-wide counts."""

    def parse_payloads(messages: DataFrame) -> DataFrame:
        return with_json_object(messages, "payload", "message", "timestamp variant")

    n_messages, n_objects = (
        parse_payloads(feed).agg(count("*"), count("message")).first()
    )
    field_names = array_sort(array_distinct(json_object_keys("payload")))
    return parse_payloads(feed.orderBy("message_id").limit(n_samples)).select(
        row_number()
        .over(global_window("message_id").orderBy("message_id"))
        .alias("sample_no"),
        "message_id",
        "received_at",
        when(isnotnull("message"), array_join(field_names, ",")).alias("field_names"),
        json_string("message.timestamp").alias("message_timestamp"),
        lit(n_messages).cast("bigint").alias("total_messages"),
        lit(n_objects).cast("bigint").alias("object_messages"),
        lit(n_messages >= min_messages).alias("ok"),
    )


def _with_header(feed: DataFrame) -> DataFrame:
    """Parse the payload into ``message`` and add its ``sequence_num`` and ``ts``.

    ``ts`` is the event time. It falls back to ``received_at`` if the message timestamp is missing
    or empty, and is null if the timestamp cannot be parsed.
    """
    raw_ts = expr("string(message.timestamp)")
    ts = when(raw_ts != "", parse_iso(col("stated_time"))).otherwise(col("received_at"))
    return (
        with_json_object(feed, "payload", "message", TICKER_MESSAGE_SCHEMA)
        .withColumn("stated_time", json_string("message.timestamp"))
        .withColumn("ts", ts)
        .withColumn(
            "sequence_num", coalesce(json_integer("message.sequence_num"), lit(0))
        )
    )


def _entry_fields() -> list[Column]:
    """Extract the product ID and numeric fields (0 if missing, null if invalid) from ``entry``."""

    def parse_field(name: str) -> Column:
        value_sql = f"coalesce(entry['{name}'], if(map_contains_key(entry, '{name}'), NULL, '0'))"
        return parse_number(expr(value_sql)).alias(name)

    return [
        expr("coalesce(entry['product_id'], '') AS product_id"),
        *map(parse_field, TICK_NUMERIC_COLUMNS),
    ]


def _has_all_numbers(struct_column: str) -> str:
    return " AND ".join(
        f"{struct_column}.{name} IS NOT NULL" for name in TICK_NUMERIC_COLUMNS
    )


def _message_key() -> Column:
    key_paths = (
        "message.product_id",
        "get(message.product_ids, 0)",
        "get(get(message.events, 0).tickers, 0).product_id",
    )
    candidates = (nullif(json_string(path), lit("")) for path in key_paths)
    return coalesce(*candidates, lit("unknown"))


def _stamped_payload() -> Column:
    """Return the payload as a single line with ``ingestion_timestamp`` appended.

    The payload is edited as a string to preserve the formatting of its values. It is only parsed
    and reserialized when an existing ingestion timestamp has to be removed.
    """
    fields = "try_variant_get(try_parse_json(payload), '$', 'map<string, variant>')"
    filtered_json = (
        f"to_json(map_filter({fields}, (name, _) -> name != 'ingestion_timestamp'))"
    )
    base_payload = f"if(message.ingestion_timestamp IS NULL, payload, coalesce({filtered_json}, payload))"
    line = replace(replace(expr(base_payload), lit("\n")), lit("\r"))
    json_prefix = regexp_extract(line, r"(?s)\{.*(?=\})", 0)
    comma = when(line.rlike(r"^\s*\{\s*\}"), "").otherwise(",")
    timestamp_suffix = (
        lit('"ingestion_timestamp":"'),
        format_iso("received_at"),
        lit('"}'),
    )
    return concat(json_prefix, comma, *timestamp_suffix)
