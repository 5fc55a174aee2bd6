"""Tests for feed message parsing. The malformed payloads are synthetic."""

import json
from contextlib import suppress
from datetime import UTC

import pytest

from tests.builders import at, payload, table, ticker
from tests.comparison import assert_same_rows, physical_plan, to_rows
from tickvol.operators import feed
from tickvol.sources.tables import load

RECEIVED_AT = at(100)


def make_messages_df(spark, payloads):
    return table(
        spark,
        "feed_messages",
        [(i, RECEIVED_AT, text) for i, text in enumerate(payloads)],
    )


def assert_parsed(spark, column, cases):
    """Classify each ``(payload, expected)`` case and assert ``column`` has the expected value."""
    classified = feed.classify_messages(
        make_messages_df(spark, [text for text, _ in cases])
    )
    expected = [(i, *case) for i, case in enumerate(cases)]
    assert_same_rows(classified.select("message_id", "payload", column), expected)


def test_assigns_rejection_reasons(spark):
    payloads_by_reason = {
        "blank": [None, "", " \t\r\n"],
        "bad_json": [
            *(
                "\u00a0",
                "17",
                "null",
                "[{}]",
                '"{}"',
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 1,}',
            ),
            *(
                payload()[:-1],
                payload() + "x",
                payload() + "]",
                payload() + ",1",
                payload() * 2,
            ),
            *(
                "{}, {}",
                '{}, {"_seal": 0}]}',
                '{"skipped": [1, }',
                '{"skipped": "\\x"}',
            ),
        ],
        "no_ticker": [
            *(
                payload(events=events)
                for events in (..., None, {}, [], [1, None, {"tickers": 2}])
            ),
            payload(ticker(type="Ticker"), 5, None),
        ],
        "bad_timestamp": [
            payload(timestamp="noon"),
            payload(ticker(price="x"), timestamp=[]),
        ],
        "bad_number": [payload(ticker(best_ask=None), ticker())],
        None: [
            *("{}", f"\n {payload()} \n", payload(type="heartbeat", events=...)),
            *(
                payload(ticker(price="x"), channel=channel)
                for channel in ("Ticker", ..., 1)
            ),
            payload(ticker(), ticker(price="x")),
        ],
    }
    cases = [
        (text, reason) for reason, texts in payloads_by_reason.items() for text in texts
    ]
    assert_parsed(spark, "reason", cases)


def test_parses_timestamps(spark):
    timestamps = [
        ("2026-03-08T00:00:01.123456999Z", at(1.123456)),
        ("2026-03-08T05:30:01+05:30", at(1)),
        ("2026-03-07T23:00:01-0100", at(1)),
        ("2026-03-08T02:30:00", at(9000)),
        ("2026-03-08 00:01Z", at(60)),
        ("20260308T000001,5Z", at(1.5)),
        ("2026-03-08", at(0)),
        *((missing, RECEIVED_AT) for missing in (..., None, "")),
        *(
            (bad, None)
            for bad in ("2026-02-30T00:00:00Z", "2026", "now", " ", 20260308, True)
        ),
    ]
    assert_parsed(
        spark, "tick.ts", [(payload(timestamp=text), ts) for text, ts in timestamps]
    )


def test_parses_numbers(spark):
    prices = [
        (" +1.5 ", 1.5),
        ("-.5e1", -5.0),
        ("2.", 2.0),
        (3, 3.0),
        (0.1, 0.1),
        (..., 0.0),
    ]
    prices += [
        (bad, None)
        for bad in (None, "", "1d", "0x1p3", "NaN", "1e999", "1,5", True, [1])
    ]
    assert_parsed(
        spark, "tick.price", [(payload(ticker(price=p)), value) for p, value in prices]
    )


def test_sequence_num_accepts_only_json_integers(spark):
    numbers = [
        (-4, -4),
        (2**40, 2**40),
        *((bad, 0) for bad in (..., None, "4", 4.0, True)),
    ]
    cases = [(payload(sequence_num=raw), expected) for raw, expected in numbers]
    assert_parsed(spark, "tick.sequence_num", cases)


def test_duplicate_json_keys_use_last_value(spark):
    valid = payload()
    with_invalid_entry = payload(5, ticker())
    cases = [
        (text[:-1] + ', "sequence_num": 8}', 8) for text in (valid, with_invalid_entry)
    ]
    assert_parsed(spark, "tick.sequence_num", cases)


def test_parse_all_tickers_preserves_array_positions(spark):
    events = [None, {"tickers": [3, ticker(price="x"), ticker(product_id=None)]}, {}]
    events.append({"tickers": [ticker(), ticker()]})
    entries = feed.parse_all_tickers(make_messages_df(spark, [payload(events=events)]))
    positions = entries.select("event_no", "ticker_no", "product_id")
    assert_same_rows(positions, [(1, 2, ""), (3, 0, "A"), (3, 1, "A")])


def test_market_messages_get_key_and_ingestion_timestamp_and_preserve_fields(spark):
    extras = {"remark": 'Δ "x"\n', "nested": {"a": [None, 1.5e-7, 2**70]}, "gone": None}
    key_by_payload = {
        payload(product_id="top", product_ids=["list"], **extras): "top",
        payload(product_id="", product_ids=["list", "other"]): "list",
        payload(product_id=5, product_ids=[], ingestion_timestamp="stale"): "A",
        payload(ticker(product_id=""), ticker()): "unknown",
        "{\n}": "unknown",
    }
    dropped = [None, "[]", payload(channel="heartbeats"), payload(type="subscriptions")]
    enriched_df = feed.stamp_messages(
        make_messages_df(spark, [*key_by_payload, *dropped])
    )
    market_rows = feed.filter_market_messages(enriched_df).sort("message_id").collect()
    assert [row.message_key for row in market_rows] == list(key_by_payload.values())
    for row, text in zip(market_rows, key_by_payload):
        metadata = {"ingestion_timestamp": "2026-03-08T00:01:40.000000+00:00"}
        assert json.loads(row.message) == json.loads(text) | metadata
        assert "\n" not in row.message
        assert row.ingest_day == "20260308"


def test_sample_feed_enrichment_matches_python_reference(spark, sample_dir):
    messages_df = load(spark, sample_dir, "feed_messages")
    expected = {}
    for message_id, received_at, text in to_rows(messages_df):
        with suppress(TypeError, ValueError):
            ingestion_ts = received_at.astimezone(UTC).isoformat(
                timespec="microseconds"
            )
            message = json.loads(text) | {"ingestion_timestamp": ingestion_ts}
            is_control = message.get("type") in ("heartbeat", "subscriptions", "error")
            if not is_control and message.get("channel") != "heartbeats":
                expected[message_id] = message
    market_rows = feed.filter_market_messages(
        feed.stamp_messages(messages_df)
    ).collect()
    assert {row.message_id: json.loads(row.message) for row in market_rows} == expected


@pytest.mark.parametrize("parse", [feed.parse_ticks, feed.parse_all_tickers])
def test_payload_is_parsed_once_without_shuffle(spark, sample_dir, parse):
    plan = physical_plan(
        parse(spark.read.parquet(f"{sample_dir}/feed_messages.parquet"))
    )
    assert plan.count("from_json") == plan.count("parseJson") == 1
    assert "Exchange" not in plan
