"""Tests for raw archives, legacy feature files and topics. The corrupt files are synthetic."""

import json
import math
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests import brute_force
from tests.builders import to_feed_messages, at, random_ticks, tick
from tests.comparison import assert_same_rows
from tickvol.errors import JobError
from tickvol.frames import create_local_df
from tickvol.jobs.feed import replay_archive
from tickvol.sources.feature_files import import_feature_files
from tickvol.sources.files import resolve_task_dir
from tickvol.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic

KAFKA_ROW_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key binary, value binary"
)


def make_envelope(message_id, received_at, payload) -> str:
    fields = {
        "message_id": message_id,
        "received_at": received_at.isoformat(),
        "payload": payload,
    }
    return json.dumps(fields) + "\n"


def test_replay_reads_multiple_files_and_counts_skipped_input(spark, tmp_path, output):
    ticks = random_ticks(seed=4)
    lines = [make_envelope(*message) for message in to_feed_messages(ticks)]
    (tmp_path / "more").mkdir()
    (tmp_path / "a.ndjson").write_text("".join(lines[::2]) + "\n \n" + lines[0][:30])
    (tmp_path / "more" / "b.ndjson").write_text("".join(reversed(lines[1::2])))
    (tmp_path / "more" / "c.ndjson.gz").write_bytes(b"not compressed")
    patterns = [
        f"{tmp_path}/*.ndjson",
        f"{tmp_path}/a.*",
        f"{tmp_path}/more",
        f"{tmp_path}/gone",
    ]

    valid = brute_force.filter_parseable_ticks(ticks)
    for _ in range(2):
        assert_same_rows(
            replay_archive(spark, patterns, output), brute_force.training_rows(valid)
        )
    assert json.loads(Path(output, "replay.json").read_text())["read"] == {
        "n_lines": 403,
        "n_blank": 2,
        "n_malformed": 1,
        "n_rejected": 400 - len(valid),
        "n_ticks": len(valid),
        "n_unreadable_or_empty_files": 1,
    }


@pytest.mark.parametrize("stamp", ["ingestion_timestamp", "unknown_field"])
def test_replay_reads_messages_without_envelope(spark, tmp_path, output, stamp):
    ticks = [tick(i, i, 100.0 + i % 3) for i in range(9)]
    messages = (
        json.loads(text) | {stamp: received_at.isoformat()}
        for _, received_at, text in to_feed_messages(ticks)
    )
    (tmp_path / "raw.ndjson").write_text("\n".join(map(json.dumps, messages)))
    features = replay_archive(spark, [f"{tmp_path}/raw.ndjson"], output).drop(
        "message_id"
    )
    assert_same_rows(features, [row[1:] for row in brute_force.training_rows(ticks)])


def test_import_merges_feature_files_with_different_schemas(spark, tmp_path, output):
    nanos = round(at(1).timestamp()) * 10**9 + 1999
    files = {
        "nanos": {
            "timestamp": pa.array([nanos], pa.timestamp("ns", "UTC")),
            "midprice": [1.0],
        },
        "naive": {"ts": pa.array([nanos // 1000], pa.timestamp("us")), "midprice": [2]},
        "text 100%": {
            "ts": ["2026-03-08T01:00:01.0000019+01:00"],
            "midprice": [math.nan],
        },
        "plain": {"ts": [at(1.000001)], "row_id": [7], "unknown": ["x"]},
    }
    (tmp_path / "old").mkdir()
    for name, columns in files.items():
        arrow_table = pa.table({**columns, "product_id": [name]})
        parquet.write_table(arrow_table, tmp_path / "old" / f"{name}.parquet")

    imported = import_feature_files(spark, [f"{tmp_path}/old"], output)
    assert_same_rows(
        imported.select("ts", "product_id", "midprice", "future_volatility"),
        [
            (at(1.000001), name, mid, None)
            for name, mid in zip(files, [1.0, 2.0, None, None])
        ],
    )
    with pytest.raises(JobError, match="its own input"):
        import_feature_files(spark, [output], output)
    assert imported.select("row_id").dropna().distinct().count() == 4


def test_missing_input_raises_job_error(spark, tmp_path, output):
    with pytest.raises(JobError, match="no raw files"):
        replay_archive(spark, [f"{tmp_path}/*.ndjson"], output)
    with pytest.raises(JobError, match="no Parquet files"):
        import_feature_files(spark, [str(tmp_path)], output)


def test_open_topic_parses_kafka_uris_and_folder_paths(spark):
    assert open_topic(spark, "kafka://a:1,b:2/raw") == KafkaTopic(
        spark, "a:1,b:2", "raw"
    )
    latest_offset_topic = open_topic(spark, "kafka://a:1/raw?startingOffsets=latest")
    assert latest_offset_topic == KafkaTopic(
        spark, "a:1", "raw", {"startingOffsets": "latest"}
    )
    assert open_topic(spark, "topics/raw") == FolderTopic(spark, "topics/raw")


def test_duplicate_raw_lines_get_distinct_ids_regardless_of_file_order(spark, tmp_path):
    lines = [
        text
        for *_, text in to_feed_messages(tick(n, n, 100.0 + n % 3) for n in range(6))
    ]
    lines += [lines[4]] * 2
    results = []
    for name, split_index, ordered in [("a", 5, lines), ("b", 1, lines[::-1])]:
        (tmp_path / f"{name}1.ndjson").write_text("\n".join(ordered[:split_index]))
        (tmp_path / f"{name}2.ndjson").write_text("\n".join(ordered[split_index:]))
        results.append(
            replay_archive(spark, [f"{tmp_path}/{name}?.ndjson"], f"{tmp_path}/{name}")
        )
    assert len({row.message_id for row in results[0].collect()}) == 6
    assert_same_rows(*results)


def test_from_kafka_preserves_ingestion_timestamp(spark):
    timestamps = [at(1.5).isoformat(), "unreadable", None]
    values = [json.dumps({"ingestion_timestamp": ts}).encode() for ts in timestamps] + [
        None
    ]
    df = create_local_df(
        spark, [(0, 0, at(90), None, value) for value in values], KAFKA_ROW_SCHEMA
    )
    assert_same_rows(
        from_kafka(df).select("received_at"), [(at(1.5),), *[(at(90),)] * 3]
    )


def test_resolve_task_dir_rejects_unshared_local_directory(tmp_path):
    assert resolve_task_dir(f"file:{tmp_path}")[1] == str(tmp_path)
    with pytest.raises(JobError, match="not shared"):
        resolve_task_dir(f"file:{tmp_path}/on-another-machine")


def test_kafka_message_ids_are_unique_and_ordered_by_offset(spark):
    rows = [
        (partition, offset, at(0), b"A", b"{}")
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    assert_same_rows(
        from_kafka(create_local_df(spark, rows, KAFKA_ROW_SCHEMA)),
        [(message_id, at(0), "A", "{}") for message_id in (0, 1, 65536, 65537)],
    )


def test_kafka_connector_receives_servers_topic_and_options(spark, monkeypatch):
    calls = []

    def fake_load(_, **options):
        calls.append(options)
        return create_local_df(spark, [], KAFKA_ROW_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: calls.append(options)
    )
    topic = open_topic(spark, "kafka://a:1/raw?startingOffsets=latest")
    topic.stream(max_bytes=1 << 20)
    topic.publish(topic.read(), 0)
    stream_options, read_options, write_options = calls
    assert {call["kafka.bootstrap.servers"] for call in calls} == {"a:1"}
    assert (stream_options["subscribe"], stream_options["startingOffsets"]) == (
        "raw",
        "latest",
    )
    assert stream_options["maxOffsetsPerTrigger"] == 2048
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "raw",
        "earliest",
    )
    assert (write_options["topic"], write_options["kafka.acks"]) == ("raw", "all")
