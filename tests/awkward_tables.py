"""Small test versions of all tables, covering many edge cases. All data is synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import SparkSession

from tests import builders
from tests.builders import INVALID_NUMBERS, at, payload, ticker
from tickvol.operators.requests import LATENCY_BOUNDS
from tickvol.operators.runs import COMPARED_METRICS, REPORTED_COUNTS

TREES = [
    (0, 0, 4, 5e-5, 7, 3, None),
    (0, 7, None, None, None, None, -1.0),
    (0, 3, 2, 1.0, 1, 2, None),
    (0, 1, None, None, None, None, 0.25),
    (0, 2, None, None, None, None, 2.0),
    (5, 0, None, None, None, None, 0.25),
]
MODELS = [
    ("baseline", 1e-3, None, 4e-5, 2e-5, 7e-5, None, None, None, None, None),
    (
        "logistic",
        1e-3,
        0.4,
        None,
        None,
        None,
        -4.0,
        [9, 80, 1, 0.1, 4e4, 0, -1],
        None,
        None,
        None,
    ),
    ("boosted", 0.0, 0.6, None, None, None, -0.5, None, TREES, None, None),
    ("boosted_calibrated", 1e-3, None, None, None, None, -0.5, None, TREES, -5.0, 4.0),
]


def write_tables(spark: SparkSession, output_dir: Path, tables: dict[str, list]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        parquet.write_table(
            builders.table(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    ticks = builders.random_ticks(seed)
    run_ids = [f"{rng.getrandbits(128):032x}" for _ in range(45)]

    def with_duplicates(rows: Iterator[tuple]) -> list[tuple]:
        duplicated = [row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 3]))]
        return rng.sample(duplicated, len(duplicated))

    return {
        "feed_messages": builders.to_feed_messages(ticks) + list(_edge_case_messages()),
        "ticks": ticks,
        "feature_rows": builders.random_feature_rows(seed, 401, faults=0.05),
        "prediction_log": with_duplicates(_predictions(rng, ticks)),
        "holdout_scores": with_duplicates(_scores(rng)),
        "model_artifacts": MODELS,
        "api_requests": with_duplicates(_generate_requests(rng)),
        "metric_scrapes": with_duplicates(_generate_scrapes(rng)),
        "consumer_offsets": with_duplicates(_generate_offsets(rng)),
        "model_runs": list(_generate_runs(rng, run_ids[:-3])),
        "run_attributes": list(_generate_run_attributes(rng, run_ids)),
        "run_metrics": with_duplicates(_generate_run_metrics(rng, run_ids)),
    }


def _edge_case_messages() -> Iterator[tuple]:
    texts = [
        *(
            None,
            " \t",
            "[]",
            "{}",
            payload()[:-9],
            payload(type="error"),
            '{"type":"heartbeat"}',
        ),
        *(
            payload(channel="heartbeats"),
            payload(events=...),
            payload(timestamp="soon"),
        ),
        payload(
            ticker(type="auction"),
            ticker(price=None),
            ticker(product_id=..., price=...),
        ),
        payload(ticker(), ticker(), timestamp="", sequence_num="3"),
    ]
    return (
        (message_id, at(message_id * 30), text) for message_id, text in enumerate(texts)
    )


def _predictions(rng: random.Random, ticks: list[builders.Tick]) -> Iterator[tuple]:
    for prediction_id, tick in enumerate(rng.choices(ticks, k=150)):
        feature_ts = tick.ts - timedelta(seconds=rng.choice([0, 0, 0, 60, 0.25, 5000]))
        ts = feature_ts + timedelta(
            seconds=rng.choice([0, 0.5, 0.5, 2, 30, 60, 61, -1])
        )
        features = [
            rng.choice([rng.uniform(0, 2e-4), rng.random()] * 20 + [*INVALID_NUMBERS])
            for _ in range(7)
        ]
        score = rng.choice([0.0, 0.5, 1.0, rng.random(), rng.random(), math.nan])
        yield (
            *(prediction_id, ts, rng.choice([feature_ts] * 15 + [None])),
            rng.choice([tick.product_id] * 15 + ["unknown"]),
            *(rng.choice([0, 1, 1, 2]), score, score),
            rng.choice(["boosted", "logistic", "logistic", "retired"]),
            rng.choice([tuple(features)] * 9 + [None]),
        )


def _scores(rng: random.Random) -> Iterator[tuple]:
    labels = {
        "Plain": {"train": [0, 0, 1], "val": [0, 1, 2], "test": [0, 1]},
        "quiet val": {"train": [0, 1], "val": [0], "test": [0, -1, 1]},
        "loud val": {"train": [0, 1], "val": [1], "test": [1]},
        "silent": {"train": [0], "test": [0], "Test": [0, 1]},
        "untrained": {"test": [0, 1]},
    }
    for model, splits in labels.items():
        for split, choices in splits.items():
            for sample_id in range(rng.randint(15, 40)):
                score = rng.choice(
                    [0.0, 0.5, 1.0, rng.choice(INVALID_NUMBERS), *[rng.random()] * 4]
                )
                yield sample_id, model, split, rng.choice(choices), score
    yield 0, "logistic", "test", 1, math.nan


def _generate_requests(rng: random.Random) -> Iterator[tuple]:
    valid = {"ret_mean": -0.05, "ret_std": 6e-5, "n": 60.0}
    body_rows = [
        valid,
        valid,
        valid | {"n": "-3", "ret_mean": 0},
        valid | {"n": 90, "extra": [1]},
    ] * 3
    body_rows += [valid | {"n": 1.5}, valid | {"ret_std": None}, {"N": 1}, 4]
    for request_id in range(500):
        minute = rng.choice([*range(-25, 12), 18, 40])
        is_slow = -16 <= minute <= 2 or minute == 18
        latencies = (
            [0.8, 1.0, 1.5, 9.0]
            if is_slow
            else [*LATENCY_BOUNDS[:5], 0.0, rng.random() / 3]
        )
        latency = (
            None
            if minute == 40
            else rng.choice(latencies * 9 + [*INVALID_NUMBERS, -1.0])
        )
        status = (
            "503"
            if minute == 40
            else rng.choice(["200"] * 50 + ["422", "500", None, "none"])
        )
        body = json.dumps({"rows": rng.choices(body_rows, k=rng.randrange(4))})
        yield (
            *(
                request_id,
                at(60 * minute + rng.choice([0, 30, 59.999999])),
                rng.choice("xyz"),
            ),
            *(latency, status, rng.choice([None, None, "Timeout", "none"])),
            rng.choice([None] * 9 + ["", ":", "Slow: a: b", "slow ", "Slow", "é: ß"]),
            rng.choice(["boosted", "logistic", "Logistic", None]),
            rng.choice(["v1", "v2", None]),
            *(
                rng.choice(["local", None]),
                rng.choice([body] * 9 + [None, body[:-1], "[]"]),
            ),
        )
    yield 500, at(0), "mute", None, None, None, None, "idle", None, None, None


def _generate_scrapes(rng: random.Random) -> Iterator[tuple]:
    for instance in "xy":
        counts, seconds = [0] * 9, -400
        for _ in range(120):
            seconds += rng.choice([5] * 30 + [60, 8000])
            base_counts = [0] * 9 if rng.random() < 0.05 else counts
            counts = [count + rng.choice([0, 0, 0, 4]) for count in base_counts]
            buckets = list(accumulate(counts))
            yield (
                *(instance, at(seconds), rng.choice([1, 1, 1, 1, 0, 2])),
                *(rng.choice([sum(counts)] * 9 + [None]), counts[8] or None),
                rng.choice([buckets] * 12 + [None, buckets[1:], [None, *buckets[1:]]]),
            )


def _generate_offsets(rng: random.Random) -> Iterator[tuple]:
    for group, topic in ("gs", "gt", "hs"):
        for snapshot in range(-40, 40):
            for partition in rng.sample(range(3), rng.randint(1, 3)):
                committed = rng.choice([None, 5100, 5000, 4500, 4500, 4000, 3999])
                yield group, topic, partition, at(snapshot * 700), 5000, committed


def _generate_runs(rng: random.Random, run_ids: list[str]) -> Iterator[tuple]:
    names = [None, "x", "x", "Baseline 2", "ml_model_boosted", "ML_Model_vs_baseline"]
    for index, run_id in enumerate(run_ids):
        experiment = str(index if index < 4 else rng.choice([4, 4, 4, 5, 6]))
        stage = "deleted" if index % 7 == 0 else "active"
        status = rng.choice(["FINISHED", "FINISHED", "RUNNING"])
        times = (rng.randrange(6), None)
        name = rng.choice(names)
        yield run_id, experiment, f"study {experiment}", name, None, status, *times, stage


def _generate_run_attributes(rng: random.Random, run_ids: list[str]) -> Iterator[tuple]:
    numeric_strings = ["0.25", " 1e-4 ", "nan", "inf", "1d", "", None]
    choices = {
        ("param", "model_type"): ["boosted", "logistic", "Boosted", None],
        ("tag", "model_type"): ["boosted"],
        ("param", "tau"): numeric_strings,
        ("param", "optimal_threshold"): numeric_strings,
        ("param", "note"): ["not a tag"],
        ("tag", "note"): [" two\nlines ", "", "板"],
    }
    for run_id in run_ids:
        for (kind, key), values in choices.items():
            if rng.random() < 0.75:
                yield run_id, kind, key, rng.choice(values)


def _generate_run_metrics(rng: random.Random, run_ids: list[str]) -> Iterator[tuple]:
    for run_id in run_ids:
        for key in rng.choices([*COMPARED_METRICS, *REPORTED_COUNTS, "Test_F1"], k=25):
            value = rng.choice([0.0, 0.5, 0.5, -1.0, rng.random(), math.nan])
            yield run_id, key, value, rng.randrange(3), rng.randrange(2)
