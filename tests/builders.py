"""Builders for small test inputs. All products, quotes and messages are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections import namedtuple
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickvol.frames import create_local_df
from tickvol.schemas import FEATURE_NUMERIC_COLUMNS, TABLE_SCHEMAS, TICK_NUMERIC_COLUMNS

MIDNIGHT = datetime(2026, 3, 8, tzinfo=UTC)
INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf)

Tick = namedtuple(
    "Tick",
    [
        "tick_id",
        "ts",
        "product_id",
        *TICK_NUMERIC_COLUMNS,
        "sequence_num",
        "received_at",
    ],
)
FeatureRow = namedtuple(
    "FeatureRow", ["row_id", "ts", "product_id", *FEATURE_NUMERIC_COLUMNS]
)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def tick(
    tick_id: int,
    seconds: float,
    mid: float | None,
    product: str = "A",
    delay: float = 0.1,
) -> Tick:
    bid, ask = (None, None) if mid is None else (mid - 0.5, mid + 0.5)
    ts, received_at = at(seconds), at(seconds + delay)
    return Tick(tick_id, ts, product, mid, bid, ask, 3.0, 1.0, tick_id, received_at)


def random_ticks(seed: int, count: int = 400) -> list[Tick]:
    """Generate ticks near midnight with ties, exact minutes, gaps, duplicates, bad values and delays."""
    rng = random.Random(seed)
    time_offsets = {"A": -420.0, "a": -1000.0, " A": -90.0, "": -61.0, "PEGGED": -130.0}
    steps = [0, 0, 1e-6, 0.5, 1, 2, 3, 5, 5, 10, 10, 15, 30, 59.999999, 60, 61] * 4 + [
        900,
        90_000,
    ]
    delays = [0.1] * 20 + [-500, -0.2, 5, 10, 10.000001, 70, 100_000]
    ticks: list[Tick] = []
    for tick_id in rng.sample(range(-count, 2**62), count):
        delay = timedelta(seconds=rng.choice(delays))
        if ticks and rng.random() < 0.05:
            original = rng.choice(ticks[-5:])
            ticks.append(
                original._replace(tick_id=tick_id, received_at=original.ts + delay)
            )
            continue
        product = rng.choice(["A", "A", *time_offsets])
        time_offsets[product] += rng.choice(steps)
        mid = 100.0 if product == "PEGGED" else 100 + rng.randint(-20, 20) / 100
        values = [
            mid,
            mid - 0.01,
            mid + 0.01,
            float(rng.randint(0, 3)),
            float(rng.randint(0, 3)),
        ]
        if rng.random() < 0.12:
            values[rng.randrange(5)] = rng.choice([*INVALID_NUMBERS, 0.0, -300.0])
        ts = at(time_offsets[product])
        ticks.append(Tick(tick_id, ts, product, *values, rng.randrange(3), ts + delay))
    return ticks


def random_feature_rows(
    seed: int, count: int = 600, faults: float = 0.02
) -> list[FeatureRow]:
    """Generate rows whose target rises with recent volatility and doubles at high book imbalance."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        volatility = rng.lognormvariate(-10, 0.4)
        imbalance = rng.uniform(-1, 1)
        intensity = rng.randint(2, 120) / 60
        target = (
            volatility
            * (1 + intensity)
            * (1 + (abs(imbalance) > 0.7))
            * rng.uniform(0.9, 1.1)
        )
        values = [
            *(
                100.0,
                rng.gauss(0, volatility),
                rng.uniform(1e-5, 2e-4),
                intensity,
                imbalance,
            ),
            *(volatility, 1e-4, rng.uniform(-0.5, 0.5), round(target, 6)),
        ]
        for position in (0, 1, 2, 3, 4, 5, 7, 8):
            if rng.random() < faults:
                values[position] = rng.choice(INVALID_NUMBERS)
        seconds = (row_id - rng.choice([0, 0, 0, 40])) // 4 - 100
        rows.append(
            FeatureRow(row_id - 50, at(seconds), rng.choice(["A", "a", ""]), *values)
        )
    return rows


def ticker(**overrides: object) -> dict:
    """Build a valid ticker entry and apply field overrides; ``...`` removes a field."""
    numeric_fields = dict(zip(TICK_NUMERIC_COLUMNS, ("10", "9.5", "10.5", "2", "3")))
    return _drop_omitted_fields(
        {"type": "ticker", "product_id": "A", **numeric_fields, **overrides}
    )


def payload(*entries: object, **overrides: object) -> str:
    """Build a ticker channel JSON message and apply field overrides; ``...`` removes a field."""
    message = {
        "channel": "ticker",
        "timestamp": "2026-03-08T00:00:01Z",
        "sequence_num": 7,
        "events": [{"type": "update", "tickers": list(entries or [ticker()])}],
    }
    return json.dumps(_drop_omitted_fields(message | overrides), ensure_ascii=False)


def to_feed_messages(ticks: Iterable[Tick]) -> list[tuple]:
    """Convert ticks to feed rows; a missing numeric value produces an invalid message."""
    rows = []
    for row in ticks:
        numeric_fields = {
            name: str(getattr(row, name)) for name in TICK_NUMERIC_COLUMNS
        }
        entry = ticker(product_id=row.product_id, **numeric_fields)
        text = payload(
            entry, timestamp=row.ts.isoformat(), sequence_num=row.sequence_num
        )
        rows.append((row.tick_id, row.received_at, text))
    return rows


def _drop_omitted_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ...}
