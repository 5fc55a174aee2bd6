"""Brute-force reference implementations of the feature and ranking computations."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from itertools import groupby

from tests.builders import Tick
from tickvol.models.trees import Node


def is_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def training_rows(
    ticks: Iterable[Tick], window: int = 60, horizon: int = 60
) -> list[tuple]:
    """Return rows of id, timestamp, product, sequence number, midprice, seven features and target."""
    sorted_ticks = sorted(
        ticks, key=lambda t: (t.product_id, t.ts, t.sequence_num, t.tick_id)
    )
    result = []
    for _, series in groupby(sorted_ticks, key=lambda t: t.product_id):
        rows = _compute_feature_rows(list(series), window)
        for row in rows:
            end = row[1] + timedelta(seconds=horizon)
            future_returns = [other[5] for other in rows if row[1] < other[1] <= end]
            result.append(
                (
                    *row,
                    (
                        statistics.stdev(future_returns)
                        if len(future_returns) > 1
                        else None
                    ),
                )
            )
    return result


def filter_on_time_ticks(ticks: Iterable[Tick]) -> list[Tick]:
    return [row for row in ticks if row.received_at - row.ts <= timedelta(seconds=10)]


def filter_parseable_ticks(ticks: Iterable[Tick]) -> list[Tick]:
    return [row for row in ticks if all(map(is_number, row[3:8]))]


def average_precision(pairs: Sequence[tuple[int, float]]) -> float:
    """Return the mean precision, using each positive's score as an inclusive threshold."""
    return statistics.fmean(
        statistics.fmean(label for label, score in pairs if score >= threshold)
        for is_positive, threshold in pairs
        if is_positive
    )


def roc_auc(pairs: Sequence[tuple[int, float]]) -> float:
    positives, negatives = (
        [s for label, s in pairs if label == target] for target in (1, 0)
    )
    return statistics.fmean(
        (p > n) + (p == n) / 2 for p in positives for n in negatives
    )


def find_leaf(tree: Mapping[int, Node], features: Sequence[float]) -> Node:
    node = tree[0]
    while node.leaf is None:
        node = tree[
            node.left_no if features[node.feature_no] < node.cut else node.right_no
        ]
    return node


def _compute_feature_rows(series: list[Tick], window: int) -> list[tuple]:
    quotes, rows, prev_mid = [], [], None
    for row in series:
        mid = spread = log_return = None
        if is_number(row.best_bid) and is_number(row.best_ask):
            mid = (row.best_bid + row.best_ask) / 2
        if mid and mid > 0:
            spread = (row.best_ask - row.best_bid) / mid
            log_return = math.log(mid / prev_mid) if prev_mid and prev_mid > 0 else None
        prev_mid = mid
        bid_qty = row.best_bid_quantity
        ask_qty = row.best_ask_quantity
        has_depth = is_number(bid_qty) and is_number(ask_qty) and bid_qty + ask_qty > 0
        imbalance = (bid_qty - ask_qty) / (bid_qty + ask_qty) if has_depth else 0.0
        quotes.append((row.ts, mid, log_return, spread, imbalance))

        window_quotes = [q for q in quotes if row.ts - q[0] < timedelta(seconds=window)]
        _, mids, log_returns, spreads, imbalances = (
            [value for value in column if value is not None]
            for column in zip(*window_quotes)
        )
        if log_return is not None and len(log_returns) > 1:
            keys = (row.tick_id, row.ts, row.product_id, row.sequence_num)
            tick_features = (mid, log_return, spread, len(mids) / window, imbalance)
            means = (statistics.fmean(spreads), statistics.fmean(imbalances))
            rows.append((*keys, *tick_features, statistics.stdev(log_returns), *means))
    return rows
