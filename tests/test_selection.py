import math
import random

import numpy as np
import pytest

from tests.builders import INVALID_NUMBERS, at
from tests.comparison import assert_same_rows
from tickvol.frames import create_local_df
from tickvol.operators import quantiles, selection

PERCENTILES = [0, 12.5, 50, 95, 99.9, 100]


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the limits so small inputs need multiple narrowing passes, as billions of rows do."""
    monkeypatch.setattr(selection, "SORTABLE_ROWS", 3)
    monkeypatch.setattr(selection, "SUBDIVISIONS", 8)


def test_percentiles_of_clustered_tied_and_extreme_values(spark, tiny_cells):
    rng = random.Random(0)
    values = [1 + rng.random() * 1e-9 for _ in range(300)] + [0.0, -0.0] * 100
    values += [5e-324, -5e-324, 1e300, -1e300, *(rng.gauss(0, 1) for _ in range(100))]
    df = create_local_df(spark, [(v,) for v in [*values, *INVALID_NUMBERS]], "v double")
    expected = np.percentile(values, PERCENTILES)
    assert selection.percentiles(df, "v", PERCENTILES) == pytest.approx(
        expected, rel=1e-12
    )


def test_percentiles_are_null_without_valid_values(spark):
    df = create_local_df(spark, [(v,) for v in INVALID_NUMBERS], "v double")
    assert selection.percentiles(df, "v", [50, 95]) == [None, None]


def test_timestamp_ties_are_broken_by_id_across_bigint_range(spark, tiny_cells):
    ids = [-(2**63), 2**63 - 1, 0, *(2**62 + offset for offset in range(60))]
    keys = sorted(
        (at(seconds), row_id) for seconds in (-4000, 0, 1e-6) for row_id in ids
    )
    df = create_local_df(
        spark, random.Random(0).sample(keys, len(keys)), "ts timestamp, id bigint"
    )
    ranks = [0, 1, 62, 63, 100, len(keys) - 1]
    result = selection.order_statistics(df, ["ts", "id"], lambda _, size: ranks)[0]
    assert result.size == len(keys)
    assert result.keys == {
        r: (round(keys[r][0].timestamp() * 1e6), keys[r][1]) for r in ranks
    }


def test_percentiles_per_group(spark):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 20, 21, 700)
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    ranked = quantiles.rank_values(
        create_local_df(spark, pairs, "key int, v double"), ["key"], "v"
    )
    percentile_exprs = quantiles.linear_percentile(95), quantiles.indexed_percentile(95)
    assert_same_rows(
        ranked.groupBy("key").agg(*percentile_exprs),
        [
            (
                size,
                float(np.percentile(values, 95)),
                sorted(values)[math.floor(size * 95 / 100)],
            )
            for size, values in groups.items()
        ],
    )
