import pytest

from tests import brute_force
from tests.builders import at, random_ticks, table, tick
from tests.comparison import assert_same_rows, physical_plan
from tickvol.config import Config
from tickvol.frames import create_local_df
from tickvol.operators import cleaning, features, timeline


def test_windows_exclude_lower_bound_and_later_ticks_with_same_timestamp(spark):
    seconds = [-1, -0.5, 0, 30, 60, 60, 60, 61, 121]
    ticks = [tick(i, s, 100.0 + i**2) for i, s in enumerate(seconds)]
    rows = (
        features.training_set(table(spark, "ticks", ticks)).orderBy("tick_id").collect()
    )
    assert {row.tick_id: round(row.trade_intensity * 60) for row in rows} == (
        {2: 3, 3: 4, 4: 2, 5: 3, 6: 4, 7: 5}
    )
    assert [row.future_volatility is not None for row in rows] == [True] * 2 + [
        False
    ] * 4


def test_returns_span_time_gaps_but_not_missing_quotes(spark):
    mids = {0: 100.0, 40 * 86400: 200.0, 80 * 86400: None, 90 * 86400: 50.0}
    ticks = table(spark, "ticks", [tick(s, s, mid) for s, mid in mids.items()])
    returns = [
        row.midprice_returns
        for row in features.quote_metrics(ticks).sort("ts").collect()
    ]
    assert returns == [None, pytest.approx(0.693147), None, None]


@pytest.mark.parametrize(("window", "horizon"), [(60, 60), (7, 200)])
def test_training_set_matches_brute_force(spark, window, horizon):
    ticks = random_ticks(seed=window, count=900)
    config = Config(window_size=window, prediction_horizon=horizon)
    assert_same_rows(
        features.training_set(table(spark, "ticks", ticks), config),
        brute_force.training_rows(ticks, window, horizon),
    )


def test_rolling_std_is_numerically_stable_after_price_shock(spark):
    mids = [1.0, 30000.0, *(30000 + step / 100 for step in range(1, 12))]
    ticks = [tick(i, i * 25, mid) for i, mid in enumerate(mids)]
    result = (
        features.training_set(table(spark, "ticks", ticks)).orderBy("tick_id").collect()
    )
    expected = [row[9] for row in brute_force.training_rows(ticks)]
    assert [row.rolling_std_returns for row in result] == pytest.approx(
        expected, rel=1e-8, abs=0
    )


@pytest.mark.parametrize("burst_rows", [50, 10**6], ids=["shared", "in one task"])
def test_constant_returns_have_exactly_zero_std(spark, monkeypatch, burst_rows):
    monkeypatch.setattr(timeline, "BURST_ROWS", burst_rows)
    ticks = [tick(i, 100 + i / 3, [3.0, 7.0, None][i % 3]) for i in range(900)]
    rows = features.training_set(table(spark, "ticks", ticks)).collect()
    assert {row.rolling_std_returns for row in rows} == {0.0}
    assert {row.future_volatility for row in rows} == {0.0, None}


def test_burst_split_across_tasks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(timeline, "BURST_ROWS", 100)
    seconds = [10.0, 10.0, 10.0, 9.5, 55.0, 69.9, 70.0, 71.0]
    burst = [tick(-1000 - i, seconds[i % 8], 100 + i % 13 / 10) for i in range(400)]
    ticks = random_ticks(seed=3, count=200) + burst
    result = features.training_set(table(spark, "ticks", ticks))
    assert "_slice_1" in physical_plan(result)
    assert_same_rows(result, brute_force.training_rows(ticks))


def test_chunks_with_replicated_burst_rows_also_use_burst_path(spark, monkeypatch):
    monkeypatch.setattr(timeline, "BURST_ROWS", 100)
    ticks = table(spark, "ticks", [tick(i, -1, 100.0) for i in range(400)])
    rows_per_path = {}

    def record_row_count(df, path):
        rows_per_path[path.in_burst] = df.count()
        return df

    timeline.apply_over_timeline(ticks, ["tick_id"], record_row_count, back=60_000_000)
    assert rows_per_path == {False: 0, True: 800}


def test_ticks_are_shuffled_once(spark):
    plan = physical_plan(
        features.training_set(table(spark, "ticks", random_ticks(seed=1)))
    )
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert sum("chunk" in line for line in shuffles) == 1
    assert not any("SinglePartition" in line or "_block" in line for line in shuffles)


def test_forward_volatility_does_not_require_tick_at_query_time(spark):
    ticks = table(spark, "ticks", [tick(i, i * 20, 100.0) for i in range(6)])
    query_points = [("A", at(40)), ("A", at(-20)), ("A", at(5000)), ("B", at(40))]
    result = features.with_forward_volatility(
        create_local_df(spark, query_points, "product_id string, ts timestamp"), ticks
    )
    expected = [(3, 0.0), (1, None), (0, None), (0, None)]
    assert_same_rows(
        result, [(*point, *values) for point, values in zip(query_points, expected)]
    )


def test_forward_fill_does_not_propagate_filled_quotes(spark):
    ticks = [
        tick(0, 0, 10.0),
        tick(1, 60, None),
        tick(2, 61, None),
        tick(3, 30, None, "B"),
    ]
    filled = cleaning.forward_fill_quotes(table(spark, "ticks", ticks))
    assert_same_rows(
        filled.select("tick_id", "best_bid", "n_filled"),
        [(0, 9.5, 0), (1, 9.5, 2), (2, None, 0), (3, None, 0)],
    )
