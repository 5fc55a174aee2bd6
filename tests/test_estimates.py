"""Test that approximate queries stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest

from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.builders import table
from tests.comparison import to_rows, run_sql
from tickvol.operators import ranking, sketches
from tickvol.plans import evaluation, labels, service, sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


def sorted_values(statement: str, data_dir: str) -> dict[tuple, list[float]]:
    groups = to_rows(run_sql(sql.expand_subqueries(statement), data_dir))
    return {tuple(key): sorted(values) for *key, values in groups}


def assert_close_rankings(estimates, exact):
    for estimate, expected in zip(
        sorted(to_rows(estimates)), sorted(to_rows(exact)), strict=True
    ):
        assert estimate == pytest.approx(expected, abs=0.005)


def test_approx_spike_thresholds_are_observed_values_within_rank_error(spark, data_dir):
    groups = sorted_values(
        """SELECT if(product_id IS NULL, 'all', 'product'), coalesce(product_id, ''),
               list(future_volatility)
           FROM feature_rows WHERE isfinite(future_volatility) GROUP BY ROLLUP (product_id)""",
        data_dir,
    )
    estimates = to_rows(labels.approx_spike_thresholds(spark, data_dir))
    assert len(estimates) == 4 * len(groups)
    for grain, product, percent, n_rows, tau in estimates:
        values = groups[grain, product]
        rank_tolerance = 0.001 * n_rows + 1
        assert n_rows == len(values) and tau in values
        min_rank = bisect_left(values, tau) + 1
        max_rank = bisect_right(values, tau)
        assert (
            min_rank - rank_tolerance
            <= n_rows * percent / 100
            <= max_rank + rank_tolerance
        )


def test_approx_latency_percentiles_are_within_one_percent(spark, data_dir):
    periods = sorted_values(
        """SELECT grain, date_trunc(grain, ts), list(latency)
           FROM {requests}, (VALUES ('hour'), ('day')) grains(grain)
           WHERE latency IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = to_rows(service.approx_latency_quantiles(spark, data_dir))
    assert len(estimates) == len(periods)
    for grain, start, n_rows, *percentiles in estimates:
        values = periods[grain, start]
        exact = [
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in (50, 95, 99)
        ]
        assert n_rows == len(values)
        assert percentiles == pytest.approx(exact, rel=0.01, abs=0)


def test_approx_ranking_metrics_are_within_tolerance(spark, data_dir):
    exact = run_sql(sql.statement("ranking_metrics"), data_dir)
    assert_close_rankings(evaluation.approx_ranking_metrics(spark, data_dir), exact)


def test_approx_ranking_metrics_handle_extreme_score_distributions(spark):
    rng = random.Random(0)
    score_fns = {
        "near zero": lambda u: u * 1e-200,
        "near one": lambda u: 1 - (1 - u) * 1e-12,
        "in one bin": lambda u: 0.3 + u * 1e-9,
        "tied": lambda u: float(round(u)),
        "unbounded": lambda u: 1e4 * (u - 0.5),
    }
    draws = [rng.random() for _ in range(3000)]
    rows = [
        (0, n, "val", int(rng.random() < u**4), f(u))
        for n, f in score_fns.items()
        for u in draws
    ]
    scored = table(spark, "holdout_scores", rows)
    assert_close_rankings(
        sketches.estimate_ranking_metrics(scored, ["model_name"]),
        ranking.ranking_metrics(scored, ["model_name"]),
    )
