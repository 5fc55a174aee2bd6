"""Boundary tests for alerts, warnings and downtime budgets on synthetic predictions and scrapes."""

import math
import random
from datetime import date

import pytest

from tests import brute_force
from tests.awkward_tables import MODELS, write_tables
from tests.builders import at, table, tick
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import fail_once
from tickvol.errors import ModelError
from tickvol.frames import create_local_df
from tickvol.jobs.monitoring import quality_alerts
from tickvol.operators.bursts import find_bursts, with_warnings
from tickvol.operators.predictions import inspect_messages
from tickvol.operators.ranking import trailing_ranking
from tickvol.operators.scrapes import downtime_budget
from tickvol.plans import sql
from tickvol.plans.predictions import spike_warning_times
from tickvol.sources.tables import ProcessedIdLog
from tickvol.streaming.alerts import SpikeAlertJob
from tickvol.streaming.replay import replay_as_stream, run_to_completion

SECONDS_PER_DAY = 86_400


def published(
    message_id, seconds, delay=1, prediction=1, score=0.5, product="A", model="boosted"
):
    scored_ts = None if seconds is None else at(seconds)
    published_ts = at((seconds or 0) + delay)
    return (
        message_id,
        published_ts,
        scored_ts,
        product,
        prediction,
        score,
        score,
        model,
        None,
    )


def make_prediction_log(spark, rows):
    return table(spark, "prediction_log", rows)


def test_late_prediction_merges_alerts_and_batch_retry_is_idempotent(
    spark, output, monkeypatch
):
    first_batch = [
        published(1, -70, score=0.9),
        published(2, 50, score=math.nan),
        published(3, None),
    ]
    second_batch = [
        published(4, -10, delay=60),
        published(5, 110.000001),
        published(6, 9, delay=61),
    ]
    job = SpikeAlertJob(spark, output)
    streams = replay_as_stream(
        [
            make_prediction_log(spark, first_batch),
            make_prediction_log(spark, second_batch + first_batch),
        ],
        f"{output}/input",
    )

    job.run(next(streams))
    assert_same_rows(
        job.result(),
        [
            ("A", at(-70), at(-10), at(-69), 1, 0.9),
            ("A", at(50), at(110), at(51), 1, None),
        ],
    )
    stream = next(streams)
    fail_once(monkeypatch, ProcessedIdLog, "add", lambda *_: True)
    with pytest.raises(Exception, match="Interruption"):
        job.run(stream)
    job.run(stream)
    assert_same_rows(
        job.result(),
        [
            ("A", at(-70), at(110), at(-69), 3, 0.9),
            ("A", at(110.000001), at(170.000001), at(111.000001), 1, 0.5),
        ],
    )
    assert (job.totals()["n_predictions"], job.totals()["n_dropped"]) == (4, 2)


def test_alerts_are_independent_of_delivery_order(spark, output, tmp_path):
    rng = random.Random(5)
    times = (
        rng.choice([0, SECONDS_PER_DAY]) + 20 * rng.randint(-40, 40) for _ in range(150)
    )
    choices = [0, 60, 61], [0, 1, 1], [0.6, 0.7, math.inf], ["A", "a"]
    rows = [
        published(i, time, *map(rng.choice, choices)) for i, time in enumerate(times)
    ]
    shuffled_rows = rng.sample(rows * 2, 2 * len(rows))
    batches = [
        make_prediction_log(spark, batch)
        for batch in (shuffled_rows[::2], [], shuffled_rows[1::2])
    ]
    alerts_df = run_to_completion(
        SpikeAlertJob(spark, output), replay_as_stream(batches, f"{output}/input")
    )
    data_dir = write_tables(spark, tmp_path / "tables", {"prediction_log": rows})
    assert_matches_sql(alerts_df, sql.statement("stream_spike_alerts"), data_dir)


def test_warning_window_covers_preceding_minute_and_excludes_burst_start(spark):
    volatilities = {120: 2.0, 150: 0.5, 180: 3.0, 200: math.nan, 240.5: 2.0}
    features_df = create_local_df(
        spark,
        [("A", at(seconds), value) for seconds, value in volatilities.items()],
        "product_id string, ts timestamp, rolling_std_returns double",
    )
    warnings = [
        published(i, time, delay=0) for i, time in enumerate([59.999999, 60, 119, 120])
    ]
    unrelated = [published(8, 100, prediction=0), published(9, 100, product="a")]
    assert_same_rows(
        with_warnings(
            find_bursts(features_df, 2.0),
            make_prediction_log(spark, 2 * warnings + unrelated),
        ),
        [
            ("A", at(120), at(180), 2, 3.0, 3, 2, 60.0),
            ("A", at(240.5), at(240.5), 1, 2.0, 0, 0, None),
        ],
    )


def test_warning_times_raise_when_model_is_missing(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, {"model_artifacts": MODELS[:2]})
    with pytest.raises(ModelError, match="no model 'boosted'"):
        spike_warning_times(spark, data_dir)


@pytest.mark.parametrize("length", [1, 24])
def test_trailing_ranking_matches_brute_force_per_window(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.choice("mn"), rng.randint(-30, 40), rng.choice([0, 0, 1]), score)
        for score in (rng.choice([0.0, 0.5, rng.random()]) for _ in range(400))
    ]
    expected = []
    for model in "mn":
        for hour in range(-30, 70):
            pairs = [
                row[2:]
                for row in rows
                if row[0] == model and hour - length <= row[1] < hour
            ]
            positives = sum(label for label, _ in pairs)
            pr_auc = (
                brute_force.average_precision(pairs)
                if 0 < positives < len(pairs)
                else 0.0
            )
            if pairs:
                expected.append((model, hour, len(pairs), positives, pr_auc))
    scored_df = create_local_df(
        spark,
        [*rows, ("m", 0, 1, math.nan)],
        "model string, hour bigint, label int, score double",
    )
    assert_same_rows(trailing_ranking(scored_df, ["model"], "hour", length), expected)


def test_writes_quality_alert_when_model_ranking_inverts(spark, output):
    ticks, predictions = [], []
    for hour, (volatile_score, stable_score) in enumerate(
        [(0.9, 0.1), (0.8, 0.2), (0.1, 0.9)]
    ):
        for product, amplitude, score in (
            ("wild", 10, volatile_score),
            ("calm", 0, stable_score),
        ):
            start = 3600 * hour
            predictions.append(
                published(len(predictions), start + 3, score=score, product=product)
            )
            for second in range(10):
                ticks.append(
                    tick(
                        len(ticks),
                        start + second,
                        100 + amplitude * (second % 2),
                        product,
                    )
                )
    models_df = create_local_df(
        spark, [("boosted", 0.01)], "model_name string, tau double"
    )
    hourly_df = quality_alerts(
        make_prediction_log(spark, predictions),
        table(spark, "ticks", ticks),
        models_df,
        output,
    )
    assert_same_rows(
        hourly_df.drop("model_type"),
        [
            (at(0), 2, 1.0, 0, None, None, False),
            (at(3600), 2, 1.0, 2, 1.0, 1.0, False),
            (at(7200), 2, 0.5, 4, 1.0, 0.5, True),
        ],
    )
    (record,) = spark.read.json(f"{output}/quality_alerts").collect()
    assert (record.hour_start, record.quality_ratio) == (
        "2026-03-08T02:00:00.000000+00:00",
        0.5,
    )


def test_downtime_budget_is_exhausted_at_first_scrape_over_limit_and_resets_monthly(
    spark,
):
    april_start = 24 * SECONDS_PER_DAY
    rows = [
        ("x", at(april_start + 5 * i), int(i > 0), None, None, None)
        for i in range(-800, 4)
    ]
    assert_same_rows(
        downtime_budget(table(spark, "metric_scrapes", rows + rows[:50])),
        [
            ("x", date(2026, 3, 1), 2678.4, 4000, -1321.6, 1000.0, rows[535][1]),
            ("x", date(2026, 4, 1), 2592.0, 5, 2587.0, 250.0, None),
        ],
    )


def test_short_topic_with_constant_predictions_is_stuck_and_not_ok(spark):
    rows = [published(1, 0), published(1, 0), published(2, 5)]
    summary_df = inspect_messages(make_prediction_log(spark, rows)).select(
        "n_copies", "total_messages", "ok", "stuck"
    )
    assert_same_rows(summary_df, [(2, 3, False, True), (1, 3, False, True)])
    assert inspect_messages(make_prediction_log(spark, [])).isEmpty()
