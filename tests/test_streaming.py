"""Test streaming jobs with uneven batches, a mid-batch failure and a restart after each batch."""

import json
import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.builders import at, table, tick
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import fail_once
from tickvol.models.store import ModelStore
from tickvol.operators.splits import split_periods
from tickvol.plans import sql
from tickvol.sources import files
from tickvol.sources.tables import load
from tickvol.sources.topics import feature_records
from tickvol.streaming.feed import FeaturizationJob, FeedHealthJob, IngestionJob
from tickvol.streaming.monitors import FeatureDriftJob, InstanceStatusJob, SloWindowJob
from tickvol.streaming.outcomes import PredictionOutcomeJob, side_by_side
from tickvol.streaming.replay import replay_as_stream, run_to_completion
from tickvol.streaming.scoring import LivePipelineJob, PredictionJob
from tickvol.streaming.ticks import RollingFeatureJob, TickDeduplicationJob

TABLES = make_edge_case_tables(seed=2)
TICKS = sorted(TABLES["ticks"], key=lambda row: (row.received_at, row.tick_id))
MESSAGES = sorted(TABLES["feed_messages"], key=lambda row: (row[1], row[0]))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), TABLES)


@pytest.fixture
def deliveries(spark, tmp_path):
    def replay_batches(name, rows, cuts=(0.15, 0.6), encode=lambda batch: batch):
        bounds = [0, *(round(cut * len(rows)) for cut in cuts), len(rows)]
        batches = (
            encode(table(spark, name, rows[a:b])) for a, b in zip(bounds, bounds[1:])
        )
        return replay_as_stream(batches, str(tmp_path / name))

    return replay_batches


@pytest.fixture
def run_with_stops(monkeypatch):
    def run(job_factory, streams, fail_path="/counts/1.json"):
        """Fail the second batch just before it writes ``fail_path``, then restart and finish."""
        for batch_index, stream in enumerate(streams):
            if batch_index == 1:
                fail_once(
                    monkeypatch,
                    files,
                    "write_json",
                    lambda _, path, __: fail_path in path,
                )
                with pytest.raises(StreamingQueryException, match="Interruption"):
                    job_factory().run(stream)
            job_factory().run(stream)
        job = job_factory()
        job.finish()
        return job

    return run


def test_ingestion(spark, output, deliveries, run_with_stops):
    job = run_with_stops(
        lambda: IngestionJob(spark, output), deliveries("feed_messages", MESSAGES)
    )
    totals = job.totals()
    assert (totals["n_messages"], totals["n_control"], totals["n_unreadable"]) == (
        412,
        3,
        4,
    )
    assert (
        job.result().select("message_id").distinct().count()
        == job.result().count()
        == 405
    )
    assert_same_rows(
        job.raw_topic.read(),
        job.result().select(
            "message_id", "ingestion_timestamp", "message_key", "message"
        ),
    )


def test_totals_use_only_two_files_and_survive_partial_write(
    spark, output, deliveries, monkeypatch
):
    job = IngestionJob(spark, output)
    for batch_index, stream in enumerate(
        deliveries("feed_messages", MESSAGES, (0.2, 0.2, 0.5))
    ):
        if batch_index == 2:
            fail_once(
                monkeypatch, files, "write_json", lambda _, path, __: "/counts/" in path
            )
            with pytest.raises(StreamingQueryException, match="Interruption"):
                job.run(stream)
            # Simulate the truncated file left by an interrupted write.
            files.write_text(spark, f"{output}/counts/0.json", '{"n_mess')
        job.run(stream)
    assert job.totals()["n_messages"] == len(MESSAGES)
    assert len(files.glob_paths(spark, f"{output}/counts/*")) == 2


def test_featurization(spark, output, data_dir, deliveries, run_with_stops):
    streams = deliveries("feed_messages", MESSAGES)
    job = run_with_stops(lambda: FeaturizationJob(spark, output), streams)
    assert_matches_sql(job.result(), sql.statement("featurize_stream"), data_dir)
    published = job.feature_topic.read().collect()
    ids = [record.message_id for record in published]
    assert len(ids) == len(set(ids))
    assert set(ids) >= {row.message_id for row in job.result().collect()}
    for record in published:
        message = json.loads(record.payload)
        assert message["product_id"] == record.message_key
        assert message["timestamp"].endswith("+00:00")


def test_feed_health(spark, output, data_dir, deliveries, run_with_stops):
    streams = deliveries("feed_messages", MESSAGES)
    job = run_with_stops(lambda: FeedHealthJob(spark, output), streams, "pending.json")
    assert_matches_sql(job.result(), sql.statement("stream_feed_health"), data_dir)


def test_rolling_features(spark, output, data_dir, deliveries, run_with_stops):
    job = run_with_stops(
        lambda: RollingFeatureJob(spark, output), deliveries("ticks", TICKS)
    )
    job.finish()
    result = job.result().drop("sequence_num")
    assert_matches_sql(result, sql.statement("stream_rolling_features"), data_dir)
    assert job.totals()["n_late"] == len(TICKS) - len(
        brute_force.filter_on_time_ticks(TICKS)
    )


def test_state_stays_bounded_and_finished_job_rejects_new_batches(
    spark, output, deliveries
):
    job = RollingFeatureJob(spark, output)
    ticks = [
        tick(second, second, 100 + math.sin(second), delay=0) for second in range(5000)
    ]
    streams = deliveries("ticks", ticks, cuts=[0.8])
    job.run(next(streams))
    assert job.state().tables["ticks"].count() == 10 + 60 + 1
    assert job.result().count() == 4000 - 11 - 2
    job.finish()
    assert job.result().count() == 4000 - 2
    with pytest.raises(StreamingQueryException, match="has ended"):
        job.run(next(streams))


def test_deduplication(spark, output, deliveries, run_with_stops):
    first = tick(1, 0, 10.0, delay=0)
    early = tick(2, 5000, 10.0, delay=-4999)
    at_max_delay = first._replace(
        tick_id=4, received_at=first.ts + timedelta(seconds=10)
    )
    ticks = [
        *(first, early, at_max_delay._replace(tick_id=3)),
        *(at_max_delay, tick(5, 0, 10.0, delay=11)),
        early._replace(tick_id=0, price=11.0, received_at=early.ts),
    ]
    streams = deliveries("ticks", ticks, cuts=(3 / 6, 5 / 6))
    job = run_with_stops(lambda: TickDeduplicationJob(spark, output), streams)
    assert_same_rows(job.result(), [first, early])
    totals = job.totals()
    assert [totals[name] for name in ("n_ticks", "n_kept", "n_late", "n_repeated")] == [
        6,
        2,
        1,
        3,
    ]
    assert job.state().tables["seen"].count() == 1


def make_sequential_product_ticks() -> list:
    """Return on-time ticks for product A, then B over the same period, then duplicates of B's."""
    ticks = [
        tick(n, n % 100, 100 + math.sin(n), "AB"[n // 100], delay=0) for n in range(200)
    ]
    return ticks + [row._replace(tick_id=row.tick_id + 100) for row in ticks[100:]]


def test_deduplication_keeps_all_unique_ticks_from_out_of_order_source(
    spark, output, deliveries, run_with_stops
):
    ticks = make_sequential_product_ticks()
    streams = deliveries("ticks", ticks, cuts=(1 / 3, 2 / 3))
    job = run_with_stops(lambda: TickDeduplicationJob(spark, output), streams)
    assert_same_rows(job.result(), ticks[:200])
    assert (job.totals()["n_late"], job.totals()["n_repeated"]) == (0, 100)


def test_out_of_order_ticks_are_counted_and_stored(
    spark, output, deliveries, run_with_stops
):
    ticks = make_sequential_product_ticks()[:200]
    streams = deliveries("ticks", ticks, cuts=[0.5])
    job = run_with_stops(lambda: RollingFeatureJob(spark, output), streams)
    assert (job.totals()["n_late"], job.totals()["n_overtaken"]) == (0, 89)
    assert_same_rows(
        spark.read.parquet(f"{output}/overtaken_ticks").drop("batch"), ticks[100:189]
    )
    assert {row.tick_id for row in job.result().collect()} == {
        *range(2, 100),
        *range(191, 200),
    }


def test_future_arrival_time_does_not_drop_subsequent_ticks(spark, output, deliveries):
    ticks = [
        tick(-1, 1e10, 100.0, "wrong clock"),
        *make_sequential_product_ticks()[:100],
    ]
    job = RollingFeatureJob(spark, output)
    assert run_to_completion(job, deliveries("ticks", ticks, cuts=[0.5])).count() == 98
    assert job.totals()["n_overtaken"] == 0


def test_out_of_order_predictions_are_counted_and_stored(
    spark, output, data_dir, deliveries
):
    predictions = [
        (n, at(-n), at(-n), "A", 1, 0.9, 0.9, "boosted", None) for n in range(2)
    ]
    streams = deliveries("prediction_log", predictions, [0.5]), deliveries(
        "ticks", [], [0.5]
    )
    job = PredictionOutcomeJob(spark, output, load(spark, data_dir, "model_artifacts"))
    run_to_completion(job, map(side_by_side, *streams))
    assert (job.totals()["n_dropped"], job.totals()["n_overtaken_predictions"]) == (
        0,
        1,
    )
    assert (
        spark.read.parquet(f"{output}/overtaken_predictions").first().prediction_id == 1
    )


def test_feed_health_counts_messages_arriving_days_out_of_order(
    spark, output, data_dir, deliveries
):
    result = run_to_completion(
        FeedHealthJob(spark, output), deliveries("feed_messages", MESSAGES[::-1])
    )
    assert_matches_sql(result, sql.statement("stream_feed_health"), data_dir)


def test_prediction(spark, output, data_dir, deliveries, run_with_stops):
    model = ModelStore.among_tables(spark, data_dir).load("boosted")

    def with_malformed_message(df):
        records = feature_records(df)
        return records.union(
            records.limit(1).withColumn("payload", records.payload.substr(1, 40))
        )

    streams = deliveries(
        "feature_rows", TABLES["feature_rows"], encode=with_malformed_message
    )
    job = run_with_stops(lambda: PredictionJob(spark, output, model), streams)
    assert_matches_sql(
        job.result().drop("features"), sql.statement("predict_stream"), data_dir
    )
    totals = job.totals()
    assert (
        totals["n_messages"]
        == totals["n_predictions"] + totals["n_rejected"]
        == 401 + 3
    )


def test_live_pipeline(spark, output, data_dir, deliveries, run_with_stops):
    model = ModelStore.among_tables(spark, data_dir).load("boosted")
    streams = deliveries("feed_messages", MESSAGES)
    job = run_with_stops(lambda: LivePipelineJob(spark, output, model), streams)
    result = job.result().selectExpr(
        "row_id AS message_id",
        *(
            "product_id",
            "feature_ts",
            "features.rolling_std_returns",
            "score",
            "prediction",
        ),
    )
    assert_matches_sql(result, sql.statement("feed_to_predictions"), data_dir)
    assert job.feature_topic.read().count() == result.count()
    assert job.totals()["n_control"] == 3


@pytest.mark.parametrize("leader", ["ticks", "predictions"])
def test_outcomes(spark, output, data_dir, deliveries, run_with_stops, leader):
    fast, slow = (0.5, 1.0), (0.0, 0.3)
    tick_cuts, prediction_cuts = (fast, slow) if leader == "ticks" else (slow, fast)
    predictions = sorted(TABLES["prediction_log"], key=lambda row: row[1])
    streams = map(
        side_by_side,
        deliveries("prediction_log", predictions, prediction_cuts),
        deliveries("ticks", TICKS, tick_cuts),
    )
    models = load(spark, data_dir, "model_artifacts")
    job = run_with_stops(lambda: PredictionOutcomeJob(spark, output, models), streams)
    assert_matches_sql(
        job.result(), sql.statement("stream_prediction_outcomes"), data_dir
    )
    assert job.totals()["n_dropped"] > 0


def test_slo_windows(spark, output, data_dir, deliveries, run_with_stops):
    streams = deliveries("api_requests", TABLES["api_requests"])
    job = run_with_stops(lambda: SloWindowJob(spark, output), streams)
    assert_matches_sql(job.result(), sql.statement("stream_slo_windows"), data_dir)


def test_instance_status(spark, output, data_dir, deliveries, run_with_stops):
    streams = deliveries("api_requests", TABLES["api_requests"])
    job = run_with_stops(
        lambda: InstanceStatusJob(spark, output), streams, "pending.json"
    )
    assert_matches_sql(job.result(), sql.statement("stream_instance_status"), data_dir)


def test_feature_drift(spark, output, data_dir, deliveries, run_with_stops):
    features = load(spark, data_dir, "feature_rows")
    FeatureDriftJob(spark, output, features.where(split_periods(features)["train"]))
    streams = deliveries("prediction_log", TABLES["prediction_log"])
    job = run_with_stops(
        lambda: FeatureDriftJob(spark, output, features.limit(0)), streams
    )
    assert_matches_sql(job.result(), sql.statement("stream_feature_drift"), data_dir)
