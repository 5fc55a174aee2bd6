import csv
import json
from pathlib import Path

import pytest

from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.builders import random_feature_rows, table, tick
from tickvol import cli, commands
from tickvol.schemas import FEATURES
from tickvol.sources.run_log import load_registry
from tickvol.sources.topics import decode_predictions, feature_records, open_topic

TABLES = make_edge_case_tables(seed=3)


@pytest.fixture
def tickvol(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(line.split())


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), TABLES)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write each table to its own directory, as streaming requires, using ticks from one day."""
    single_day_ticks = [
        tick(second, second, 100.0 + second % 7) for second in range(200)
    ]
    return {
        name: write_tables(spark, tmp_path_factory.mktemp(name), {name: rows})
        for name, rows in (TABLES | {"ticks": single_day_ticks}).items()
    }


@pytest.mark.parametrize("command", commands.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, tickvol, tmp_path):
    table(spark, "feed_messages", TABLES["feed_messages"]).write.parquet(
        f"{tmp_path}/feed"
    )
    (tmp_path / "job.toml").write_text(
        'threshold_percentile = 80\nmodel_type = "logistic"'
    )
    job_args = f"--output {tmp_path}/job --config {tmp_path}/job.toml"
    features_arg = f"--features {tmp_path}/job/features"
    models_arg = f"--models {tmp_path}/job/models"

    assert tickvol(f"ingest --source {tmp_path}/feed {job_args}") == 0
    assert tickvol(f"check-topic --source {tmp_path}/job/raw --minimum 405") == 0
    assert tickvol(f"replay --paths {tmp_path}/job/archive {job_args}") == 0
    assert tickvol(f"train {features_arg} {job_args}") == 0
    assert (
        tickvol(f"infer {features_arg} {models_arg} --model logistic {job_args}") == 0
    )
    assert tickvol(f"compare-models {features_arg} {models_arg} {job_args}") == 0
    assert tickvol(f"drift {features_arg} --comparison early_late {job_args}") == 0
    assert (
        tickvol(
            f"run-report --registry {tmp_path}/job/registry --output {tmp_path}/job"
        )
        == 0
    )

    job_dir = tmp_path / "job"
    n_rows = spark.read.parquet(f"{job_dir}/features").count()
    inference = json.loads((job_dir / "logistic_inference.json").read_text())
    assert inference["n_spikes"] + inference["n_normal"] == (n_rows - 1) // 5
    comparison = csv.DictReader(
        (job_dir / "model_comparison.csv").read_text().splitlines()
    )
    assert [row["model_name"] for row in comparison] == ["baseline", "logistic"]
    windows = json.loads((job_dir / "windows_early_late.json").read_text())
    assert [window["n_rows"] for window in windows] == [3 * n_rows // 10] * 2
    (recommendation,) = spark.read.json(f"{job_dir}/recommendations").collect()
    assert recommendation.baseline_run_id != recommendation.ml_run_id


def test_rollback_scores_configured_topic_with_logistic_model(
    spark, tickvol, data, tmp_path
):
    topics = {role: f"{tmp_path}/{role}" for role in ("features", "predictions")}
    (tmp_path / "job.json").write_text(json.dumps({"topics": topics}))
    messages = feature_records(table(spark, "feature_rows", TABLES["feature_rows"]))
    open_topic(spark, topics["features"]).publish(messages, 0)

    job_args = f"--output {tmp_path}/job --config {tmp_path}/job.json"
    assert (
        tickvol(
            f"predict --models {data}/model_artifacts.parquet --variant baseline {job_args}"
        )
        == 0
    )
    published = decode_predictions(open_topic(spark, topics["predictions"]).read())
    assert {row.model_type for row in published.collect()} == {"logistic"}


@pytest.fixture
def predict(spark, tickvol, data, tmp_path):
    """Provide a helper that publishes and scores 20-row batches, returning all IDs scored so far."""
    rows = random_feature_rows(seed=1, count=100, faults=0)

    def publish_and_score(batch_ids: list[int], options: str) -> list[int]:
        for batch_id in batch_ids:
            messages = feature_records(
                table(spark, "feature_rows", rows[20 * batch_id :][:20])
            )
            open_topic(spark, f"{tmp_path}/topic").publish(
                messages.coalesce(1), batch_id
            )
        job_args = f"--models {data}/model_artifacts.parquet --output {tmp_path}/job"
        assert tickvol(f"predict {job_args} --source {tmp_path}/topic{options}") == 0
        published = decode_predictions(
            open_topic(spark, f"{tmp_path}/job/predictions").read()
        )
        return sorted(row.row_id - rows[0].row_id for row in published.collect())

    return publish_and_score


def test_backlog_is_processed_in_bounded_batches(predict, tmp_path):
    (tmp_path / "job.toml").write_text("max_batch_bytes = 1")
    assert predict([0, 1, 2], f" --config {tmp_path}/job.toml") == list(range(60))
    assert len(list(tmp_path.glob("job/predictions/batch=*"))) == 3


def test_folder_topic_can_start_from_latest_offset(predict):
    assert predict([0, 1], "?startingOffsets=latest") == []
    assert predict([2], "?startingOffsets=latest") == list(range(40, 60))


def test_check_topic_prints_prediction_fields(predict, tickvol, tmp_path, capsys):
    predict([0], "")
    assert tickvol(f"check-topic --source {tmp_path}/job/predictions") == 0
    assert "boosted|" in capsys.readouterr().out


def test_inspection_and_spike_alerts_consume_published_predictions(
    spark, predict, tickvol, tmp_path, output
):
    predict([0], " --threshold 0")
    source_arg = f"--source {tmp_path}/job/predictions"
    assert tickvol(f"inspect-predictions {source_arg} --minimum 21") == 1
    assert (
        tickvol(f"inspect-predictions {source_arg} --minimum 20 --output {output}") == 0
    )
    inspected = spark.read.parquet(f"{output}/inspected_predictions").dropna()
    feature_names = ",".join(sorted(FEATURES))
    assert (
        inspected.select("feature_names", "stuck").collect()
        == [(feature_names, True)] * 20
    )

    assert tickvol(f"watch-spikes {source_arg} --output {output}") == 0
    counts = json.loads(Path(output, "counts/0.json").read_text())
    assert counts["n_predictions"] + counts["n_dropped"] == 20


def test_grid_search_reads_param_grid_from_config(
    spark, tickvol, folders, tmp_path, output
):
    settings = (
        "search_depths = [2]\nsearch_learning_rates = [1]\nmax_model_age_days = 1"
    )
    (tmp_path / "job.toml").write_text(settings)
    job_args = f"--features {folders['feature_rows']} --config {tmp_path}/job.toml --output {output}"
    assert tickvol(f"tune {job_args}") == 0
    assert tickvol(f"retrain-aged --registry {output}/registry {job_args}") == 0
    registry = load_registry(spark, f"{output}/registry")
    grid = registry.attribute_columns(["max_depth", "learning_rate"]).drop("run_id")
    assert grid.collect() == [("2", "1.0")]


def test_quality_alerts_are_written_for_stored_logs(tickvol, folders, output):
    input_args = (
        "--predictions {prediction_log} --ticks {ticks} --models {model_artifacts}"
    )
    assert (
        tickvol(f"quality-alerts {input_args.format(**folders)} --output {output}") == 0
    )
    assert Path(output, "quality_alerts/_SUCCESS").exists()


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("quarantine --source {feed_messages}", "quarantine"),
        ("import-features --paths {feature_rows}", "features"),
        ("update-features --ticks {ticks}", "features"),
        ("merge-features --features {feature_rows}", "features"),
        ("merge-metrics --metrics {run_metrics}", "latest_metrics"),
        (
            "score-requests --requests {api_requests} --models {model_artifacts}",
            "invalid_requests",
        ),
        ("featurize --source {feed_messages} --final", "feature_messages"),
        (
            "live --source {feed_messages} --models {model_artifacts} --final",
            "predictions",
        ),
        ("roll-features --ticks {ticks} --final", "features"),
        ("dedupe --ticks {ticks}", "ticks"),
        ("watch-feed --source {feed_messages}", "minutes"),
        ("watch-slo --requests {api_requests}", "windows"),
        ("watch-instances --requests {api_requests}", "instances"),
        (
            "watch-drift --predictions {prediction_log} --features {feature_rows}",
            "hours",
        ),
        (
            "watch-outcomes --predictions {prediction_log} --ticks {ticks} "
            "--models {model_artifacts} --final",
            "outcomes",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_writes_output_table(spark, tickvol, folders, output, line, written):
    assert tickvol(f"{line.format(**folders)} --output {output}") == 0
    assert not spark.read.parquet(f"{output}/{written}").isEmpty()


def test_named_query_writes_its_result(spark, tickvol, data, output):
    assert tickvol(f"query --name request_rates --data {data} --output {output}") == 0
    result_df = spark.read.parquet(f"{output}/request_rates")
    assert result_df.groupBy().sum("n_requests").first()[0] == 501


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "check-topic --source {data}/feed_messages.parquet --minimum 413",
            "holds 412 messages",
        ),
        ("check-topic --source {output}", "holds 0 messages"),
        ("replay --paths {data}/ticks.parquet --output {output}", "yield no features"),
        ("infer --features x --models {output} --model boosted", "there is no model"),
        ("predict --source x --models {output} --output {output}", "there is no model"),
        (
            "compare-models --features x --models {output} --output {output}",
            "no model could",
        ),
        ("run-report --registry {data} --output {output} --experiment x", "is unknown"),
        ("train --features {output} --output {output}", "PATH_NOT_FOUND"),
        ("featurize --output {output}", "name the topic to read"),
        ("query --name x --data {data}", "there is no query"),
    ],
)
def test_failure_logs_error_and_writes_no_output(
    tickvol, data, output, caplog, line, complaint
):
    assert tickvol(line.format(data=data, output=output)) == 1
    assert complaint in caplog.text
    assert not Path(output).exists()
