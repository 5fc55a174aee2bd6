import json
import math
from pathlib import Path

import pytest

from tests.awkward_tables import MODELS
from tests.builders import table
from tests.comparison import assert_same_rows
from tickvol.config import Config
from tickvol.errors import JobError
from tickvol.jobs.registry import export_runs, import_runs
from tickvol.operators.runs import Registry, serving_models

EDGE_CASE_KEYS = [
    "a/b",
    "..",
    ".",
    "",
    "%",
    "%2F",
    "A",
    "a",
    "_x.y",
    "a b+c*",
    "é板",
    "x.gz",
    "meta.yaml",
]


def run(
    run_id: str, start: int = 1, stage: str = "active", experiment: str = "1"
) -> tuple:
    return (
        run_id,
        experiment,
        f"study {experiment}",
        'a: "b"\n',
        None,
        "FINISHED",
        start,
        9,
        stage,
    )


def registry(spark, runs, attributes=(), metrics=()) -> Registry:
    return Registry(
        table(spark, "model_runs", runs),
        table(spark, "run_attributes", attributes),
        table(spark, "run_metrics", metrics),
    )


def read_file_contents(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def test_export_import_round_trip_preserves_edge_case_keys_and_values(
    spark, tmp_path, output
):
    attributes = [("r", "param", key, f" {key}\r\n板\n") for key in EDGE_CASE_KEYS]
    attributes += [
        ("r", "tag", "a", None),
        ("gone", "tag", "a", "x"),
        ("unknown", "tag", "a", "x"),
    ]
    metrics = [
        ("r", "m", 0.1 + 0.2, 5, 1),
        ("r", "m", 9.0, 5, 0),
        ("r", "n", math.nan, 1, 0),
    ]
    metrics.append(("r", "i", -math.inf, 1, 0))
    runs = [run("r"), run("bare"), run("gone", 1, "deleted")]
    source = registry(spark, runs, attributes, metrics)
    store = tmp_path / "the store"

    assert_same_rows(
        export_runs(source, str(store)),
        [
            ("r", "1", "1/r", len(EDGE_CASE_KEYS), 1, 3),
            ("bare", "1", "1/bare", 0, 0, 0),
        ],
    )
    first_export = read_file_contents(store)
    export_runs(source, str(store))
    assert read_file_contents(store) == first_export
    assert (
        store / "1/meta.yaml"
    ).read_text() == 'experiment_id: "1"\nname: "study 1"\n'
    assert (
        'run_name: "a: \\"b\\"\\n"\nuser_name: null\n'
        in (store / "1/r/meta.yaml").read_text()
    )

    # Simulate corruption: metric files that lack the three expected numeric fields.
    for name, text in {
        "empty": "",
        "short": "1.0\n2\n",
        "text": "high\n1\n2\n",
    }.items():
        (store / "1/r/metrics" / name).write_text(text)
    expected = [
        (*row[:3], "1", row[3] or "", None, None, None) for row in attributes[:-2]
    ]
    latest = {"m": (0.1 + 0.2, 5, 1), "n": (None, 1, 0), "i": (-math.inf, 1, 0)}
    expected += [
        ("r", "metric", key, "1", None, *entry) for key, entry in latest.items()
    ]
    assert_same_rows(import_runs(spark, str(store), output), expected, tolerance=0)
    assert json.loads(Path(output, "import.json").read_text()) == {"n_malformed": 3}
    assert spark.read.parquet(f"{output}/params").count() == len(EDGE_CASE_KEYS)


def test_failed_run_export_is_logged_and_skipped(spark, output, caplog):
    source = registry(
        spark, [run("good"), run("bad")], [("bad", "tag", "x" * 300, "too long")]
    )
    assert [row.run_id for row in export_runs(source, output).collect()] == ["good"]
    assert "Run bad could not be exported" in caplog.text


def test_experiment_must_exist_and_have_active_runs(spark):
    source = registry(spark, [run("a"), run("b", 1, "deleted", "2")])
    assert source.of_experiment("study 1").runs.count() == 1
    with pytest.raises(JobError, match="has no active runs"):
        source.of_experiment("study 2")
    with pytest.raises(JobError, match="is unknown"):
        source.of_experiment("study 3")


@pytest.mark.parametrize(
    ("config", "main", "rollback"),
    [
        (Config(model_source="latest"), ("registry", "newest-r"), ("local", "local")),
        (
            Config(model_source="run_id", run_id="old"),
            ("none", "unknown"),
            ("registry", "old"),
        ),
        (Config(model_source="local"), ("none", "unknown"), ("local", "local")),
    ],
)
def test_config_selects_serving_model_source(spark, config, main, rollback):
    attributes = [
        ("old", "param", "model_type", "logistic"),
        ("newest-run", "param", "model_type", "boosted"),
    ]
    source = registry(spark, [run("old", 1), run("newest-run", 2)], attributes)
    served = serving_models(source, table(spark, "model_artifacts", MODELS[:2]), config)
    assert_same_rows(
        served.select("model_variant", "loaded_from", "model_version"),
        [("ml", *main), ("baseline", *rollback)],
    )
