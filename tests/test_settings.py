import json
from types import SimpleNamespace

import pytest

from tickvol.config import Config
from tickvol.errors import JobError
from tickvol.session import new_workspace_path, get_shared_dir


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "a.toml",
            'window_size = 30\n[model]\nsplit_strategy = "temporal"\ncolour = 1',
        ),
        (
            "a.json",
            '{"window_size": 30, "model": {"split_strategy": "temporal", "colour": 1}}',
        ),
        ("a.yaml", "features:\n  window_size: 30\nsplit_strategy: temporal\ncolour: 1"),
    ],
)
def test_settings_are_read_from_any_section(tmp_path, caplog, name, text):
    if name.endswith("yaml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    assert Config.load(str(tmp_path / name)) == Config(
        window_size=30, split_strategy="temporal"
    )
    assert "colour" in caplog.text


def test_topics_are_resolved_by_role_with_optional_bootstrap_servers(tmp_path):
    kafka_config = {
        "bootstrap_servers": "a:1",
        "topics": {"raw": "in", "predictions": "out"},
    }
    (tmp_path / "a.json").write_text(
        json.dumps({"kafka": kafka_config, "model_type": "xgboost"})
    )
    (tmp_path / "b.json").write_text(
        json.dumps({"topics": {"features": "some/folder"}})
    )
    assert Config.load(str(tmp_path / "a.json")) == Config(
        model_type="boosted",
        raw_topic="kafka://a:1/in",
        prediction_topic="kafka://a:1/out",
    )
    assert Config.load(str(tmp_path / "b.json")) == Config(feature_topic="some/folder")


@pytest.mark.parametrize(
    "settings",
    [
        {"window_size": 0},
        {"split_strategy": "random"},
        {"validation_split": 0.9},
        {"threshold_percentile": 101},
        {"model_source": "run_id"},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Config(**settings)


def test_workspace_paths_are_unique_and_under_shared_dir(spark):
    first = new_workspace_path(spark, "job")
    second = new_workspace_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
