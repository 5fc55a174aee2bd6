"""Configuration shared by the feature, training and scoring jobs."""

from __future__ import annotations

import json
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, fields
from fractions import Fraction
from pathlib import Path

log = logging.getLogger(__name__)

SPLIT_STRATEGIES = ("temporal", "stratified_temporal")
MODEL_SOURCES = ("local", "latest", "run_id")
MODEL_TYPES = ("logistic", "boosted")
MODEL_TYPE_ALIASES = {"xgboost": "boosted"}
KAFKA_PREFIX = "kafka://"
# Maps each key of the ``topics`` section to its Config field.
TOPIC_ROLES = {
    "raw": "raw_topic",
    "features": "feature_topic",
    "predictions": "prediction_topic",
}


def to_exact_fraction(number: float) -> Fraction:
    """Convert ``number`` to a fraction via its decimal string to avoid floating-point error."""
    return Fraction(str(number))


@dataclass(frozen=True)
class Config:
    """Job configuration. Durations are in seconds unless the field name says otherwise.

    ``train_test_split`` is the fraction of rows before the test period. ``validation_split`` is the
    fraction of all rows held out for validation, taken immediately before the test period.
    Unset topics default to a directory under the job's output. Streaming jobs process a backlog
    in micro-batches of up to ``max_batch_bytes`` of stored input.
    """

    window_size: int = 60
    prediction_horizon: int = 60
    allowed_lateness: int = 10
    train_test_split: float = 0.8
    validation_split: float = 0.1
    threshold_percentile: float = 95
    split_strategy: str = "stratified_temporal"
    min_positive_ratio: float = 0.01
    random_seed: int = 42
    experiment_name: str = "spike_detection"
    model_source: str = "latest"
    run_id: str | None = None
    model_type: str = "boosted"
    use_calibrated: bool = False
    raw_topic: str | None = None
    feature_topic: str | None = None
    prediction_topic: str | None = None
    max_batch_bytes: int = 1 << 30
    search_depths: Sequence[int] = (4, 6)
    search_learning_rates: Sequence[float] = (0.05, 0.1)
    max_model_age_days: float = 30

    def __post_init__(self) -> None:
        choices = {
            "split_strategy": SPLIT_STRATEGIES,
            "model_source": MODEL_SOURCES,
            "model_type": MODEL_TYPES,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if (
            min(self.window_size, self.prediction_horizon) <= 0
            or self.allowed_lateness < 0
        ):
            raise ValueError(
                "window and horizon must be positive and lateness not negative"
            )
        if self.max_batch_bytes < 1:
            raise ValueError("max_batch_bytes must be positive")
        param_grid = self.search_depths, self.search_learning_rates
        if any(min(values, default=0) <= 0 for values in param_grid):
            raise ValueError(
                "search_depths and search_learning_rates must list positive numbers"
            )
        if not 0 <= self.validation_split < self.train_test_split <= 1:
            raise ValueError("expected 0 <= validation_split < train_test_split <= 1")
        if not 0 <= self.threshold_percentile <= 100:
            raise ValueError("threshold_percentile must lie between 0 and 100")
        if self.model_source == "run_id" and not self.run_id:
            raise ValueError("model_source 'run_id' needs a run_id")

    @property
    def model_name(self) -> str:
        """Name under which the configured model is stored."""
        return (
            f"{self.model_type}_calibrated" if self.use_calibrated else self.model_type
        )

    @property
    def train_share(self) -> Fraction:
        return to_exact_fraction(self.train_test_split) - to_exact_fraction(
            self.validation_split
        )

    @property
    def val_share(self) -> Fraction:
        return to_exact_fraction(self.validation_split)

    @property
    def test_share(self) -> Fraction:
        return 1 - to_exact_fraction(self.train_test_split)

    @classmethod
    def load(cls, path: str) -> Config:
        """Load a TOML, JSON or YAML file. Settings may be top-level or nested in any section.

        Topics can also be listed by role under ``topics``; these are treated as Kafka topics if
        ``bootstrap_servers`` is set.
        """
        settings = {}
        for name, value in _parse_config_file(Path(path)).items():
            is_section = isinstance(value, dict) and name != "topics"
            settings.update(value if is_section else {name: value})
        servers = settings.pop("bootstrap_servers", None)
        topic_prefix = f"{KAFKA_PREFIX}{servers}/" if servers else ""
        for role, topic in settings.pop("topics", {}).items():
            settings[TOPIC_ROLES.get(role, role)] = topic_prefix + topic
        if settings.get("model_type") in MODEL_TYPE_ALIASES:
            settings["model_type"] = MODEL_TYPE_ALIASES[settings["model_type"]]
        known_keys = {field.name for field in fields(cls)}
        if unknown_keys := sorted(settings.keys() - known_keys):
            log.warning(
                "Ignoring unknown settings in %s: %s", path, ", ".join(unknown_keys)
            )
        return cls(**{name: settings[name] for name in settings.keys() & known_keys})


DEFAULTS = Config()


def _parse_config_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"reading {path} needs PyYAML; use TOML or JSON instead"
        ) from error
    return yaml.safe_load(text) or {}
