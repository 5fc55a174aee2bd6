"""Save and load detectors.

A store is either a folder with ``<name>/model.json`` and ``<name>/threshold.json``, as written by
training, or a Parquet table with one row per model.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickvol.errors import ModelError
from tickvol.functions.numeric import flag
from tickvol.models.detectors import (
    THRESHOLD_STD,
    BoostedTrees,
    Calibrated,
    CalibratedMember,
    Detector,
    Logistic,
    ZScoreRule,
)
from tickvol.models.trees import Node
from tickvol.operators.ranking import DEFAULT_THRESHOLD
from tickvol.schemas import FEATURES, TABLE_SCHEMAS
from tickvol.sources import files
from tickvol.sources.tables import table_path

MODEL_NAMES = (
    "baseline",
    "logistic",
    "boosted",
    "logistic_calibrated",
    "boosted_calibrated",
)
CALIBRATED_SUFFIX = "_calibrated"


@dataclass(frozen=True)
class StoredModel:
    """A detector with the spike threshold it was trained for and its tuned decision threshold."""

    name: str
    detector: Detector
    tau: float | None
    optimal_threshold: float | None = None

    @property
    def decision_threshold(self) -> float:
        """The baseline's volatility threshold, else the tuned or default probability threshold."""
        if isinstance(self.detector, ZScoreRule):
            return self.detector.threshold
        return (
            DEFAULT_THRESHOLD
            if self.optimal_threshold is None
            else self.optimal_threshold
        )

    def score(self, df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add ``probability`` and ``prediction``, using the model's threshold by default."""
        return self.decide(
            df.withColumn("probability", self.detector.probability()), threshold
        )

    def decide(self, scored_df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add ``prediction`` to scored rows. The baseline always uses its z-score rule."""
        if isinstance(self.detector, ZScoreRule):
            return scored_df.withColumn("prediction", flag(self.detector.fires()))
        threshold = self.decision_threshold if threshold is None else threshold
        return scored_df.withColumn("prediction", flag(col("probability") >= threshold))


class ModelStore:
    """Reads and writes model artifacts at a storage location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.location = location

    @classmethod
    def among_tables(cls, spark: SparkSession, data_dir: str) -> ModelStore:
        """Return the store backed by the ``model_artifacts`` table under ``data_dir``."""
        return cls(spark, table_path(data_dir, "model_artifacts"))

    def save(self, model: StoredModel) -> None:
        """Save a model as JSON, so that the reloaded model produces identical probabilities."""
        model_dir = f"{self.location}/{model.name}"
        thresholds = {"optimal_threshold": model.optimal_threshold, "tau": model.tau}
        files.write_json(self._spark, f"{model_dir}/threshold.json", thresholds)
        document = {**_to_document(model.detector), "tau": model.tau}
        files.write_json(self._spark, f"{model_dir}/model.json", document)

    def load(self, name: str) -> StoredModel:
        """Load a model by name, raising :class:`ModelError` if it is missing or incomplete."""
        document = self._from_folder(name) or self._from_table(name)
        if document is None:
            raise ModelError(f"there is no model {name!r} in {self.location}")
        try:
            detector = _from_document(name, document)
        except (KeyError, TypeError, ValueError) as error:
            raise ModelError(
                f"model {name!r} in {self.location} is incomplete: {error}"
            ) from error
        return StoredModel(
            name, detector, document.get("tau"), document.get("optimal_threshold")
        )

    def _from_folder(self, name: str) -> dict | None:
        model_dir = f"{self.location}/{name}"
        document = files.read_json(self._spark, f"{model_dir}/model.json")
        if document is None:
            return None
        return {
            **document,
            **(files.read_json(self._spark, f"{model_dir}/threshold.json") or {}),
        }

    def _from_table(self, name: str) -> dict | None:
        if not files.exists(self._spark, self.location):
            return None
        reader = self._spark.read.schema(TABLE_SCHEMAS["model_artifacts"])
        artifacts_df = reader.parquet(self.location, pathGlobFilter="*.parquet")
        rename_map = {f"z_{key}": key for key in ("mean", "std", "threshold")}
        row = (
            artifacts_df.withColumnsRenamed(rename_map)
            .where(col("model_name") == name)
            .first()
        )
        return None if row is None else row.asDict(recursive=True)


def _to_document(detector: Detector) -> dict:
    match detector:
        case ZScoreRule():
            return {**asdict(detector), "threshold_std": THRESHOLD_STD}
        case BoostedTrees(intercept, nodes, gains):
            return {
                "intercept": intercept,
                "gains": gains,
                "nodes": [n._asdict() for n in nodes],
            }
        case Calibrated(members):
            return {
                "members": [
                    {**_to_document(d), "platt_a": a, "platt_b": b}
                    for d, a, b in members
                ]
            }
        case _:
            return asdict(detector)


def _from_document(name: str, document: dict) -> Detector:
    if name not in MODEL_NAMES:
        raise ValueError(f"its name must be one of {MODEL_NAMES}")
    if name.endswith(CALIBRATED_SUFFIX):
        base = name.removesuffix(CALIBRATED_SUFFIX)
        members = (
            CalibratedMember(
                _from_document(base, doc), *_read_floats(doc, "platt_a", "platt_b")
            )
            for doc in document.get("members") or [document]
        )
        return Calibrated(tuple(members))
    if name == "baseline":
        return ZScoreRule(*_read_floats(document, "mean", "std", "threshold"))
    (intercept,) = _read_floats(document, "intercept")
    if name == "logistic":
        weights = document.get("coefficients") or ()
        if len(weights) != len(FEATURES):
            raise ValueError(
                f"it has {len(weights)} coefficients for {len(FEATURES)} features"
            )
        return Logistic(
            intercept, _read_floats(dict(zip(FEATURES, weights)), *FEATURES)
        )
    nodes = tuple(Node(**node) for node in document.get("nodes") or ())
    if not nodes:
        raise ValueError("it has no tree nodes")
    ensemble = BoostedTrees(
        intercept, nodes, tuple(document.get("gains", BoostedTrees.gains))
    )
    for tree in ensemble.trees():
        _validate_tree(tree)
    return ensemble


def _read_floats(document: dict, *keys: str) -> tuple[float, ...]:
    for key in keys:
        if document.get(key) is None or not math.isfinite(document[key]):
            raise ValueError(f"{key} is not a finite number")
    return tuple(float(document[key]) for key in keys)


def _validate_tree(unvisited: dict[int, Node]) -> None:
    stack = [0]
    while stack:
        node = unvisited.pop(stack.pop(), None)
        if node is None:
            raise ValueError("a tree leads to a node that is missing or already used")
        if node.leaf is None:
            if node.cut is None or node.feature_no not in range(len(FEATURES)):
                raise ValueError(
                    f"node {node.node_no} of tree {node.tree_no} has no valid test"
                )
            stack += [node.left_no, node.right_no]
