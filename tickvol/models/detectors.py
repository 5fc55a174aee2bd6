"""Spike detectors, implemented as column expressions over the seven feature columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, least, lit

from tickvol.functions.numeric import finite_or_zero, sigmoid
from tickvol.models.trees import LeafLookup, Node
from tickvol.schemas import FEATURES

# The baseline flags volatility this many standard deviations above its training mean.
THRESHOLD_STD = 2.0
BASELINE_FEATURE = "rolling_std_returns"


def model_inputs() -> list[Column]:
    """Return the feature columns in model order, replacing null, NaN and infinity with 0."""
    return [finite_or_zero(name) for name in FEATURES]


def baseline_input() -> Column:
    """Return the single feature column used by the baseline."""
    return finite_or_zero(BASELINE_FEATURE)


def logistic_probability(
    intercept: Column | float, weights: Sequence[Column | float]
) -> Column:
    """Return the logistic regression probability, given an intercept and one weight per feature."""
    terms = (x * weight for x, weight in zip(model_inputs(), weights, strict=True))
    return sigmoid(intercept + sum(terms))


@dataclass(frozen=True)
class ZScoreRule:
    """Baseline detector that predicts a spike when recent volatility is unusually high."""

    mean: float
    std: float
    threshold: float

    def fires(self) -> Column:
        return baseline_input() >= self.threshold

    def probability(self) -> Column:
        """Return a smooth ranking score that equals 0.5 at the threshold."""
        return sigmoid(self._z_score() - THRESHOLD_STD)

    def capped_probability(self) -> Column:
        """Return the conservative batch inference score: the z-score clipped to [0, 1], halved."""
        return least(greatest(self._z_score(), lit(0.0)), lit(1.0)) / 2

    def importances(self) -> list[float]:
        """Return 1 for the baseline feature and 0 for all others."""
        return [float(name == BASELINE_FEATURE) for name in FEATURES]

    def _z_score(self) -> Column:
        return (baseline_input() - self.mean) / (self.std + 1e-8)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on the unscaled features."""

    intercept: float
    coefficients: tuple[float, ...]

    def probability(self) -> Column:
        return logistic_probability(self.intercept, self.coefficients)

    def importances(self) -> list[float]:
        """Return the absolute value of each feature's coefficient."""
        return [abs(weight) for weight in self.coefficients]


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose leaf values sum to the log-odds. ``gains`` is total gain per feature."""

    intercept: float
    nodes: tuple[Node, ...]
    gains: tuple[float, ...] = (0.0,) * len(FEATURES)

    def trees(self) -> list[dict[int, Node]]:
        """Return each tree's nodes keyed by node number, in tree order. Node 0 is the root."""
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree_no][node.node_no] = node
        return [trees[tree_no] for tree_no in sorted(trees)]

    def probability(self) -> Column:
        """Score with NumPy in an Arrow UDF, as thousands of branches are too many for codegen."""
        lookup = LeafLookup(self.trees(), len(FEATURES))

        @arrow_udf("double")
        def sum_of_leaves(*columns: pa.Array) -> pa.Array:
            return pa.array(lookup.total([column.to_numpy() for column in columns]))

        return sigmoid(self.intercept + sum_of_leaves(*model_inputs()))

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total gain, or all zeros if no tree splits."""
        return [gain / (sum(self.gains) or 1.0) for gain in self.gains]


class CalibratedMember(NamedTuple):
    """A detector and the Platt scaling parameters that map its scores to probabilities."""

    detector: Logistic | BoostedTrees
    platt_a: float
    platt_b: float


@dataclass(frozen=True)
class Calibrated:
    """Ensemble that averages one or more Platt-calibrated detectors."""

    members: tuple[CalibratedMember, ...]

    def probability(self) -> Column:
        scores = [
            platt_scale(detector.probability(), a, b) for detector, a, b in self.members
        ]
        return sum(scores) / len(scores)

    def importances(self) -> list[float]:
        """Return the feature importances averaged across members."""
        return np.mean(
            [member.detector.importances() for member in self.members], axis=0
        ).tolist()


Detector = ZScoreRule | Logistic | BoostedTrees | Calibrated


def platt_scale(score: Column, a: Column | float, b: Column | float) -> Column:
    """Apply Platt scaling to a score: ``1 / (1 + exp(a * score + b))``."""
    return sigmoid(-(a * score + b))
