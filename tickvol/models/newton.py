"""Logistic fits by Newton's method, with one aggregate over the rows per step.

The features span five orders of magnitude and the penalty applies to them unscaled, which makes
gradient methods crawl. With so few inputs the exact Hessian is cheap, and a handful of passes
reach the minimum. Separate models, such as one per fold, share those passes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tickvol.frames import BROADCAST_ROWS, cached, create_local_df

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# The last step is taken once it promises to lower the objective by less than this share.
TOLERANCE = 1e-10


@dataclass(frozen=True)
class ClassTerms:
    """The loss weight and the target probability of the negative and the positive rows."""

    weights: tuple[float, float] = (1.0, 1.0)
    targets: tuple[float, float] = (0.0, 1.0)


class Fit:
    """One model on its way to the minimum. ``point`` is the intercept, then the coefficients."""

    def __init__(
        self, class_sizes: Sequence[int], terms: ClassTerms, inputs: int, l2: float
    ):
        self.n_rows = sum(class_sizes)
        self.terms = terms
        self.objective = np.inf
        self.converged = False
        self.iterations = 0
        prior = np.average(
            terms.targets, weights=np.multiply(class_sizes, terms.weights)
        )
        self.point = np.r_[np.log(prior / (1 - prior)), np.zeros(inputs)]
        self._step = np.zeros(inputs + 1)
        self._penalty = np.r_[0.0, np.full(inputs, l2)]

    @property
    def trial(self) -> np.ndarray:
        """The point at which the loss is to be measured next."""
        return self.point + self._step

    def advance(
        self, loss: float, gradient: Sequence[float], curvature: Sequence[float]
    ) -> None:
        """Accept the trial point and plan the next step, or halve a step that overshot."""
        self.iterations += 1
        trial = self.trial
        objective = loss + self._penalty @ trial**2 / 2
        if not objective <= self.objective * (1 + TOLERANCE):
            self._step /= 2
            return
        hessian = np.diag(self._penalty)
        hessian[np.triu_indices(len(trial))] += curvature
        hessian += np.triu(hessian, 1).T
        slope = gradient + self._penalty * trial
        scale = np.sqrt(np.maximum(hessian.diagonal(), np.finfo(float).tiny))
        step = (
            -np.linalg.lstsq(hessian / scale / scale[:, None], slope / scale)[0] / scale
        )
        gain = -slope @ step / 2
        self.converged = bool(gain <= TOLERANCE * objective)
        if self.converged:
            self.point, self.objective = trial + step, objective - gain
        else:
            self.point, self.objective, self._step = trial, objective, step


def fit_logistic_regression(
    rows: DataFrame,
    inputs: Sequence[Column],
    model: Column,
    class_terms: Callable[[int, int], ClassTerms],
    l2: float,
) -> dict[Hashable, Fit]:
    """Minimise weighted cross-entropy plus ``l2 / 2`` times the coefficients' squared length.

    There is one fit for each value of ``model`` whose rows hold both values of ``label``, 0 and 1.
    ``class_terms`` gets its numbers of negative and positive rows.
    """
    names = [f"x{position}" for position in range(1, len(inputs) + 1)]
    with cached(
        rows.select(model, "label", *inputs).toDF("model", "label", *names)
    ) as design:
        tally = design.groupBy("model").agg(count("*") - F.sum("label"), F.sum("label"))
        fits = {
            key: Fit(sizes, class_terms(*sizes), len(inputs), l2)
            for key, *sizes in tally.collect()
            if all(sizes)
        }
        _minimize_loss(design, ["1", *names], fits)
    return fits


def _minimize_loss(
    design: DataFrame, terms: Sequence[str], fits: dict[Hashable, Fit]
) -> None:
    for iteration in range(MAX_ITERATIONS):
        unsettled = {key: fit for key, fit in fits.items() if not fit.converged}
        if not unsettled:
            log.info(
                "%d logistic fit(s) converged after %d iterations", len(fits), iteration
            )
            return
        for key, *sums in _aggregate_loss_terms(design, terms, unsettled).collect():
            fits[key].advance(*sums)
    log.warning("A logistic fit did not converge within %d iterations", MAX_ITERATIONS)


def _aggregate_loss_terms(
    design: DataFrame, terms: Sequence[str], fits: dict[Hashable, Fit]
) -> DataFrame:
    """Per model: loss, gradient and the Hessian's upper triangle at its trial point."""
    trials = create_local_df(
        design.sparkSession,
        (
            (
                key,
                label,
                fit.terms.weights[label],
                fit.terms.targets[label],
                fit.trial.tolist(),
            )
            for key, fit in fits.items()
            for label in (0, 1)
        ),
        f"model {dict(design.dtypes)['model']}, label int, weight double, target double, "
        "point array<double>",
    )
    if len(fits) <= BROADCAST_ROWS:
        trials = broadcast(trials)
    margin = " + ".join(
        f"point[{position}] * {term}" for position, term in enumerate(terms)
    )
    products = [
        f"{a} * {b}" for position, a in enumerate(terms) for b in terms[position:]
    ]
    return (
        design.join(trials, ["model", "label"])
        .selectExpr("*", f"{margin} AS margin")
        .selectExpr("*", "exp(-abs(margin)) AS odds")
        .selectExpr(
            "*",
            "weight * (log1p(odds) + margin * (int(margin > 0) - target)) AS loss",
            "weight * (if(margin > 0, 1, odds) / (1 + odds) - target) AS slope",
            "weight * odds / ((1 + odds) * (1 + odds)) AS bend",
        )
        .groupBy("model")
        .agg(
            F.sum("loss"),
            expr(
                f"array({', '.join(f'sum(slope * {term})' for term in terms)}) AS gradient"
            ),
            expr(
                f"array({', '.join(f'sum(bend * {term})' for term in products)}) AS curvature"
            ),
        )
    )
