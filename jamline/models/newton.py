"""Minimise an L2-regularised logistic or hinge loss over a few features, in few passes over the data.

MLlib's solvers take hundreds of passes, and a single sentinel value such as a rainfall of 9999 or 3.4e38 leaves
them several percent short of the optimum. Newton's method is invariant to feature scaling. The hinge loss is
smoothed with a logarithmic barrier so that the same method applies to it.

The solvers take rows of doubles: the sample weight ``share``, which sums to 1, followed by the features and a 1 for
the intercept, each multiplied by the sign of the label. The L2 term ``penalty / 2 * sum(w[:-1] ** 2)`` excludes the
intercept.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.models.convergence import NotConvergedError

# Maps margins to (exact loss, smoothed loss, negated first derivative, square root of the second derivative).
# Both derivatives are of the smoothed loss.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

# The line search evaluates all of these multiples of the Newton step in a single pass.
_STEP_SIZES = (1, 0.5, 0.2, 0.05, 0.01, 1e-3, 1e-4, 1e-6, 4)
_MAX_PASSES = 200

# A single extreme outlier can hold its feature's weight near 0 and cause false convergence. Before stopping, the
# weights of such features are perturbed away from 0 by these amounts to check whether the objective improves.
_LARGE_MAGNITUDE = 1e3
_RELAXATION_FACTORS = (1e-2, 1e-4, 1e-6)

# Derivatives are accumulated with features scaled to at most this magnitude, so that their squares do not overflow.
_MAX_SCALED_VALUE = 1e150


class _ObjectiveEvaluation(NamedTuple):
    """The exact and smoothed objective at one weight vector, with the latter's gradient and Hessian in scaled units."""

    weights: np.ndarray
    exact: float
    smoothed: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimise_logistic(
    rows: DataFrame, penalty: float, tolerance: float = 1e-8
) -> np.ndarray:
    """Return the ``w`` minimising ``sum(share * log(1 + exp(-row @ w)))`` plus the L2 term, to a relative tolerance."""
    solver = _NewtonSolver(rows, penalty)
    return solver.minimise(
        _logistic_loss, solver.origin, lambda evaluation: tolerance * evaluation.exact
    ).weights


def minimise_hinge(
    rows: DataFrame, penalty: float, tolerance: float = 1e-3
) -> np.ndarray:
    """Return the ``w`` minimising ``sum(share * max(0, 1 - row @ w))`` plus the L2 term, to a relative tolerance."""
    solver = _NewtonSolver(rows, penalty)
    weights, width = solver.origin, 0.1
    while True:
        solution = solver.minimise(
            partial(_smoothed_hinge_loss, width=width), weights, lambda _: width / 10
        )
        # At the smoothed minimum, the exact objective is within 2 * width of its own minimum.
        if 2 * width <= tolerance * solution.exact:
            return solution.weights
        weights, width = solution.weights, max(
            width / 8, tolerance * solution.exact / 4
        )


class _NewtonSolver:
    """Newton's method for any smooth, L2-regularised loss over rows premultiplied by the label sign."""

    def __init__(self, rows: DataFrame, penalty: float):
        magnitudes = np.array(
            rows.agg(*(F.max(F.abs(name)) for name in rows.columns[1:])).first()
        )
        self.origin = np.zeros(len(magnitudes))
        self._rows = rows
        self._penalties = np.r_[np.full(len(magnitudes) - 1, penalty), 0]
        self._units = _MAX_SCALED_VALUE / np.maximum(magnitudes, _MAX_SCALED_VALUE)
        self._wide_axes = np.eye(len(magnitudes))[magnitudes > _LARGE_MAGNITUDE]

    def minimise(
        self,
        loss: Loss,
        initial_weights: np.ndarray,
        tolerance: Callable[[_ObjectiveEvaluation], float],
    ) -> _ObjectiveEvaluation:
        """Iterate until the squared Newton decrement is within the tolerance, or raise ``NotConvergedError``."""
        current = self._best(loss, [initial_weights])
        for _ in range(_MAX_PASSES):
            scale = np.sqrt(np.diag(current.hessian))
            step = (
                np.linalg.solve(
                    current.hessian / scale / scale[:, None], current.gradient / scale
                )
                / scale
            )
            squared_decrement = step @ current.gradient
            if not squared_decrement <= tolerance(current):
                current = self._best(
                    loss,
                    [
                        current.weights - step_size * step * self._units
                        for step_size in _STEP_SIZES
                    ],
                )
                continue
            directions = self._wide_axes * np.sign(current.weights)
            trials = [
                current.weights + amount * direction
                for direction in directions
                for amount in _RELAXATION_FACTORS
            ]
            perturbed = self._best(loss, trials) if trials else current
            if not perturbed.smoothed < current.smoothed - 2 * squared_decrement:
                return current
            current = perturbed
        raise NotConvergedError(
            f"the objective was still falling at {current.exact:g} after {_MAX_PASSES} passes"
        )

    def _best(self, loss: Loss, trials: list[np.ndarray]) -> _ObjectiveEvaluation:
        """Evaluate all trial weights in one pass and return the best. Each task emits a few hundred sums at any input size."""
        aggregate_partition = partial(_compute_partial_sums, loss, trials, self._units)
        partial_sums = self._rows.mapInArrow(
            aggregate_partition, "entry bigint, value double"
        )
        totals = [
            total
            for _, total in sorted(partial_sums.groupBy("entry").sum("value").collect())
        ]
        evaluations = map(self._point, trials, np.reshape(totals, (len(trials), -1)))
        return min(
            evaluations,
            key=lambda evaluation: (
                evaluation.smoothed if np.isfinite(evaluation.smoothed) else np.inf
            ),
        )

    def _point(self, weights: np.ndarray, sums: np.ndarray) -> _ObjectiveEvaluation:
        (exact, smoothed), loss_gradient, loss_hessian = np.split(
            sums, [2, 2 + len(weights)]
        )
        l2_term = self._penalties @ weights**2 / 2
        hessian = loss_hessian.reshape(len(weights), -1) + np.diag(
            self._penalties * self._units**2
        )
        gradient = loss_gradient + self._penalties * weights * self._units
        return _ObjectiveEvaluation(
            weights, exact + l2_term, smoothed + l2_term, gradient, hessian
        )


def _compute_partial_sums(
    loss: Loss,
    trials: list[np.ndarray],
    units: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (np.column_stack(batch.columns) for batch in batches)
    # Overflow is safe to ignore: a trial with a non-finite objective is ranked last.
    with np.errstate(over="ignore", invalid="ignore"):
        sums = sum(
            np.concatenate(
                [_compute_loss_sums(loss, matrix, weights, units) for weights in trials]
            )
            for matrix in matrices
        )
    if np.ndim(sums):
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})


def _compute_loss_sums(
    loss: Loss, matrix: np.ndarray, weights: np.ndarray, units: np.ndarray
) -> np.ndarray:
    sample_weights = matrix[:, 0]
    signed_features = matrix[:, 1:]
    exact, smoothed, neg_slopes, sqrt_curvatures = loss(signed_features @ weights)
    hessian_factor = (
        signed_features * units * (np.sqrt(sample_weights) * sqrt_curvatures)[:, None]
    )
    return np.r_[
        sample_weights @ exact,
        sample_weights @ smoothed,
        -(sample_weights * neg_slopes) @ (signed_features * units),
        (hessian_factor.T @ hessian_factor).ravel(),
    ]


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    losses = np.logaddexp(0, -margins)
    neg_slopes = -np.expm1(-losses)
    return losses, losses, neg_slopes, np.sqrt(neg_slopes * np.exp(-losses))


def _smoothed_hinge_loss(margins: np.ndarray, width: float) -> tuple[np.ndarray, ...]:
    hinge = np.maximum(1 - margins, 0)
    half_distance = np.abs(1 - margins) / 2
    radius = np.hypot(width, half_distance)
    smoothed = (
        hinge + width**2 / (radius + half_distance) - width * np.log(width + radius)
    )
    tail_slope = width / (width + radius + half_distance)
    sqrt_curvatures = np.sqrt(width / radius) / np.sqrt(width + radius) / 2
    return (
        hinge,
        smoothed,
        np.where(margins < 1, 1 - tail_slope, tail_slope),
        sqrt_curvatures,
    )
