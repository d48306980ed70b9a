"""L2 logistic regression on a few dense features.

With few features, a scan can sum the Hessian as cheaply as the gradient. Newton's method then reaches
the exact optimum in about six scans, where MLlib's L-BFGS takes twenty to forty, and any number of
penalties and feature subsets can share those scans.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypedDict

import numpy as np
from pyspark.sql import Column, DataFrame

from lendlens.errors import ConvergenceError, NotEnoughData
from lendlens.functions.numeric import sigmoid
from lendlens.functions.vectors import expit
from lendlens.operators.core.blocks import Blocks
from lendlens.operators.core.moments import Moments, safe_reciprocal
from lendlens.operators.models.base import Examples
from lendlens.operators.models.linear import LinearModel
from lendlens.operators.prepare.scaling import Scaler

MAX_STEPS = 200
# Newton's method converges quadratically, so the remaining error is about the square of the last step.
STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticModel(LinearModel):
    """Fitted logistic regression that scores with the sigmoid of the margin. ``log_loss`` is the total training loss."""

    log_loss: float

    def probability(self) -> Column:
        return sigmoid(self.margin())

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        return df.withColumn(output, self.probability())


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises ``c`` times the summed log-loss plus half the squared norm of the coefficients.

    The intercept is not regularised. ``balanced`` gives both classes the same total weight.
    """

    c: float = 1.0
    balanced: bool = False
    standardise: bool = True

    def fit(self, examples: Examples) -> LogisticModel:
        with logistic_fits(examples) as solver:
            return solver.fit([(self, examples.features)])[0]


class _SolverState(TypedDict, total=False):
    """Solver state for one regression: column selection and scaling, current parameters (``point``) and last step."""

    columns: list[int]
    shift: np.ndarray
    scale: np.ndarray
    class_weights: np.ndarray
    penalty: np.ndarray
    point: np.ndarray
    step: np.ndarray
    loss: float
    objective: float


def _compute_newton_terms(block: np.ndarray, problems: Sequence[_SolverState]) -> list:
    """Return the loss, gradient and Hessian of each problem at its current ``point``, with the intercept first."""
    label, terms = block[:, -1], []
    for problem in problems:
        design = np.ones((len(block), len(problem["point"])))
        design[:, 1:] = (block[:, problem["columns"]] - problem["shift"]) * problem[
            "scale"
        ]
        weight = problem["class_weights"][label.astype(int)]
        margin = design @ problem["point"]
        probability = expit(margin)
        loss = weight @ (np.logaddexp(0, margin) - label * margin)
        gradient = (weight * (probability - label)) @ design
        hessian = (design.T * (weight * probability * (1 - probability))) @ design
        terms.append([loss, gradient, hessian])
    return terms


@dataclass(frozen=True)
class LogisticBatchSolver:
    """Fits multiple logistic regressions in shared scans over cached examples."""

    blocks: Blocks
    moments: Moments

    def fit(
        self, requests: Sequence[tuple[LogisticLearner, Sequence[str]]]
    ) -> list[LogisticModel]:
        """Fit one model for each (learner, features) pair."""
        problems = [self._problem(*request) for request in requests]
        active = problems
        for _ in range(MAX_STEPS):
            totals = self.blocks.total(_compute_newton_terms, active)
            active = [
                problem
                for problem, terms in zip(active, totals)
                if _take_newton_step(problem, *terms) > STEP_TOLERANCE
            ]
            if not active:
                return [
                    _build_model(features, problem)
                    for (_, features), problem in zip(requests, problems)
                ]
        raise ConvergenceError(
            f"A logistic regression has not settled after {MAX_STEPS} steps."
        )

    def _problem(
        self, learner: LogisticLearner, features: Sequence[str]
    ) -> _SolverState:
        columns = [self.moments.columns.index(feature) for feature in features]
        mean = self.moments.mean[columns]
        sd = self.moments.sd[columns]
        positive_rate = self.moments.mean[-1]
        class_weights = (
            0.5 / np.array([1 - positive_rate, positive_rate])
            if learner.balanced
            else np.ones(2)
        )
        prior_log_odds = np.log(
            class_weights[1] * positive_rate / (class_weights[0] * (1 - positive_rate))
        )
        return {
            "columns": columns,
            "shift": mean if learner.standardise else np.zeros(len(columns)),
            "scale": (
                safe_reciprocal(sd) if learner.standardise else np.ones(len(columns))
            ),
            "class_weights": class_weights,
            "penalty": np.append(0.0, np.full(len(columns), 1 / learner.c)),
            "point": np.append(prior_log_odds, np.zeros(len(columns))),
            "objective": np.inf,
        }


def _take_newton_step(
    problem: _SolverState, loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> float:
    """Take a Newton step, or backtrack by half if the last one increased the objective. Return the step size."""
    point = problem["point"]
    penalty = problem["penalty"]
    objective = loss + penalty @ point**2 / 2
    if objective > problem["objective"] * (1 + 1e-12):
        problem.update(step=problem["step"] / 2, point=point + problem["step"] / 2)
    else:
        step = np.linalg.solve(hessian + np.diag(penalty), gradient + penalty * point)
        problem.update(step=step, point=point - step, objective=objective, loss=loss)
    return np.abs(problem["step"]).max()


def _build_model(features: Sequence[str], problem: _SolverState) -> LogisticModel:
    scaler = Scaler(
        list(features),
        problem["shift"].tolist(),
        safe_reciprocal(problem["scale"]).tolist(),
    )
    intercept, *coefficients = problem["point"].tolist()
    return LogisticModel(scaler, coefficients, intercept, float(problem["loss"]))


@contextmanager
def logistic_fits(examples: Examples) -> Iterator[LogisticBatchSolver]:
    """Yield a batch solver, caching the examples until the context exits. Features must have no missing values."""
    columns = [*examples.features, examples.label]
    with Blocks.of(examples.rows, columns) as blocks:
        moments = Moments.of_blocks(blocks, columns)
        if incomplete_columns := [
            column
            for column, mean in zip(columns, moments.mean)
            if not np.isfinite(mean)
        ]:
            raise ValueError(
                f"Fill or drop the missing values of {', '.join(incomplete_columns)} before fitting."
            )
        if not moments.sd[-1]:
            raise NotEnoughData(f"Both classes of {examples.label} are needed.")
        yield LogisticBatchSolver(blocks, moments)
