"""Class-balanced logistic regression using a distributed Newton's method.

Unscaled amounts, the -999 missing-value sentinel and near-collinear features such as age and date of birth make this
problem ill-conditioned. MLlib's quasi-Newton solver needs hundreds of scans to converge. With a few dozen features
the full Hessian is a small aggregate over the rows, and about ten scans reach the optimum.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from riskloom.models.predictors import LinearPredictor, sigmoid
from riskloom.training.blocks import Block
from riskloom.training.dataset import FitSpec, FitResult, DataProfile, TrainingSet
from riskloom.training.passes import aggregate_blocks


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for minimising ``c`` times the weighted log loss plus a regularisation penalty.

    The penalty is the ``l1`` norm or half the squared ``l2`` norm of the weights.
    """

    c: float = 1.0
    penalty: str = "l2"
    max_iterations: int = 2000
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError("penalty must be 'l1' or 'l2', and c positive")


def fit_logistic(data: TrainingSet, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Run all fits with one shared scan per iteration, until each converges or reaches its iteration limit."""
    solvers = [_NewtonSolver(fit, data.profile(fit.held_out)) for fit in fits]
    while active_solvers := {
        index: solver for index, solver in enumerate(solvers) if not solver.done
    }:
        probes = {
            index: (solver.held_out, solver.profile, solver.probe)
            for index, solver in active_solvers.items()
        }
        byte_sizes = [8 * (len(data.features) + 2) ** 2] * len(active_solvers)
        for index, derivatives in aggregate_blocks(
            data.blocks, partial(_compute_loss_derivatives, probes), byte_sizes
        ).items():
            active_solvers[index].advance(*derivatives)
    return [solver.result() for solver in solvers]


class _NewtonSolver:
    """Solver state for one fit. Features are standardised, and the penalty is rescaled to preserve the optimum.

    ``point`` is the current iterate and ``probe`` is the next candidate to evaluate. Each holds one weight per
    feature followed by the intercept, which is not penalised.
    """

    def __init__(self, fit: FitSpec, profile: DataProfile):
        self.params = fit.params
        self.held_out = fit.held_out
        self.profile = profile
        penalty_scale = np.append(1 / profile.spread, 0.0)
        self.l1 = penalty_scale / self.params.c * (self.params.penalty == "l1")
        self.l2 = penalty_scale**2 / self.params.c * (self.params.penalty == "l2")
        self.point = self.probe = np.zeros(len(penalty_scale))
        self.objective = np.inf
        self.iterations = 0
        self.done = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Accept ``probe`` and take a Newton step from its derivatives, or halve the step if the objective rose."""
        self.iterations += 1
        objective = loss + self.l1 @ np.abs(self.probe) + self.l2 @ self.probe**2 / 2
        converged = abs(self.objective - objective) <= self.params.tolerance * objective
        self.done = converged or self.iterations >= self.params.max_iterations
        if objective > self.objective:
            self.probe = (self.point + self.probe) / 2
            return
        self.point, self.objective = self.probe, objective
        # Slight damping keeps the Hessian invertible when features are constant or duplicated.
        damped = hessian + (1e-14 * np.trace(hessian) + 1e-12) * np.eye(len(hessian))
        self.probe = minimize_quadratic(
            damped + np.diag(self.l2),
            damped @ self.point - gradient,
            self.l1,
            self.point,
        )

    def result(self) -> FitResult:
        weights = self.point[:-1] / self.profile.spread
        predictor = LinearPredictor(
            weights, float(self.point[-1] - weights @ self.profile.center)
        )
        return FitResult(
            predictor,
            {
                "objective": float(self.objective * self.params.c),
                "iterations": self.iterations,
            },
        )


def minimize_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ hessian @ x / 2 - linear_term @ x + l1 @ abs(x)`` with an active-set method.

    Each iteration solves for the free coordinates with their signs fixed. A coordinate that would change sign is
    fixed at zero. Otherwise, the zero coordinate that most violates the optimality conditions is freed. The search
    stops when neither applies.
    """
    x, sign = x0.copy(), np.sign(x0)
    for _ in range(20 * len(x)):
        free = (sign != 0) | (l1 == 0)
        candidate = np.zeros_like(x)
        candidate[free] = np.linalg.solve(
            hessian[np.ix_(free, free)], (linear_term - l1 * sign)[free]
        )
        zero_crossings = np.flatnonzero((l1 > 0) & (candidate * sign < 0))
        if len(zero_crossings):
            step_sizes = x[zero_crossings] / (
                x[zero_crossings] - candidate[zero_crossings]
            )
            x += step_sizes.min() * (candidate - x)
            x[zero_crossings[step_sizes.argmin()]] = sign[
                zero_crossings[step_sizes.argmin()]
            ] = 0.0
            continue
        x = candidate
        residual = linear_term - hessian @ x
        violation = np.where(free, 0.0, np.abs(residual) - l1 * (1 + 1e-9))
        if violation.max() <= 0:
            break
        sign[violation.argmax()] = np.sign(residual[violation.argmax()])
    return x


def _compute_loss_derivatives(
    probes: dict, blocks: Iterator[Block]
) -> Iterator[tuple[int, tuple]]:
    """Yield each fit's weighted log loss, gradient and Hessian at its candidate point, per block.

    Fits that hold out the same fold reuse the standardised rows.
    """
    for block in blocks:
        cached_fold = None
        for index, (held_out, profile, point) in sorted(
            probes.items(), key=lambda item: item[1][0]
        ):
            if held_out != cached_fold:
                train_mask = block.trains(held_out)
                cached_fold = held_out
                label = block.label[train_mask]
                x = np.ones((len(label), len(point)))
                np.subtract(block.x[train_mask], profile.center, out=x[:, :-1])
                x /= np.append(profile.spread, 1.0)
            weight = profile.balanced_weights()[label]
            margin = x @ point
            p = sigmoid(margin)
            loss = weight @ (np.logaddexp(0, margin) - label * margin)
            yield index, (
                loss,
                (weight * (p - label)) @ x,
                (x.T * (weight * p * (1 - p))) @ x,
            )
