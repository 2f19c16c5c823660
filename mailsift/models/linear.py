"""L2-regularized linear models, fitted jointly in shared gradient passes over the training blocks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, count
from typing import ClassVar

import numpy as np

from mailsift.models.blocks import TrainingBlock, Blocks
from mailsift.models.curvature import HessianApproximation, estimate_curvatures
from mailsift.models.solvers import Solver, lbfgs, solve_in_lockstep

# Scale the intercept to match a typical TF-IDF weight during optimization.
_INTERCEPT_SCALE = 0.1
# Minimum row count at which estimating the Hessian costs less than the passes it saves.
_MANY_ROWS = 50_000
# An SVM only benefits if its positive class has at least this fraction of _MANY_ROWS.
_OWN_SHARE = 0.01
# Estimate the Hessian after these passes: early, once easy rows stop contributing, and again if convergence is slow.
_CURVATURE_PASSES = (4, 10, 24)


@dataclass(frozen=True)
class OneVersusRest:
    """A squared-hinge SVM for `label`, trained on a split excluding its `held_out` inner fold.

    Positive rows have weight `class_weight`; negative rows have weight 1.
    """

    split: int
    held_out: int
    label: int
    class_weight: float

    width: ClassVar[int] = 1
    tolerance: ClassVar[float] = 1e-3
    max_iterations: ClassVar[int] = 5000

    @property
    def labels(self) -> tuple[int]:
        return (self.label,)

    def trains_on(self, block: TrainingBlock) -> np.ndarray:
        """Return a boolean mask of this problem's training rows in the block."""
        return block.in_split(self.split) & (block.inner_fold != self.held_out)

    def loss(
        self, margins: np.ndarray, block: TrainingBlock
    ) -> tuple[float, np.ndarray]:
        """Return the block's loss and its derivative with respect to each margin."""
        is_positive = block.label == self.label
        sign = is_positive * np.float32(2) - 1
        violation = np.minimum(sign * margins - 1, 0)
        weighted_violation = violation * (
            (is_positive * np.float32(self.class_weight) + ~is_positive)
            * self.trains_on(block)
        )
        return (weighted_violation * violation).sum(
            dtype=np.float64
        ), 2 * sign * weighted_violation

    def bends(self, margins: np.ndarray, block: TrainingBlock) -> np.ndarray:
        """Return the second derivative of the block's loss with respect to each margin."""
        is_positive = block.label == self.label
        violates_margin = np.where(is_positive, margins, -margins) < 1
        return (
            2
            * violates_margin
            * np.where(is_positive, self.class_weight, 1.0)
            * self.trains_on(block)
        )


@dataclass(frozen=True)
class Multinomial:
    """Multinomial logistic regression over a split's `labels`; `class_weights` is indexed by label."""

    split: int
    labels: tuple[int, ...]
    class_weights: tuple[float, ...]

    tolerance: ClassVar[float] = 1e-5
    max_iterations: ClassVar[int] = 2000

    @property
    def width(self) -> int:
        return len(self.labels)

    def trains_on(self, block: TrainingBlock) -> np.ndarray:
        """Return a boolean mask of this problem's training rows in the block."""
        return block.in_split(self.split)

    def loss(
        self, margins: np.ndarray, block: TrainingBlock
    ) -> tuple[float, np.ndarray]:
        """Return the block's loss and its derivative with respect to each margin."""
        weight = np.array(self.class_weights)[block.label] * self.trains_on(block)
        one_hot = np.array(self.labels)[:, None] == block.label
        shifted = (margins - margins.max(axis=0)).astype(np.float64)
        log_probability = shifted - np.log(np.exp(shifted).sum(axis=0))
        return -(weight * one_hot * log_probability).sum(), weight * (
            np.exp(log_probability) - one_hot
        )

    def bends(self, margins: np.ndarray, block: TrainingBlock) -> np.ndarray:
        """Return the second derivative of the block's loss with respect to each margin."""
        exp_margins = np.exp(margins - margins.max(axis=0))
        probability = exp_margins / exp_margins.sum(axis=0)
        return (
            probability
            * (1 - probability)
            * np.array(self.class_weights)[block.label]
            * self.trains_on(block)
        )


Problem = OneVersusRest | Multinomial
# The (split group, model type, label) key of a coefficient row. Losses with the same key have similar Hessians.
_Output = tuple[int, type, int]


def fit_linear(
    blocks: Blocks,
    centres: dict[Problem, np.ndarray],
    class_counts: Sequence = (),
    group_by_split: Sequence[int] = (),
) -> dict[Problem, np.ndarray]:
    """Minimize, for each problem, its loss plus half the sum of its squared term coefficients.

    Returns one row of coefficients per output, with the unpenalized intercept last. Features are centred
    on the problem's centre. This does not change the optimum, but decouples the intercept from
    frequent terms and saves two thirds of the passes. If `class_counts`, indexed by split and
    label, shows that a problem is large, its solver is also preconditioned with a Hessian estimate.
    Estimates are shared only within a split group, since other groups train on different rows and terms.
    """
    curvatures, pass_counter = {}, count(1)
    outputs = {
        problem: [
            (group_by_split[problem.split], type(problem), label)
            for label in problem.labels
        ]
        for problem in centres
        if len(class_counts) and _has_many_rows(problem, class_counts[problem.split])
    }

    def to_coefficients(problem: Problem, point: np.ndarray) -> np.ndarray:
        matrix = point.reshape(problem.width, -1).copy()
        matrix[:, -1] = (
            matrix[:, -1] * _INTERCEPT_SCALE - matrix[:, :-1] @ centres[problem]
        )
        return matrix

    def compute_objective(
        problem: Problem, point: np.ndarray, loss: float, gradient: np.ndarray
    ) -> tuple[float, np.ndarray]:
        term_weights = point.reshape(problem.width, -1)[:, :-1]
        intercept_grad = gradient[:, -1:]
        term_grad = gradient[:, :-1] - intercept_grad * centres[problem] + term_weights
        return (
            loss + np.square(term_weights).sum() / 2,
            np.hstack([term_grad, intercept_grad * _INTERCEPT_SCALE]).ravel(),
        )

    def evaluate(points: dict[Problem, np.ndarray]) -> dict[Problem, tuple]:
        problems = list(points)
        stacked = np.vstack(
            [to_coefficients(*item) for item in points.items()], dtype=np.float32
        )
        losses, gradients = blocks.total(
            partial(_losses_and_gradients, problems), stacked
        )
        if next(pass_counter) in _CURVATURE_PASSES and outputs.keys() & problems:
            curvatures.clear()
            curvatures.update(
                _estimate_hessians(
                    blocks,
                    dict(zip(problems, _split_by_problem(stacked, problems))),
                    outputs,
                )
            )
        return {
            problem: compute_objective(problem, points[problem], loss, gradient)
            for problem, loss, gradient in zip(
                problems, losses, _split_by_problem(gradients, problems)
            )
        }

    def create_solver(problem: Problem, centre: np.ndarray) -> Solver:
        precondition = partial(
            _apply_preconditioner, outputs.get(problem), centre, curvatures
        )
        initial_point = np.zeros(problem.width * (len(centre) + 1))
        return lbfgs(
            initial_point, problem.tolerance, problem.max_iterations, precondition
        )

    solvers = {
        problem: create_solver(problem, centre) for problem, centre in centres.items()
    }
    return {
        problem: to_coefficients(problem, point)
        for problem, point in solve_in_lockstep(solvers, evaluate).items()
    }


def _has_many_rows(problem: Problem, class_counts: np.ndarray) -> bool:
    return (
        class_counts.sum() >= _MANY_ROWS
        and class_counts[list(problem.labels)].sum() >= _OWN_SHARE * _MANY_ROWS
    )


def _estimate_hessians(
    blocks: Blocks,
    models: dict[Problem, np.ndarray],
    outputs: dict[Problem, list[_Output]],
) -> dict[_Output, HessianApproximation]:
    """Estimate one Hessian per distinct output of `models`, using the last model with that output."""
    problem_by_output = {
        output: problem for problem in models for output in outputs.get(problem, ())
    }
    output_positions = [
        (problem, outputs[problem].index(output))
        for output, problem in problem_by_output.items()
    ]
    problems = list(dict.fromkeys(problem_by_output.values()))
    stacked = np.vstack([models[problem] for problem in problems])
    splits = {output: problem.split for output, problem in problem_by_output.items()}
    return estimate_curvatures(
        blocks,
        splits,
        stacked.shape[1] - 1,
        partial(_hessian_weights, problems, output_positions),
        stacked,
    )


def _hessian_weights(
    problems: list[Problem],
    places: list[tuple[Problem, int]],
    block: TrainingBlock,
    stacked: np.ndarray,
) -> np.ndarray:
    splits = [problem.split for problem in problems for _ in range(problem.width)]
    margins = _split_by_problem(block.margins(stacked, splits), problems)
    weights_by_problem = {
        problem: problem.bends(problem_margins, block)
        for problem, problem_margins in zip(problems, margins)
    }
    return np.array([weights_by_problem[problem][row] for problem, row in places])


def _apply_preconditioner(
    outputs: list[_Output] | None,
    centre: np.ndarray,
    curvatures: dict[_Output, HessianApproximation],
    vector: np.ndarray,
) -> np.ndarray:
    """Multiply `vector` by the inverse Hessian in solver coordinates, or return it unchanged if there is no estimate."""
    if not outputs or not all(output in curvatures for output in outputs):
        return vector
    rows = vector.reshape(len(outputs), -1).copy()
    for row, output in zip(rows, outputs):
        row[:-1], intercept = curvatures[output].solve(
            row[:-1], row[-1] / _INTERCEPT_SCALE, centre
        )
        row[-1] = intercept / _INTERCEPT_SCALE
    # Subtract the mean: shifting all labels equally leaves the probabilities unchanged and only increases the penalty.
    return (rows - rows.mean(axis=0) if len(rows) > 1 else rows).ravel()


def _split_by_problem(stacked: np.ndarray, problems: list[Problem]) -> list[np.ndarray]:
    return np.split(
        np.ascontiguousarray(stacked),
        np.cumsum([problem.width for problem in problems[:-1]], dtype=int),
    )


def _losses_and_gradients(
    problems: list[Problem], block: TrainingBlock, stacked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the block's losses and gradients. Problems with no training rows in it are skipped and get zeros."""
    losses = np.zeros(len(problems))
    gradients = np.zeros(stacked.shape, np.float32)
    is_active = np.array([problem.trains_on(block).any() for problem in problems])
    if active_problems := list(compress(problems, is_active)):
        output_mask = np.repeat(is_active, [problem.width for problem in problems])
        splits = [
            problem.split for problem in active_problems for _ in range(problem.width)
        ]
        margins = _split_by_problem(
            block.margins(stacked[output_mask], splits), active_problems
        )
        losses[is_active], derivatives = zip(
            *(
                problem.loss(problem_margins, block)
                for problem, problem_margins in zip(active_problems, margins)
            )
        )
        gradients[output_mask] = block.weighted_sums(
            np.vstack(derivatives, dtype=np.float32), splits
        )
    return losses, gradients
