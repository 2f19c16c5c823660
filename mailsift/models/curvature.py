"""Low-rank Hessian approximations for preconditioning the linear model solver.

As the row count grows, the curvature of the loss dominates that of the L2 penalty, and an unpreconditioned solver
needs more passes. Preconditioning with the top eigenpairs keeps the pass count nearly constant. They are estimated
from a bounded sample, which only affects the search direction: losses, gradients and the optimum still use all rows.
"""

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np

from mailsift.models.blocks import TrainingBlock, Blocks, FeatureMatrix

# Maps a block and parameters to the second derivatives of the loss with respect to the margins, one row per output.
HessianWeightsFn = Callable[[TrainingBlock, Any], np.ndarray]

_MAX_RANK = 384
# Limit on eigenvector elements across all outputs; the rank per output is reduced to fit.
_MAX_ELEMENTS = 48_000_000
# Target sample size per output, and the entries per row above which fewer rows are sampled.
_DRAWN_ROWS, _ROW_ENTRIES = 10_000, 128
_POWER_ITERATIONS = 2


@dataclass(frozen=True, eq=False)
class HessianApproximation:
    """The approximate Hessian of one output's regularized loss, with features centred on `centre`."""

    centre: np.ndarray
    of_intercept: float
    directions: np.ndarray
    """Orthonormal eigenvectors, one per row."""
    of_directions: np.ndarray
    of_others: float

    def solve(
        self, term_grad: np.ndarray, intercept_grad: float, origin: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Multiply a gradient by the inverse Hessian. Input and result both use features centred on `origin`."""
        offset = self.centre - origin
        term_grad = np.float32(term_grad - intercept_grad * offset)
        correction = np.float32(
            (self.directions @ term_grad)
            * (1 / self.of_directions - 1 / self.of_others)
        )
        term_step = term_grad / self.of_others + correction @ self.directions
        return term_step, intercept_grad / self.of_intercept - offset @ term_step


def estimate_curvatures(
    blocks: Blocks,
    splits: dict[Hashable, int],
    n_terms: int,
    bends: HessianWeightsFn,
    parameters: Any,
) -> dict[Hashable, HessianApproximation]:
    """Estimate the Hessian of each output with nonzero curvature. `splits` must follow the row order of `bends`."""
    (totals,) = blocks.total(
        lambda block, params: (bends(block, params) @ _sampling_weights(block),),
        parameters,
    )
    sampling_scales = np.divide(
        _DRAWN_ROWS, totals, where=totals > 0, out=np.zeros(len(totals))
    )

    def sample_rows(block: TrainingBlock, params: Any) -> Iterator[tuple[int, tuple]]:
        """Sample rows in proportion to their Hessian weight, and reweight them by inverse probability."""
        hessian_weights = bends(block, params)
        probabilities = np.minimum(hessian_weights * sampling_scales[:, None], 1)
        # Derive the seed from the block so that a retried task samples the same rows.
        is_sampled = (
            np.random.default_rng(block.features.nbytes).random(len(block.label))
            < probabilities
        )
        rows, columns, values = block.features.entries(is_sampled.any(axis=0))
        for i, (split, row_mask) in enumerate(zip(splits.values(), is_sampled)):
            if row_mask.any():
                entry_indices = np.flatnonzero(row_mask[rows] & (columns < n_terms))
                scaled_values = values[entry_indices] * block.factors(
                    rows[entry_indices], columns[entry_indices], split
                )
                row_indices = (
                    np.cumsum(row_mask, dtype=np.int32)[rows[entry_indices]] - 1
                )
                yield i, (
                    row_indices,
                    columns[entry_indices],
                    scaled_values,
                    np.float32(
                        hessian_weights[i, row_mask] / probabilities[i, row_mask]
                    ),
                )

    n_directions = min(
        _MAX_RANK, n_terms, _MAX_ELEMENTS // (len(splits) * (n_terms + 1))
    )
    estimates = blocks.gather(
        sample_rows,
        parameters,
        len(splits),
        partial(_sharpest_bends, n_terms, n_directions),
    )
    return {
        output: _with_penalty(*estimates[i])
        for i, output in enumerate(splits)
        if i in estimates
    }


def _sampling_weights(block: TrainingBlock) -> np.ndarray:
    """Return each row's cost against the sample budget; long rows count as more than one."""
    return np.maximum(block.features.lengths() / _ROW_ENTRIES, 1)


def _sharpest_bends(n_terms: int, n_directions: int, pieces: list[tuple]) -> tuple:
    """Return the sample's weighted mean, its total weight, and the top eigenpairs of its centred scatter matrix.

    The eigenpairs are computed by randomized subspace iteration (Halko, Martinsson and Tropp 2011).
    """
    row_offsets = np.cumsum(
        [0, *(len(sample[-1]) for sample in pieces)], dtype=np.int32
    )
    rows, columns, values, weights = map(np.concatenate, zip(*pieces))
    rows += np.repeat(row_offsets[:-1], [len(sample[0]) for sample in pieces])
    features = FeatureMatrix(rows, columns, values, (len(weights), n_terms))
    total_weight = weights.sum()
    centre = features.transposed_times(weights[:, None])[:, 0] / total_weight

    def apply_scatter_matrix(basis: np.ndarray) -> np.ndarray:
        margins = features @ basis
        margins -= centre @ basis
        margins *= weights[:, None]
        return features.transposed_times(margins)

    basis = np.random.default_rng(0).standard_normal(
        (n_terms, n_directions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = _orthonormalize(apply_scatter_matrix(basis))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ apply_scatter_matrix(basis))
    return centre, float(total_weight), eigenvectors.T @ basis.T, eigenvalues


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping directions too small for single precision."""
    chunks = (chunk.astype(np.float64) for chunk in np.array_split(matrix, 8))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    is_significant = eigenvalues > 1e-7 * eigenvalues.max(initial=0)
    return matrix @ np.float32(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )


def _with_penalty(
    centre: np.ndarray, weight: float, eigenvectors: np.ndarray, bends: np.ndarray
) -> HessianApproximation:
    """Add 1 to each eigenvalue for the L2 penalty. Directions not estimated use the smallest estimated eigenvalue."""
    bends = np.maximum(bends, 0).astype(np.float64) + 1
    return HessianApproximation(
        centre, weight, eigenvectors, bends, float(bends[0]) if len(bends) else 1.0
    )
