"""Compute the leading eigenpairs of a positive semidefinite integer matrix from its exact characteristic polynomial.

No rounding occurs until the eigenvalues are isolated, so the rank is exact and small eigenvalues are as
accurate as large ones. Matrices are numpy arrays of Python integers, and polynomials are lists of
coefficients in descending order of degree. Each prime and each root is processed independently through
`map_all`, which may distribute the work across a cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise, takewhile
from typing import NamedTuple

import numpy as np

# The dot product of two residue vectors of this length fits in a 64-bit integer.
MAX_SIZE = 1024
_PRIME_LIMIT = 1 << 26

# Relative tolerance of the roots. Roots that agree to half as many bits share an eigenspace.
_ROOT_TOLERANCE = Fraction(1, 2**128)
_EQUAL_ROOT_TOLERANCE = Fraction(1, 2**64)
_PRECISION_DIGITS = 56
_ITERATIONS = 2

MapAll = Callable[[Callable, list], Iterable]


class _Interval(NamedTuple):
    """The interval (low, high], with `n_inside` roots inside and `n_above` above it, counted with multiplicity."""

    low: Fraction
    high: Fraction
    n_inside: int
    n_above: int

    @property
    def is_narrow(self) -> bool:
        return self.high - self.low <= self.low * _ROOT_TOLERANCE


def leading_eigenpairs(
    matrix: np.ndarray, count: int, map_all: MapAll = map
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `count` of the largest nonzero eigenvalues in descending order, with their unit eigenvectors.

    The eigenvectors are the rows of a float64 array. They are orthogonal, even for repeated eigenvalues, and
    the largest-magnitude entry of each is positive.
    """
    polynomial = characteristic_polynomial(matrix, map_all)
    intervals = list(
        takewhile(lambda interval: interval.n_above < count, _isolate_roots(polynomial))
    )
    roots = map_all(partial(_refine_root, polynomial), intervals)
    values = [
        root
        for root, interval in zip(roots, intervals)
        for _ in range(interval.n_inside)
    ][:count]

    starts = [
        i
        for i, value in enumerate(values)
        if i == 0 or values[i - 1] - value > value * _EQUAL_ROOT_TOLERANCE
    ]
    eigenspaces = [
        (values[start], end - start) for start, end in pairwise([*starts, len(values)])
    ]
    return values, np.vstack(
        [
            np.empty((0, len(matrix))),
            *map_all(partial(_null_space, matrix), eigenspaces),
        ]
    )


def characteristic_polynomial(matrix: np.ndarray, map_all: MapAll = map) -> list[int]:
    """Compute det(xI - matrix) from its residues modulo many primes using the Chinese remainder theorem."""
    size = len(matrix)
    # The absolute coefficients sum to the product of 1 + e over the eigenvalues, which is largest when all are equal.
    bound = (2 + matrix.trace() // size) ** size
    primes, modulus = [], 1
    for prime in _iter_primes():
        primes.append(prime)
        if (modulus := modulus * prime) > 2 * bound:
            break
    total = 0
    for prime, residues in zip(
        primes, map_all(partial(_polynomial_modulo, matrix), primes)
    ):
        partial_modulus = modulus // prime
        total += (residues * pow(partial_modulus, -1, prime) % prime).astype(
            object
        ) * partial_modulus
    return ((total + bound) % modulus - bound).tolist()


def _iter_primes() -> Iterator[int]:
    divisors = np.arange(2, math.isqrt(_PRIME_LIMIT) + 1)
    return (
        candidate
        for candidate in range(_PRIME_LIMIT - 1, divisors[-1], -2)
        if (candidate % divisors).all()
    )


def _polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo `prime` by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    block_polys = np.zeros((len(matrix) + 1,) * 2, np.int64)
    block_polys[0, -1] = 1
    subdiagonal_products = np.empty(0, np.int64)
    for k in range(len(matrix)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        cofactors = hessenberg[: k + 1, k] * subdiagonal_products % prime
        block_polys[k + 1] = (
            np.roll(block_polys[k], -1) - cofactors @ block_polys[: k + 1]
        ) % prime
    return block_polys[-1]


def _reduce_to_hessenberg(residues: np.ndarray, prime: int) -> np.ndarray:
    """Zero the entries below the subdiagonal using similarity transforms, preserving the characteristic polynomial."""
    for column in range(len(residues) - 2):
        pivot, rest = column + 1, slice(column + 2, None)
        row = pivot + residues[pivot:, column].argmax()
        if residues[row, column]:
            residues[[pivot, row]] = residues[[row, pivot]]
            residues[:, [pivot, row]] = residues[:, [row, pivot]]
            factors = (
                residues[rest, column]
                * pow(int(residues[pivot, column]), -1, prime)
                % prime
            )
            residues[rest, column:] = (
                residues[rest, column:] - np.outer(factors, residues[pivot, column:])
            ) % prime
            residues[:, pivot] = (
                residues[:, pivot] + residues[:, rest] @ factors
            ) % prime
    return residues


def _isolate_roots(polynomial: list[int]) -> Iterator[_Interval]:
    """Isolate the positive roots by bisection, largest first. Each interval has one root or is within tolerance."""
    upper_bound = Fraction(1 << polynomial[1].bit_length())
    stack = [
        _Interval(
            Fraction(0), upper_bound, _count_roots_above(polynomial, Fraction(0)), 0
        )
    ]
    while stack:
        low, high, n_inside, n_above = interval = stack.pop()
        if n_inside > 1 and not interval.is_narrow:
            midpoint = (low + high) / 2
            n_upper = _count_roots_above(polynomial, midpoint) - n_above
            stack.append(
                _Interval(low, midpoint, n_inside - n_upper, n_above + n_upper)
            )
            stack.append(_Interval(midpoint, high, n_upper, n_above))
        elif n_inside:
            yield interval


def _taylor_coefficients(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at `point`, whose denominator must be a power of two."""
    numerator = point.numerator
    scale = point.denominator.bit_length() - 1
    quotient = [coefficient << scale * i for i, coefficient in enumerate(polynomial)]
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coefficient: acc * numerator + coefficient
        )
        yield remainder


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots above `point` using Descartes' rule of signs, which is exact when all roots are real."""
    signs = [
        coefficient > 0
        for coefficient in _taylor_coefficients(polynomial, point)
        if coefficient
    ]
    return sum(previous != current for previous, current in pairwise(signs))


def _refine_root(polynomial: list[int], interval: _Interval) -> Fraction:
    """Refine a root by bisecting on the polynomial's sign, accounting for one flip per root above the interval."""
    while not interval.is_narrow:
        midpoint = (interval.low + interval.high) / 2
        is_root_above = (
            next(_taylor_coefficients(polynomial, midpoint)) * (-1) ** interval.n_above
            < 0
        )
        interval = (
            interval._replace(low=midpoint)
            if is_root_above
            else interval._replace(high=midpoint)
        )
    return interval.high


def _null_space(matrix: np.ndarray, space: tuple[Fraction, int]) -> np.ndarray:
    """Compute orthonormal row vectors in the null space of `matrix - root * I` by high-precision inverse iteration."""
    root, dimension = space
    # Offset the shift slightly from the root to keep the shifted matrix nonsingular.
    shift = root * (1 + 2 * _ROOT_TOLERANCE)
    with localcontext(prec=_PRECISION_DIGITS + len(str(matrix.trace() // root))):
        to_decimal = np.frompyfunc(Decimal, 1, 1)
        shifted = to_decimal(matrix)
        shifted[np.diag_indices(len(matrix))] -= (
            Decimal(shift.numerator) / shift.denominator
        )
        solve = _build_lu_solver(shifted)
        vectors = to_decimal(
            np.random.default_rng(0).standard_normal((dimension, len(matrix)))
        )
        for _ in range(_ITERATIONS):
            for i, vector in enumerate(map(solve, vectors)):
                for basis_vector in vectors[:i]:
                    vector -= basis_vector * (basis_vector @ vector)
                vectors[i] = vector / (vector @ vector).sqrt()
    vectors = vectors.astype(np.float64)
    return vectors * np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
    )


def _build_lu_solver(lu: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a matrix in place with partial pivoting and return a function that solves Ax = b."""
    size = len(lu)
    permutation = np.arange(size)
    for i in range(size):
        pivot = i + np.abs(lu[i:, i]).argmax()
        lu[[i, pivot]], permutation[[i, pivot]] = (
            lu[[pivot, i]],
            permutation[[pivot, i]],
        )
        lu[i + 1 :, i] /= lu[i, i]
        lu[i + 1 :, i + 1 :] -= np.outer(lu[i + 1 :, i], lu[i, i + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for i in range(size):
            solution[i + 1 :] -= lu[i + 1 :, i] * solution[i]
        for i in reversed(range(size)):
            solution[i] /= lu[i, i]
            solution[:i] -= lu[:i, i] * solution[i]
        return solution

    return solve
