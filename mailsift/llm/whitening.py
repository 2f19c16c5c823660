"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

    vectors = quantize(embeddings)
    whitened = Whitening.fit(vectors).transform(vectors)

Vectors are quantized to integers, so their moments sum exactly and a fit is bitwise reproducible regardless
of cluster or row order. Each task reduces its partition to one matrix, and only the sum of these matrices is
collected. Its size depends only on the number of dimensions. The vectors themselves are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.exact_eigen import MAX_SIZE, leading_eigenpairs
from mailsift.llm.execution import iter_chunks, map_chunks
from mailsift.operators.frames import filter_without_pushdown, require_columns

SCALE = 64
N_COMPONENTS = 32

# Keeps the difference of any two codes within bigint range.
_MAX_CODE = 2**62
_MAX_DECIMAL = 10**38
# At this width, digit products sum exactly in doubles within a chunk, and digits sum exactly in bigints across tasks.
_DIGIT_BITS = 16
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def quantize(
    embeddings: DataFrame, scale: float = SCALE, zero_point: int = 0
) -> DataFrame:
    """Return `vec_id` and `codes`, quantizing each element c of `embedding` to floor(scale * c) + zero_point.

    Drops rows whose vector is null or has an element that is null, non-finite, or at least 2^61 in magnitude after
    scaling. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    require_columns(embeddings, "vec_id", "embedding")

    def apply_scale(element: Column) -> Column:
        return element.cast("double") * scale

    valid_df = embeddings.filter(
        F.forall("embedding", lambda c: F.abs(apply_scale(c)) < _MAX_CODE / 2)
    )
    return valid_df.select(
        "vec_id",
        F.transform("embedding", lambda c: F.floor(apply_scale(c)) + zero_point).alias(
            "codes"
        ),
    )


@dataclass(frozen=True, eq=False)
class Whitening:
    """PCA whitening model fitted on `n` integer vectors with per-dimension totals `sums`."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    """Unit eigenvectors of the population covariance as rows, each signed so that its largest entry is positive."""
    variances: np.ndarray
    """Corresponding eigenvalues, in descending order."""
    explained: np.ndarray
    """Explained variance ratio of each component."""

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int = N_COMPONENTS) -> "Whitening":
        """Fit on all `codes` of the most frequent length (the longest on ties), which must not exceed `MAX_SIZE`.

        Vectors that are null, empty or contain nulls are excluded; rows are not deduplicated. Only directions
        with nonzero variance can be whitened, so there may be fewer than `n_components` components, and none
        with fewer than two distinct vectors. Repeated eigenvalues get an orthonormal basis of their eigenspace.
        """
        require_columns(vectors, "codes")
        length_counts_df = (
            vectors.groupBy(F.size("codes").alias("length"))
            .count()
            .filter(F.col("length") > 0)
        )
        length = (
            length_counts_df.agg(
                F.max_by("length", F.struct("count", "length"))
            ).first()[0]
            or 1
        )
        if length > MAX_SIZE:
            raise ValueError(
                f"vectors of at most {MAX_SIZE} entries can be whitened exactly, not of {length}"
            )

        moments = _integer_moments(
            _filter_complete_vectors(vectors.select("codes"), length), length
        )
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        eigvals, components = leading_eigenpairs(
            scatter, n_components, partial(_map_on_executors, vectors.sparkSession)
        )
        variances, explained = (
            np.array([eigval / divisor for eigval in eigvals], float)
            for divisor in (n * n, scatter.trace())
        )
        return cls(n, tuple(sums), components, variances, explained)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, `whitened` and `deviation` for each row whose `codes` has the fitted length and no nulls.

        `whitened` has one element per component. `deviation` is the exact sum of (n * code - sum)^2 over all
        dimensions, i.e. n^2 times the squared distance from the mean, or null if it exceeds 38 digits.
        Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        require_columns(vectors, "vec_id", "codes")
        sums = np.array(self.sums, object)

        def whiten(chunk: pa.RecordBatch) -> dict:
            codes = _as_matrix(chunk["codes"])
            deviations = ((self.n * codes.astype(object) - sums) ** 2).sum(axis=1)
            return {
                "vec_id": chunk["vec_id"],
                "whitened": list(self._project(codes)),
                "deviation": [
                    deviation if deviation < _MAX_DECIMAL else None
                    for deviation in deviations
                ],
            }

        valid_df = _filter_complete_vectors(
            vectors.select("vec_id", "codes"), len(sums)
        )
        id_type = valid_df.schema["vec_id"].dataType.simpleString()
        return map_chunks(
            valid_df,
            whiten,
            f"vec_id {id_type}, whitened array<double>, deviation decimal(38, 0)",
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of the whitened `vectors` and the identity.

        Measures rounding error on the training data and drift on new data. Returns 0 if there is nothing to compare.
        """
        size = len(self.variances) + 1

        def accumulate_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((size, size))
            for chunk in iter_chunks(batches):
                augmented = _prepend_ones_column(
                    self._project(_as_matrix(chunk["codes"]))
                )
                moments += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "value": moments.ravel()}
            )

        partials_df = _filter_complete_vectors(
            vectors.select("codes"), len(self.sums)
        ).mapInArrow(accumulate_moments, "cell bigint, value double")
        moments = np.zeros((size, size))
        moments.put(*partials_df.groupBy("cell").sum("value").toArrow().columns)
        if not moments[0, 0]:
            return 0.0
        moments /= moments[0, 0]
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))

    def _project(self, codes: np.ndarray) -> np.ndarray:
        # Subtract the integer part of the mean in integer arithmetic so a large zero point loses no precision.
        mean_floor, remainder = np.array(
            [divmod(total, self.n or 1) for total in self.sums]
        ).T
        return ((codes - mean_floor) - remainder / (self.n or 1)) @ (
            self.components.T / np.sqrt(self.variances)
        )


def _filter_complete_vectors(vectors: DataFrame, length: int) -> DataFrame:
    codes = F.col("codes")
    in_range = (F.array_min(codes) > -_MAX_CODE) & (F.array_max(codes) < _MAX_CODE)
    is_complete = (F.size(codes) == length) & F.forall(codes, F.isnotnull) & in_range
    return filter_without_pushdown(
        vectors.withColumn("codes", codes.cast("array<bigint>")), is_complete
    )


def _as_matrix(codes: pa.ListArray) -> np.ndarray:
    return codes.flatten().to_numpy().reshape(len(codes), -1)


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the Gram matrix also contains the row count and column sums."""
    return np.insert(matrix, 0, 1, axis=1)


def _split_digits(numbers: np.ndarray) -> list[np.ndarray]:
    """Split integers into `_DIGIT_BITS`-bit digits, least significant first, each with the sign of its integer."""
    signs = np.sign(numbers)
    magnitudes = np.abs(numbers)
    return [
        signs * (magnitudes >> shift & _DIGIT_MASK)
        for shift in range(0, int(magnitudes.max()).bit_length(), _DIGIT_BITS)
    ]


def _integer_moments(vectors: DataFrame, length: int) -> np.ndarray:
    """Compute the exact Gram matrix X^T X as Python integers, where X is the vectors after `_prepend_ones_column`."""
    shape = (length + 1, length + 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape, object)
        for chunk in iter_chunks(batches):
            digits = [
                digit.astype(np.float64)
                for digit in _split_digits(
                    _prepend_ones_column(_as_matrix(chunk["codes"]))
                )
            ]
            for (left_place, left), (right_place, right) in product(
                enumerate(digits), repeat=2
            ):
                moments += (left.T @ right).astype(np.int64).astype(
                    object
                ) << _DIGIT_BITS * (left_place + right_place)
        for place, digit in enumerate(_split_digits(np.triu(moments).ravel())):
            cells = np.flatnonzero(digit)
            values = digit[cells].astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "place": np.full(len(cells), place), "digit": values}
            )

    digits_df = vectors.mapInArrow(
        accumulate_moments, "cell bigint, place bigint, digit bigint"
    )
    cell, place, total = (
        column.to_numpy()
        for column in digits_df.groupBy("cell", "place").sum("digit").toArrow()
    )
    upper_triangle = np.zeros(shape, object)
    np.add.at(
        upper_triangle.ravel(),
        cell,
        total.astype(object) << (_DIGIT_BITS * place).astype(object),
    )
    return upper_triangle + np.triu(upper_triangle, 1).T


def _map_on_executors(spark: SparkSession, function: Callable, items: list) -> list:
    sc = spark.sparkContext
    return (
        sc.parallelize(items, max(1, min(len(items), sc.defaultParallelism)))
        .map(function)
        .collect()
    )
