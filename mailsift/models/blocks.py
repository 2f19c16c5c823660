"""Training rows packed once into NumPy blocks, the only copy of the features cached on the executors.

Blocks are stored in an RDD because training aggregates a dense gradient over them dozens of times, and an
RDD tree reduction avoids planning a new query for each pass. Lost blocks are recomputed from lineage.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mailsift.functions.batches import iter_chunks
from mailsift.functions.expressions import collection_literal

# Maps texts to record batches of term_idxs and weights.
Vectorizer = Callable[[pa.Array], Iterator[pa.RecordBatch]]
# An IDF matrix with one row per vocabulary (0 for out-of-vocabulary terms), and the vocabulary index of each split.
Idfs = tuple[np.ndarray, np.ndarray]

# Maximum input size per block, unless a single row is larger.
_BLOCK_BYTES = 6 << 20
# Rows that train the same models get separate blocks only if those blocks average at least this many rows.
_MIN_RUN_ROWS = 1000
# (Minimum rows per core required to repartition, approximate maximum rows per task.)
_TASK_ROWS = (4000, 500_000)
# Maximum number of partial results that one task merges in the tree reduction.
_FAN_IN = 32
# Entries per row group, sized so that the coefficients a group accesses stay in the CPU cache.
_GROUP_ENTRIES = 2048
# Column density above which dense multiplication is faster than sparse.
_DENSE_COLUMN_THRESHOLD = 0.04
# Cells per densified tile of the frequent columns, also sized to stay in the CPU cache.
_TILE_CELLS = 1 << 17


class SparseMatrix:
    """Sparse matrix for multiplying by many vectors at once. Stores each entry once, with little overhead.

    Rows are sorted by entry count. Rows of equal length form dense blocks without padding, reducing the
    product to a few batched dense multiplications, which is 30x faster in NumPy than summing over rows.
    """

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        self.shape = n_rows, n_columns = shape
        lengths = np.bincount(rows, minlength=n_rows)
        self._rows = np.argsort(lengths, kind="stable").astype(
            np.min_scalar_type(n_rows)
        )
        self._lengths = lengths[self._rows].astype(np.min_scalar_type(n_columns))
        # NumPy uses a linear-time radix sort for 16-bit keys.
        order = np.argsort(
            np.argsort(self._rows).astype(self._rows.dtype).take(rows), kind="stable"
        )
        self._columns = columns.astype(np.min_scalar_type(n_columns), copy=False).take(
            order
        )
        self._values = values.take(order)

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return sum(
            part.nbytes
            for part in (self._rows, self._lengths, self._columns, self._values)
        )

    def lengths(self) -> np.ndarray:
        """Return the number of stored entries in each row."""
        return self._lengths[np.argsort(self._rows, kind="stable")]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries in COO format: (rows, columns, values)."""
        return np.repeat(self._rows, self._lengths), self._columns, self._values

    def transposed(self) -> "SparseMatrix":
        """Build the transpose on demand, which is cheaper than caching it and reading it back on every pass."""
        rows, columns, values = self.entries()
        return SparseMatrix(columns, rows, values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        dense = np.ascontiguousarray(dense, dtype=self._values.dtype)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        end = 0
        for group, length in self._groups():
            start, end = end, end + len(group) * length
            columns = self._columns[start:end].reshape(-1, length)
            values = self._values[start:end]
            product[group] = (
                values.reshape(-1, 1, length) @ dense.take(columns, axis=0)
            )[:, 0]
        return product

    def _groups(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (row indices, row length) for small groups of non-empty, equal-length rows, in storage order."""
        lengths, first_idxs = np.unique(self._lengths, return_index=True)
        for length, rows in zip(
            lengths.tolist(), np.split(self._rows.astype(np.intp), first_idxs[1:])
        ):
            if length:
                group_size = max(1, _GROUP_ENTRIES // length)
                yield from (
                    (rows[start : start + group_size], length)
                    for start in range(0, len(rows), group_size)
                )


class FeatureMatrix:
    """Sparse matrix that uses dense multiplication for the few frequent columns, which hold most entries in text data.

    As in `SparseMatrix`, each entry is stored once: frequent columns are densified a few rows at a time.
    """

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        self.shape = n_rows, n_columns = shape
        is_common = (
            np.bincount(columns, minlength=n_columns) > _DENSE_COLUMN_THRESHOLD * n_rows
        )
        common_idxs = np.flatnonzero(is_common[columns])
        rare_idxs = np.flatnonzero(~is_common[columns])
        self._rare = SparseMatrix(
            rows[rare_idxs], columns[rare_idxs], values[rare_idxs], shape
        )

        common_idxs = common_idxs[np.argsort(rows[common_idxs], kind="stable")]
        index_dtype = np.min_scalar_type(n_columns)
        self._common = np.flatnonzero(is_common)
        self._lengths = np.bincount(rows[common_idxs], minlength=n_rows).astype(
            index_dtype
        )
        self._places = (np.cumsum(is_common) - 1).astype(index_dtype)[
            columns[common_idxs]
        ]
        self._values = values[common_idxs]

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return sum(
            part.nbytes
            for part in (
                self._rare,
                self._common,
                self._lengths,
                self._places,
                self._values,
            )
        )

    def lengths(self) -> np.ndarray:
        """Return the number of stored entries in each row."""
        return self._rare.lengths() + self._lengths

    def entries(
        self, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries of the rows selected by `row_mask` in COO format: (rows, columns, values)."""
        rare_entries = self._rare.entries()
        selected_rows = np.flatnonzero(row_mask)
        rare_idxs = np.flatnonzero(row_mask[rare_entries[0]])
        common_idxs = np.flatnonzero(np.repeat(row_mask, self._lengths))
        rows = np.repeat(selected_rows, self._lengths[selected_rows])
        columns = self._common[self._places[common_idxs]]
        common_entries = (
            rows,
            columns.astype(self._places.dtype),
            self._values[common_idxs],
        )
        return tuple(
            np.append(rare[rare_idxs], common)
            for rare, common in zip(rare_entries, common_entries)
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        dense = np.ascontiguousarray(dense, dtype=self._values.dtype)
        product = self._rare @ dense
        dense_common = dense[self._common]
        for rows, tile in self._tiles():
            product[rows] += tile @ dense_common
        return product

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by `dense`."""
        dense = np.ascontiguousarray(dense, dtype=self._values.dtype)
        product = self._rare.transposed() @ dense
        product[self._common] = sum(
            tile.T @ dense[rows] for rows, tile in self._tiles()
        )
        return product

    def _tiles(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, dense tile) pairs covering the frequent columns."""
        n_rows, width = self.shape[0], len(self._common)
        height, end = _TILE_CELLS // (width + 1) + 1, 0
        for first_row in range(0, n_rows, height):
            lengths = self._lengths[first_row : first_row + height]
            flat_idxs = np.repeat(np.arange(len(lengths)) * width, lengths)
            start, end = end, end + len(flat_idxs)
            flat_idxs += self._places[start:end]
            tile = np.zeros(len(lengths) * width, self._values.dtype)
            tile[flat_idxs] = self._values[start:end]
            yield slice(first_row, first_row + height), tile.reshape(
                len(lengths), width
            )


class TrainingBlock:
    """A block of a few thousand training rows. The last feature column is all ones, for the intercept.

    Each split may have its own `idfs`. Its vectors then differ from the stored ones only by a per-term scale
    factor and a per-row L2 normalization factor, so all splits can share one copy of the features.
    """

    COLUMNS = ("label_idx", "splits", "inner_fold")

    def __init__(
        self,
        batch: pa.RecordBatch,
        vectors: pa.Table,
        n_terms: int,
        precision: type,
        idfs: Idfs | None = None,
    ):
        n_rows = batch.num_rows
        term_idxs = vectors["term_idxs"].combine_chunks()
        weights = vectors["weights"].combine_chunks()
        rows = np.concatenate([term_idxs.value_parent_indices(), np.arange(n_rows)])
        columns = np.concatenate([term_idxs.flatten(), np.full(n_rows, n_terms)])
        values = np.concatenate([weights.flatten(), np.ones(n_rows)], dtype=precision)

        self.features = FeatureMatrix(rows, columns, values, (n_rows, n_terms + 1))
        self.label = batch["label_idx"].to_numpy()
        self.inner_fold = batch["inner_fold"].to_numpy()
        self._splits = batch["splits"].to_numpy()
        self._vocabulary_of = None
        if idfs is not None:
            idf_matrix, self._vocabulary_of = idfs
            self._term_factors = np.pad(idf_matrix, [(0, 0), (0, 1)]).astype(precision)
            norms = np.sqrt(
                [
                    np.bincount(rows, np.square(values * idf[columns]))
                    for idf in self._term_factors
                ]
            )
            self._row_factors = np.divide(
                1, norms, where=norms > 0, out=np.zeros(norms.shape, precision)
            )

    def margins(self, coefficients: np.ndarray, splits: Sequence[int]) -> np.ndarray:
        """Compute the margins for each row of `coefficients`, with features scaled for the corresponding split."""
        if self._vocabulary_of is None:
            return (self.features @ coefficients.T).T
        vocab_idxs = self._vocabulary_of[splits]
        margins = np.ascontiguousarray(
            (self.features @ (coefficients * self._term_factors[vocab_idxs]).T).T
        )
        margins *= self._row_factors[vocab_idxs]
        margins += coefficients[:, -1:]
        return margins

    def weighted_sums(self, weights: np.ndarray, splits: Sequence[int]) -> np.ndarray:
        """Compute the weighted sum of feature vectors for each row of `weights`, scaled for the corresponding split."""
        if self._vocabulary_of is None:
            return self.features.transposed_times(weights.T).T
        vocab_idxs = self._vocabulary_of[splits]
        sums = (
            self.features.transposed_times(
                (weights * self._row_factors[vocab_idxs]).T
            ).T
            * self._term_factors[vocab_idxs]
        )
        sums[:, -1] = weights.sum(axis=1)
        return sums

    def factors(
        self, rows: np.ndarray, columns: np.ndarray, split: int
    ) -> np.ndarray | int:
        """Return the factors that rescale the stored weights at (`rows`, `columns`) for `split`."""
        if self._vocabulary_of is None:
            return 1
        vocab_idx = self._vocabulary_of[split]
        return (
            self._row_factors[vocab_idx, rows] * self._term_factors[vocab_idx, columns]
        )

    def in_split(self, split: int) -> np.ndarray:
        """Return a boolean mask of the rows in the training set of `split`."""
        return self._splits & (1 << split) != 0


class Blocks:
    """A distributed collection of blocks, persisted while used as a context manager."""

    def __init__(self, rdd: RDD):
        self._rdd = rdd

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        n_terms: int,
        precision: type = np.float32,
        vectorize: Vectorizer | None = None,
        idfs: Idfs | None = None,
    ) -> "Blocks":
        """Pack `df` into size-bounded blocks. Requires row_key, and either vectors or a clean_body to `vectorize`."""

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"batch": [pickle.dumps(batch)]})

        def build_blocks(row: Row) -> Iterator[TrainingBlock]:
            for chunk in iter_chunks(
                _split_batch_by_fold(pickle.loads(row.batch)), _BLOCK_BYTES
            ):
                vectors = pa.Table.from_batches(
                    vectorize(chunk["clean_body"]) if vectorize else [chunk]
                )
                yield TrainingBlock(chunk, vectors, n_terms, precision, idfs)

        training_df = _repartition_for_training(df).select(
            *TrainingBlock.COLUMNS,
            *(["clean_body"] if vectorize else ["term_idxs", "weights"]),
        )
        return cls(
            training_df.mapInArrow(serialize, "batch binary").rdd.flatMap(build_blocks)
        )

    def map(self, function: Callable) -> "Blocks":
        """Apply `function` to each block."""
        return Blocks(self._rdd.map(function))

    def total(self, function: Callable[[Any, Any], tuple], parameters: Any) -> tuple:
        """Sum the arrays returned by `function(block, parameters)` over all blocks in a single pass.

        The reduction runs on the executors, so the driver receives one result regardless of the task count.
        Results are accumulated in double precision and transferred in their original dtype.
        """
        broadcast_params = self._rdd.context.broadcast(parameters)
        sums = self._rdd.map(
            lambda block: function(block, broadcast_params.value)
        ).mapPartitions(_sum_results)
        while (n_partitions := sums.getNumPartitions()) > 1:
            keyed_sums = sums.mapPartitionsWithIndex(
                lambda idx, results: ((idx, result) for result in results)
            )
            sums = (
                keyed_sums.partitionBy(math.ceil(n_partitions / _FAN_IN), int)
                .values()
                .mapPartitions(_sum_results)
            )
        try:
            (result,) = sums.collect()
            return result
        finally:
            broadcast_params.destroy()
            # Otherwise the shuffle files from every pass would stay on disk until the next garbage collection.
            sums.cleanShuffleDependencies()

    def gather(
        self,
        map_fn: Callable,
        parameters: Any,
        n_keys: int,
        reduce_fn: Callable[[list], Any],
    ) -> dict[int, Any]:
        """Group the (key, value) pairs from `map_fn(block, parameters)` and apply `reduce_fn` per key, in one pass.

        Keys are integers below `n_keys`. Each is reduced in its own task, so its values must be bounded in size.
        """

        def map_partition(partition_id: int, blocks: Iterator) -> Iterator[tuple]:
            for block_idx, block in enumerate(blocks):
                yield from (
                    (key, (partition_id, block_idx, value))
                    for key, value in map_fn(block, broadcast_params.value)
                )

        def reduce_partition(key: int, pairs: Iterator[tuple]) -> Iterator[tuple]:
            if records := sorted(
                (record for _, record in pairs), key=lambda record: record[:2]
            ):
                yield key, reduce_fn([value for *_, value in records])

        broadcast_params = self._rdd.context.broadcast(parameters)
        results = (
            self._rdd.mapPartitionsWithIndex(map_partition)
            .partitionBy(n_keys, int)
            .mapPartitionsWithIndex(reduce_partition)
        )
        try:
            return dict(results.collect())
        finally:
            broadcast_params.destroy()
            results.cleanShuffleDependencies()

    def __enter__(self) -> "Blocks":
        self._rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_) -> None:
        self._rdd.unpersist()


def _repartition_for_training(df: DataFrame) -> DataFrame:
    """Cluster rows that train the same models and, for large inputs, repartition them evenly across cores.

    Each pass waits for its last task, so having one more task than cores would nearly double its runtime.
    Texts with the same label share more terms, so sorting by label puts more entries in frequent columns.
    """
    group_key = F.concat_ws(":", "splits", "inner_fold")
    row_hash = F.xxhash64("row_key")
    group_sizes = dict(sorted(df.groupBy(group_key).count().collect()))
    n_rows, n_cores, (min_rows, max_rows) = (
        sum(group_sizes.values()),
        df.sparkSession.sparkContext.defaultParallelism,
        _TASK_ROWS,
    )
    if n_rows < n_cores * min_rows:
        return df.sortWithinPartitions("splits", "inner_fold")

    n_partitions = n_cores * math.ceil(n_rows / (n_cores * max_rows))
    spans = dict(
        zip(
            group_sizes,
            zip(accumulate(group_sizes.values(), initial=0), group_sizes.values()),
        )
    )
    span = collection_literal(spans, "map<string, array<bigint>>")[group_key]
    partition_id = ((span[0] + F.pmod(row_hash, span[1])) * n_partitions / n_rows).cast(
        "int"
    )
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "splits", "inner_fold", "label_idx", row_hash
    )


def _split_batch_by_fold(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a sorted batch into runs by (splits, inner_fold), so a pass can skip models that do not train on a run."""
    is_boundary = np.diff(
        [batch[name].to_numpy() for name in ("splits", "inner_fold")]
    ).any(axis=0)
    runs = [
        batch[start:end]
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)])
    ]
    return runs if len(batch) >= _MIN_RUN_ROWS * len(runs) else [batch]


def _sum_results(results: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the element-wise sum of the tuples in `results`, or nothing if it is empty."""
    if (first := next(results, None)) is not None:
        totals = [np.array(part, np.float64) for part in first]
        for result in results:
            for total, part in zip(totals, result):
                total += part
        yield tuple(
            total.astype(np.asarray(part).dtype) for total, part in zip(totals, first)
        )
