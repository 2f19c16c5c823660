"""A fitted soft-voting ensemble of linear classifiers over TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.functions.probability import select_by_max_score
from mailsift.operators.frames import with_projection_barrier
from mailsift.operators.tfidf import Vocabulary


@dataclass(frozen=True, eq=False)
class Voter:
    """A linear classifier with one row of `coefficients` per label and the intercept in the last column.

    Probabilities are the softmax of the scores or, if `one_versus_rest` is set, the sigmoids of
    the scores normalized to sum to 1.
    """

    name: str
    weight: float
    one_versus_rest: bool
    coefficients: np.ndarray

    def probabilities(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return class probabilities for sparse vectors in COO format. Each row is scored independently."""
        scores = np.column_stack(
            [
                np.bincount(rows, coef[columns] * values, n_rows) + coef[-1]
                for coef in self.coefficients
            ]
        )
        if self.one_versus_rest:
            scores = -np.logaddexp(0, -scores)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A set of voters that share the same alphabetically sorted `labels`."""

    labels: tuple[str, ...]
    voters: tuple[Voter, ...]

    def probabilities(
        self, term_idxs: pa.ListArray, weights: pa.ListArray
    ) -> np.ndarray:
        """Return the weighted mean of the voters' probabilities, with shape (n_rows, n_labels)."""
        n_rows = len(term_idxs)
        rows = np.repeat(np.arange(n_rows), term_idxs.value_lengths().to_numpy())
        columns = term_idxs.flatten().to_numpy().astype(np.intp)
        values = weights.flatten().to_numpy()
        total_weight = sum(voter.weight for voter in self.voters)
        probs = np.zeros((n_rows, len(self.labels)))
        for voter in self.voters:
            probs += (
                voter.weight
                / total_weight
                * voter.probabilities(rows, columns, values, n_rows)
            )
        return np.minimum(probs, 1.0)


def with_predictions(
    documents: DataFrame,
    vocabulary: Vocabulary,
    ensembles: Sequence[Ensemble],
    ensemble_idx: Column,
) -> DataFrame:
    """Score `clean_body` and add per-label `probabilities`, the `prediction` and its `probability`.

    `ensemble_idx` selects the ensemble that scores each row. No shuffle is needed, and each task
    holds only one chunk of vectors in memory at a time.
    """
    labels = ensembles[0].labels

    @F.arrow_udf("array<double>")
    def predict_proba(texts: pa.Array, ensemble_idxs: pa.Array) -> pa.Array:
        probs = np.zeros((len(ensemble_idxs), len(labels)))
        end = 0
        for vectors in vocabulary.vectors(texts):
            start, end = end, end + len(vectors)
            for index, ensemble in enumerate(ensembles):
                mask = ensemble_idxs[start:end].to_numpy() == index
                term_idxs = vectors["term_idxs"].filter(mask)
                weights = vectors["weights"].filter(mask)
                probs[start:end][mask] = ensemble.probabilities(term_idxs, weights)
        return pa.ListArray.from_arrays(
            np.arange(len(probs) + 1, dtype=np.int32) * len(labels), probs.ravel()
        )

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a later filter and push that down.
    predict_udf = predict_proba.asNondeterministic()
    probabilities = F.col("probabilities")
    return (
        with_projection_barrier(documents)
        .withColumn("probabilities", predict_udf("clean_body", ensemble_idx))
        .withColumn(
            "prediction", select_by_max_score(collection_literal(labels), probabilities)
        )
        .withColumn("probability", F.array_max(probabilities))
    )
