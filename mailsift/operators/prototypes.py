"""Zero-shot classification without a language model, using similarity to each label's mean embedding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.functions.probability import (
    select_by_max_score,
    is_finite_vector,
    rounded_softmax,
)
from mailsift.operators.frames import collect_bounded

# Capped because prototypes are sent to every task and every row is scored against all of them.
MAX_PROTOTYPES = 10_000


def score_against_prototypes(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Add `predicted_label`, `confidence` and `all_scores`, the softmax of the cosine similarities.

    Rows are dropped unless their `embedding` is a nonzero vector of `dimensions` finite values.
    Scores are ordered by ascending `label`, and ties resolve to the smallest label.
    """
    is_nonzero = (F.array_min("embedding") != 0) | (F.array_max("embedding") != 0)
    valid_df = embeddings.filter(
        is_finite_vector(F.col("embedding"), dimensions) & is_nonzero
    )

    # Cosine similarity is scale-invariant, so the per-label sum is equivalent to the mean.
    sum_exprs = ", ".join(f"sum(embedding[{dim}])" for dim in range(dimensions))
    sums_df = (
        valid_df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.expr(f"array({sum_exprs})"))
    )
    label_sums = sorted(collect_bounded(sums_df, MAX_PROTOTYPES, "labels"))
    prototypes = {label: total for label, total in label_sums if any(total)}
    unit_prototypes = _l2_normalize_rows(list(prototypes.values()), dimensions)

    @F.arrow_udf("array<double>")
    def cosine_similarities(vectors: pa.Array) -> pa.Array:
        similarities = np.einsum(
            "nd,pd->np",
            _l2_normalize_rows(vectors.flatten(), dimensions),
            unit_prototypes,
        )
        return pa.array(list(similarities), pa.list_(pa.float64()))

    labels = collection_literal(
        list(prototypes), f"array<{embeddings.schema['label'].dataType.simpleString()}>"
    )
    return (
        valid_df.filter(F.lit(bool(prototypes)))
        .withColumn("_cosines", cosine_similarities("embedding"))
        .withColumn("predicted_label", select_by_max_score(labels, F.col("_cosines")))
        .withColumn("all_scores", rounded_softmax(F.col("_cosines")))
        .withColumn("confidence", F.array_max("all_scores"))
        .drop("_cosines")
    )


def _l2_normalize_rows(values: list | pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.asarray(values, dtype=np.float64).reshape(-1, dimensions)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
