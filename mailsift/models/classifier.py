"""Fit, cross-validate, save and apply the text classifier: a TF-IDF vocabulary plus a voting ensemble.

A corpus is a training set with the columns source, email_id, clean_body and label. Training scans
it several times, so it is materialized once up front. The output of `materialize_corpus` is reused as is.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailsift.functions.expressions import collection_literal
from mailsift.models.training import (
    INNER_FOLDS,
    MAX_SPLITS,
    SVM,
    VOTE_WEIGHTS,
    SplitGroup,
    fit_ensembles,
    fit_split_groups,
)
from mailsift.models.voting import Ensemble, Voter, with_predictions
from mailsift.operators.frames import filter_without_pushdown
from mailsift.operators.sampling import (
    FOLDS,
    MIN_CLASS_ROWS,
    assign_fold,
    with_shuffled_rank,
)
from mailsift.operators.tfidf import Vocabulary
from mailsift.operators.training_sets import REAL, union_training_sets
from mailsift.sources.incremental import AppendTable
from mailsift.sources.workspace import checkpoint_dataframe

_TEXTS = pa.list_(pa.string())
_NUMBERS = pa.list_(pa.float64())
_VOTER_TYPE = pa.struct(
    {
        "name": pa.string(),
        "weight": pa.float64(),
        "one_versus_rest": pa.bool_(),
        "coefficients": pa.list_(_NUMBERS),
    }
)
_MODEL_SCHEMA = pa.schema(
    {
        "terms": _TEXTS,
        "idf": _NUMBERS,
        "labels": _TEXTS,
        "voters": pa.list_(_VOTER_TYPE),
    }
)


@dataclass(frozen=True)
class TextClassifier:
    """Classifies emails by `clean_body`. Prediction is a projection, so it supports streaming DataFrames."""

    vocabulary: Vocabulary
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        min_class_rows: int = MIN_CLASS_ROWS,
        vote_weights: Mapping[str, float] = VOTE_WEIGHTS,
    ) -> "TextClassifier":
        """Train on the labelled rows of `corpus`, with every label oversampled to `min_class_rows`."""
        # Only SVM calibration needs inner folds, which require a shuffle.
        corpus_df = (
            materialize_corpus(corpus)
            if SVM in vote_weights
            else checkpoint_dataframe(_filter_labelled(corpus))
        )
        inner_rank = F.col("rank") if SVM in vote_weights else F.lit(0)
        vocabulary, (ensemble,) = _train(
            corpus_df, F.lit(1), inner_rank, 1, min_class_rows, vote_weights
        )
        return cls(vocabulary, ensemble)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `prediction`, the most probable label (ties broken alphabetically), and its `probability`."""
        return self._scored(documents).select(
            *documents.columns, "prediction", "probability"
        )

    def label_probabilities(self, documents: DataFrame) -> DataFrame:
        """Return one (email_id, label, probability) row per document and training label."""
        label_probs = F.arrays_zip(
            collection_literal(self.ensemble.labels), "probabilities"
        )
        return self._scored(documents).select(
            "email_id", F.inline(label_probs).alias("label", "probability")
        )

    def _scored(self, documents: DataFrame) -> DataFrame:
        return with_predictions(documents, self.vocabulary, [self.ensemble], F.lit(0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as a new version under `path`.

        The vocabulary, IDF weights and voters are written as a single Parquet row, so they always
        stay consistent and an interrupted save leaves the previous version active.
        """
        voters = [
            vars(voter) | {"coefficients": list(voter.coefficients)}
            for voter in self.ensemble.voters
        ]
        model = asdict(self.vocabulary) | {
            "labels": self.ensemble.labels,
            "voters": voters,
        }
        versions = _model_versions_table(spark, path)
        version = max(versions.batches(), default=-1) + 1
        versions.write(
            spark.createDataFrame(pa.Table.from_pylist([model], _MODEL_SCHEMA)), version
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a saved model exists under `path`."""
        return bool(_model_versions_table(spark, path).batches())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load the latest model version from `path`."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"no model is saved in {path}")
        versions = _model_versions_table(spark, path)
        (model,) = versions.read({max(versions.batches())}).toArrow().to_pylist()
        voters = tuple(
            Voter(**voter | {"coefficients": np.array(voter["coefficients"])})
            for voter in model["voters"]
        )
        return cls(
            Vocabulary(tuple(model["terms"]), tuple(model["idf"])),
            Ensemble(tuple(model["labels"]), voters),
        )


@dataclass(frozen=True)
class CrossValidationResult:
    """The result of `cross_validate`."""

    tested: DataFrame
    """The real messages with all their columns, their `fold`, and the out-of-fold `prediction` and `probability`."""
    labels: tuple[str, ...]
    """All labels in the corpus."""
    final_model: TextClassifier | None
    """The model trained on all rows, if requested."""

    @property
    def predictions(self) -> DataFrame:
        """The email_id, label, fold, prediction and probability columns of `tested`."""
        return _select_out_of_fold_columns(self.tested)


def materialize_corpus(
    corpus: DataFrame, add_columns: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Checkpoint the labelled rows to the shared directory, with the `rank` used for fold assignment.

    Ranking requires a shuffle. `add_columns` runs afterwards, so its columns, even `clean_body`, are not shuffled.
    """
    if "rank" in corpus.columns:
        return corpus
    # Cache the input: ranking reads it twice, and computing labels can require scanning every text.
    labelled_df = _filter_labelled(corpus).persist()
    try:
        return checkpoint_dataframe(add_columns(_with_rank(labelled_df)))
    finally:
        labelled_df.unpersist()


def cross_validate(
    corpus: DataFrame,
    folds: int = FOLDS,
    min_class_rows: int = MIN_CLASS_ROWS,
    fit_final: bool = False,
) -> CrossValidationResult:
    """Predict each stratified fold of the real rows with an ensemble trained on all other rows.

    Rows from other sources are in every training set and no test fold. Oversampling is applied per
    training set, so duplicates of a test row cannot leak into it. The vocabulary is fitted once on
    the whole corpus, which lets all folds and the final model share passes over the data.
    """
    n_splits = folds + fit_final
    if n_splits > MAX_SPLITS:
        raise ValueError(f"at most {MAX_SPLITS} ensembles can be trained together")
    split_mask = _splits(folds, n_splits)
    corpus = materialize_corpus(corpus)
    return _build_validation_result(
        corpus,
        folds,
        *_train(corpus, split_mask, _rank_within_fold(folds), n_splits, min_class_rows),
    )


def cross_validate_real_and_combined(
    real_df: DataFrame,
    other_df: DataFrame,
    combined_min_class_rows: int,
    fit_final: bool = False,
) -> tuple[CrossValidationResult, CrossValidationResult]:
    """Cross-validate on `real_df` alone and on its union with `other_df`; `fit_final` applies to the union.

    Each run has its own vocabulary and ensembles, but the real rows are counted, packed and scanned once for both.
    """
    real_df = materialize_corpus(real_df)
    corpus = union_training_sets(real_df, materialize_corpus(other_df))
    is_real = F.col("source") == REAL
    n_splits = FOLDS + fit_final
    training_specs = [
        (
            F.when(is_real, _splits(FOLDS, FOLDS)).otherwise(0),
            SplitGroup(FOLDS, MIN_CLASS_ROWS),
        ),
        (_splits(FOLDS, n_splits), SplitGroup(n_splits, combined_min_class_rows)),
    ]
    real_fit, combined_fit = _train_jointly(
        corpus, training_specs, _rank_within_fold(FOLDS)
    )
    return _build_validation_result(
        real_df, FOLDS, *real_fit
    ), _build_validation_result(corpus, FOLDS, *combined_fit)


def cross_validate_with_fold_vocabularies(
    corpus: DataFrame, folds: int = FOLDS, min_class_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Return predictions like `cross_validate`, but fit each fold's vocabulary on its training rows only.

    This shows how much leakage from the shared vocabulary inflates accuracy. Folds still share training passes.
    """
    folds_df = materialize_corpus(corpus).withColumn("fold", _test_fold(folds))
    predictions = []
    for fold_batch in batched(range(folds), MAX_SPLITS):
        test_filters = [F.col("fold").eqNullSafe(fold) for fold in fold_batch]
        training_specs = [
            ((~is_test).cast("int"), SplitGroup(1, min_class_rows))
            for is_test in test_filters
        ]
        for is_test, (vocabulary, (ensemble,)) in zip(
            test_filters,
            _train_jointly(folds_df, training_specs, _rank_within_fold(folds)),
        ):
            predictions.append(
                TextClassifier(vocabulary, ensemble).predict(folds_df.where(is_test))
            )
    return _select_out_of_fold_columns(reduce(DataFrame.unionByName, predictions))


def _model_versions_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, from_arrow_schema(_MODEL_SCHEMA))


def _filter_labelled(corpus: DataFrame) -> DataFrame:
    return filter_without_pushdown(corpus, F.col("label").isNotNull())


def _with_rank(corpus: DataFrame) -> DataFrame:
    """Add a stratified `rank`. Real rows rank first, so other sources do not affect their fold assignment."""
    stratum = F.concat(F.when(F.col("source") == REAL, "0").otherwise("1"), "label")
    return with_shuffled_rank(corpus.withColumn("stratum", stratum), "stratum").drop(
        "stratum"
    )


def _test_fold(folds: int) -> Column:
    return F.when(F.col("source") == REAL, assign_fold(F.col("rank"), folds))


def _splits(folds: int, n_splits: int) -> Column:
    """Return a bitmask of each row's training splits: all except the one that holds out its fold."""
    full_mask = (1 << n_splits) - 1
    train_mask = collection_literal(
        [full_mask - (1 << fold) for fold in range(folds)], "array<bigint>"
    )[_test_fold(folds)]
    return F.coalesce(train_mask, F.lit(full_mask))


def _rank_within_fold(folds: int) -> Column:
    """Rank rows consecutively within each fold, so inner folds stay stratified in every split."""
    return F.floor(F.col("rank") / folds) + F.col("rank") % folds


def _train(
    corpus: DataFrame,
    split_mask: Column,
    inner_rank: Column,
    n_splits: int,
    min_class_rows: int,
    vote_weights: Mapping[str, float] = VOTE_WEIGHTS,
) -> tuple[Vocabulary, list[Ensemble]]:
    """Fit the vocabulary and one ensemble per split, assigning rows to inner folds by `inner_rank`.

    Features are only cached: partitions lost by an executor are recomputed from the materialized corpus.
    """
    vocabulary = Vocabulary.fit(corpus)
    training_df = _training_rows(corpus, split_mask, inner_rank)
    n_terms = len(vocabulary.terms)
    return vocabulary, fit_ensembles(
        training_df, n_splits, n_terms, min_class_rows, vote_weights, vocabulary.vectors
    )


def _train_jointly(
    corpus: DataFrame,
    training_specs: Sequence[tuple[Column, SplitGroup]],
    inner_rank: Column,
) -> list[tuple[Vocabulary, list[Ensemble]]]:
    """Train like `_train` for each (split mask, group) pair, fitting each vocabulary only on that group's rows."""
    vocabularies = Vocabulary.fit_each(
        corpus, [split_mask != 0 for split_mask, _ in training_specs]
    )
    terms = tuple(
        sorted(set().union(*(vocabulary.terms for vocabulary in vocabularies)))
    )
    groups = []
    for (_, group), vocabulary in zip(training_specs, vocabularies):
        idf = dict(zip(vocabulary.terms, vocabulary.idf))
        groups.append(
            replace(group, idf=np.array([idf.get(term, 0.0) for term in terms]))
        )

    bit_offsets = accumulate((group.n_splits for group in groups), initial=0)
    combined_mask = sum(
        F.shiftleft(split_mask.cast("bigint"), offset)
        for (split_mask, _), offset in zip(training_specs, bit_offsets)
    )
    training_df = _training_rows(corpus, combined_mask, inner_rank)
    unweighted_vocabulary = Vocabulary(terms, (1.0,) * len(terms))
    return list(
        zip(
            vocabularies,
            fit_split_groups(
                training_df,
                groups,
                len(terms),
                VOTE_WEIGHTS,
                unweighted_vocabulary.vectors,
            ),
        )
    )


def _training_rows(
    corpus: DataFrame, split_mask: Column, inner_rank: Column
) -> DataFrame:
    return corpus.select(
        F.struct("source", "email_id").alias("row_key"),
        "label",
        "clean_body",
        split_mask.cast("bigint").alias("splits"),
        assign_fold(inner_rank, INNER_FOLDS).alias("inner_fold"),
    )


def _build_validation_result(
    corpus: DataFrame, folds: int, vocabulary: Vocabulary, ensembles: list[Ensemble]
) -> CrossValidationResult:
    """Build the result from one ensemble per fold. An extra ensemble, if present, becomes the final model."""
    real_df = corpus.withColumn("fold", _test_fold(folds)).where(
        F.col("fold").isNotNull()
    )
    predictions_df = with_predictions(
        real_df, vocabulary, ensembles[:folds], F.col("fold")
    )
    return CrossValidationResult(
        predictions_df.select(*real_df.columns, "prediction", "probability"),
        ensembles[0].labels,
        TextClassifier(vocabulary, ensembles[-1]) if len(ensembles) > folds else None,
    )


def _select_out_of_fold_columns(predictions: DataFrame) -> DataFrame:
    return predictions.select("email_id", "label", "fold", "prediction", "probability")
