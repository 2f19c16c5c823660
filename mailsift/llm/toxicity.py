"""Document toxicity scoring using gradient-boosted trees (GBT) over dense features, with isotonic calibration.

The feature lexicon is learned from the labels, so it covers the same languages as the labelled data.
The final GBT model is trained on all examples. Calibration is fitted on out-of-fold scores: each
example is scored by a model trained without its fold, regardless of the training set size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty
from mailsift.llm.execution import checkpoint_and_clean_shuffles
from mailsift.llm.toxicity_lexicon import (
    FOLDS,
    FULL_LEXICON_INDEX,
    MAX_BROADCAST_BYTES,
    Lexicon,
)
from mailsift.operators.frames import deduplicate_by_key, require_columns
from mailsift.operators.sampling import with_stratified_folds

THRESHOLD = 0.3
MAX_EXAMPLES = 100_000

# A GBT model costs more to fit than a lexicon edition, so each one holds out two lexicon folds.
_TREE_FOLDS = FOLDS // 2
_EXAMPLES_PER_TASK = 20_000
# Calibration is a step function. Blending in the raw score at this weight preserves the ranking within a step.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT model and calibration model. If `trees` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    out_of_fold: DataFrame | None = None
    """Per example: its `label`, its `fold`, and the `raw` score of the trees that did not see it."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "ToxicityModel":
        """Train on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

        Up to `max_examples` labelled texts are sampled by hash and used without truncation. Up to
        `max_broadcast_bytes` of the lexicon is broadcast and the rest is joined, which does not affect scores.
        Label rows with nulls are ignored, conflicting labels resolve to toxic, and texts are deduplicated.
        With only one class the model returns a constant score, which is 0 if there are no labels.
        """
        examples = _build_training_examples(docs, labels, max_examples)
        n_examples, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_examples):
            return cls(float(n_toxic > 0))

        lexicon = Lexicon.learn(examples, n_toxic / n_examples, max_broadcast_bytes)
        features_df = lexicon.with_features(
            examples.withColumn("edition", F.col("fold"))
        ).drop("text")
        # Boosting runs about a hundred short passes, which are faster with few partitions. Sorting makes them deterministic.
        n_partitions = n_examples // _EXAMPLES_PER_TASK + 1
        partitioned_df = features_df.repartitionById(
            n_partitions, F.pmod("key", F.lit(n_partitions)).cast("int")
        )
        train_df = checkpoint_and_clean_shuffles(
            partitioned_df.sortWithinPartitions("key")
        ).withColumn("features", array_to_vector("features"))

        fold = F.col("fold") % _TREE_FOLDS
        # Fit sequentially: each pass allocates broadcast buffers, and the driver heap grows with the allocation rate.
        trees = _grow_trees(train_df)
        fold_models = [
            _grow_trees(train_df.filter(fold != held_out))
            for held_out in range(_TREE_FOLDS)
        ]
        scores = (
            _with_raw_score(train_df.filter(fold == held_out), model)
            for held_out, model in enumerate(fold_models)
        )
        out_of_fold = reduce(DataFrame.union, scores).select("label", "fold", "raw")
        calibration = IsotonicRegression(
            featuresCol="raw", predictionCol="calibrated"
        ).fit(out_of_fold)
        return cls(n_toxic / n_examples, lexicon, trees, calibration, out_of_fold)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the estimated probability that the text is toxic, for each input row.

        The score depends only on the full text. Null text is scored as empty. Null ids and duplicate rows
        are preserved, other columns are ignored, and empty input produces empty output. Only texts with
        terms outside the broadcast part of the lexicon are shuffled.
        """
        return self._scored(docs, F.struct("doc_id")).select("row.doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns regardless of name.

        Long texts are not truncated. Null text is scored as empty but remains null. Rows with null ids are
        scored normally, duplicate rows are kept or dropped together, and empty input produces empty output.
        """
        return (
            self._scored(docs, F.struct("*"))
            .filter(F.col("score") < threshold)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, row: Column) -> DataFrame:
        require_columns(docs, "doc_id", "text")
        if self.trees is None:
            return docs.select(row.alias("row"), F.lit(self.base_rate).alias("score"))
        input_df = docs.select(
            row,
            F.make_valid_utf8(text_or_empty()),
            F.xxhash64("doc_id", "text"),
            F.lit(FULL_LEXICON_INDEX),
        )
        features_df = self.lexicon.with_features(
            input_df.toDF("row", "text", "key", "edition")
        )
        raw_scores = _with_raw_score(
            features_df.select("row", array_to_vector("features").alias("features")),
            self.trees,
        )
        score = (1 - _RAW_SCORE_WEIGHT) * F.col(
            "calibrated"
        ) + _RAW_SCORE_WEIGHT * F.col("raw")
        return self.calibration.transform(raw_scores).withColumn("score", score)


def _grow_trees(examples: DataFrame) -> GBTClassificationModel:
    return GBTClassifier(
        maxIter=20, maxDepth=3, stepSize=0.3, maxBins=128, seed=42
    ).fit(examples)


def _with_raw_score(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("raw")
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the deduplicated labelled texts, each with its hash as `key`, a `label` and a stratified `fold`."""
    require_columns(docs, "doc_id", "text")
    require_columns(labels, "doc_id", "toxic")
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    labelled = checkpoint_and_clean_shuffles(
        texts.withColumns(
            {"key": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
        )
    )
    # Deduplicate and assign folds without the text column to avoid shuffling it.
    deduplicated = deduplicate_by_key(
        labelled.select("row", "key", "label"), ["key"], greatest="label"
    )
    deduplicated = checkpoint_and_clean_shuffles(
        deduplicated.orderBy("key")
        .limit(max_examples)
        .withColumn("label", F.col("label").cast("string"))
    )
    folds = checkpoint_and_clean_shuffles(
        with_stratified_folds(deduplicated, "label", FOLDS, "key").select("row", "fold")
    )
    return labelled.join(F.broadcast(folds), "row").select(
        "key", "text", "label", "fold"
    )
