"""Learn a lexicon of toxic words and stems from labels, and use it to featurize texts.

Each labelled text is featurized with an out-of-fold version (edition) of the lexicon. Otherwise its
rare words would leak its label, and the model would overfit to the lexicon features.

All qualifying terms are retained. The most frequent are broadcast, and the rest are joined to the texts
that contain them, so the broadcast size does not affect feature values.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bloom import BloomFilter, bloom_left_join
from mailsift.llm.execution import (
    make_chunked_udf,
    is_among_most_used,
    map_texts,
    broadcast_with_worker_cache,
    checkpoint_and_clean_shuffles,
)
from mailsift.llm.hot_keys import counted_join
from mailsift.llm.toxicity_features import (
    STEM_LENGTHS,
    STEM_MARK,
    compute_dense_features,
    distinct_words,
)

FOLDS = 6
# Lexicon editions are indexed by their held-out fold. This one uses all folds.
FULL_LEXICON_INDEX = FOLDS
MAX_BROADCAST_BYTES = 4 << 20

_MIN_TOXIC_COUNT = 2
_ENTRY_FIELDS = ("term", "strengths")
_ENTRIES_TYPE = "array<struct<term: string, strengths: array<float>>>"
# Entry size excluding the term itself: one float per edition plus two offsets.
_ENTRY_BYTES = 4 * (FOLDS + 3)


@dataclass(frozen=True)
class Lexicon:
    """Rows of `term` and per-edition `strengths`, split into a broadcast `head` and an optional checkpointed `tail`."""

    head: pa.Table
    tail: DataFrame | None

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        base_rate: float,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "Lexicon":
        """Build a lexicon from examples with `text`, `label` and `fold`. `base_rate` is the fraction that is toxic."""
        strength_cols = (
            _term_strength(
                _out_of_fold_count("toxic", fold),
                _out_of_fold_count("n", fold),
                base_rate,
            )
            for fold in range(FULL_LEXICON_INDEX + 1)
        )
        terms = checkpoint_and_clean_shuffles(
            _term_counts(examples)
            .filter(_out_of_fold_count("toxic", FULL_LEXICON_INDEX) >= _MIN_TOXIC_COUNT)
            .select(
                "term",
                F.array(*strength_cols).cast("array<float>"),
                _out_of_fold_count("n", FULL_LEXICON_INDEX),
            )
            .toDF(*_ENTRY_FIELDS, "uses")
            .filter(F.array_max("strengths") > 0)
        )
        in_head = is_among_most_used(
            terms,
            F.col("uses"),
            F.octet_length("term") + _ENTRY_BYTES,
            max_broadcast_bytes,
        )
        tail = terms.filter(~in_head).select(*_ENTRY_FIELDS)
        return cls(
            terms.filter(in_head).select(*_ENTRY_FIELDS).toArrow(),
            None if tail.isEmpty() else tail,
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a dense `features` column. Requires a valid `text`, its lexicon `edition` and a high-cardinality `key`."""
        get_head = broadcast_with_worker_cache(
            df.sparkSession,
            self.head,
            lambda table: [column.combine_chunks() for column in table],
        )

        def featurize(
            texts: pa.Array, editions: pa.Array, tail_entries: pa.ListArray
        ) -> list:
            terms, strengths = map(
                pa.concat_arrays, zip(get_head(), tail_entries.flatten().flatten())
            )
            strengths = (
                strengths.flatten().to_numpy().reshape(-1, FULL_LEXICON_INDEX + 1)
            )
            return list(
                compute_dense_features(texts, terms, strengths, editions.to_numpy())
            )

        # Mark the UDF nondeterministic so the optimizer does not duplicate it into downstream filters.
        features = make_chunked_udf(featurize, "array<double>").asNondeterministic()(
            "text", "edition", "joined"
        )
        return self._with_tail_entries(df).select(
            *df.columns, features.alias("features")
        )

    def _with_tail_entries(self, df: DataFrame) -> DataFrame:
        """Add `joined`, the tail entries found in each text. Bloom filters avoid shuffling unmatched terms and texts."""
        if self.tail is None:
            return df.withColumn("joined", F.lit(None).cast(_ENTRIES_TYPE))
        tail_filter = BloomFilter.of_keys(self.tail.select("term"))
        candidate_terms = checkpoint_and_clean_shuffles(
            tail_filter.passed(
                _explode_terms(_words(df, ["key"])).select("key", "term")
            )
        )
        entries = counted_join(candidate_terms, self.tail, ["term"], ["key"]).select(
            "key", F.struct(*_ENTRY_FIELDS).alias("entry")
        )
        return bloom_left_join(
            df,
            entries.groupBy("key").agg(F.collect_set("entry").alias("joined")),
            ["key"],
        )


def _words(df: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Explode each text into one row per distinct `word`, retaining `keep_cols`."""
    word_lists = map_texts(
        df,
        lambda texts: {"words": distinct_words(texts)},
        "words array<string>",
        keep_cols,
    )
    return word_lists.select(*keep_cols, F.explode("words").alias("word")).filter(
        F.col("word") != ""
    )


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each `word` into one row per `term`: the word itself and its stems."""
    word = F.col("word")
    stems = (
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(STEM_MARK)))
        for n in STEM_LENGTHS
    )
    return words.withColumn("term", F.explode(F.array(word, *stems))).filter(
        F.col("term").isNotNull()
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Count each term per fold, in all texts (`n_<fold>`) and in toxic texts (`toxic_<fold>`)."""
    conditions = {f"n_{fold}": F.col("fold") == fold for fold in range(FOLDS)}
    conditions |= {
        f"toxic_{fold}": (F.col("fold") == fold) & (F.col("label") == 1)
        for fold in range(FOLDS)
    }
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    word_counts = _words(examples, ["fold", "label"]).groupBy("word").agg(*count_exprs)
    return (
        _explode_terms(word_counts)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def _out_of_fold_count(prefix: str, held_out_fold: int) -> Column:
    return sum(
        F.col(f"{prefix}_{fold}") for fold in range(FOLDS) if fold != held_out_fold
    )


def _term_strength(
    toxic_count: Column, total_count: Column, base_rate: float
) -> Column:
    """Return the Wilson lower bound (z = 2) of a term's toxic rate, or 0 unless it clearly exceeds the base rate."""
    spread = F.sqrt(
        toxic_count * (total_count - toxic_count) / F.greatest(total_count, F.lit(1))
        + 1
    )
    lower_bound = (toxic_count + 2 - 2 * spread) / (total_count + 4)
    return F.when(
        (toxic_count >= _MIN_TOXIC_COUNT)
        & (lower_bound > base_rate + (1 - base_rate) / 5),
        lower_bound,
    ).otherwise(0.0)
