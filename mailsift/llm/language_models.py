"""Document scoring with table-backed language models of any size.

A model converts a text into events, such as words or bytes in context, and assigns each a probability.
The most frequent events are broadcast and scored map-side. The rest are counted per text and joined with
the model's table, so the broadcast size does not affect the scores.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty
from mailsift.llm.execution import (
    iter_chunks,
    is_among_most_used,
    map_texts,
    broadcast_with_worker_cache,
    checkpoint_and_clean_shuffles,
)
from mailsift.llm.hot_keys import salted_join
from mailsift.llm.words import to_list_array, segment_sums, word_hashes

MAX_BROADCAST_EVENTS = 1 << 20
EVENT_BATCH_SIZE = 1 << 20

_END_OF_TEXT = 0

type Events = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class LanguageModel:
    """A language model backed by a table of event log probabilities.

    `events` yields the 64-bit events of the given texts in batches of at most `EVENT_BATCH_SIZE`, each with the
    offsets of all texts within that batch. `table` holds `event`, `n` and `log10_p` for every event seen in
    training, and `price_unseen` adds `log10_p` to a DataFrame of unseen events.
    """

    events: Events
    table: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]

    def training_events(self) -> int:
        """Return the total number of training events, including repeats."""
        return self.table.agg(F.sum("n")).first()[0] or 0


def count_events(docs: DataFrame, extract_events: Events) -> DataFrame:
    """Return each `event` in the corpus with its count `n`, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for events, _ in (
            event_batch
            for chunk in iter_chunks(batches)
            for event_batch in extract_events(chunk["text"])
        ):
            pending.append(
                pa.table(list(np.unique(events, return_counts=True)), ["event", "n"])
            )
            if sum(map(len, pending)) > EVENT_BATCH_SIZE:
                yield from _sum_counts(pending).to_batches()
                pending = []
        yield from _sum_counts(pending).to_batches() if pending else ()

    partial_counts = docs.select(
        F.make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(count_partition, "event bigint, n bigint")
    return checkpoint_and_clean_shuffles(
        partial_counts.groupBy("event").agg(F.sum("n").alias("n"))
    )


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    """Sum the last column, `n`, grouped by all other columns."""
    *key_cols, count_col = counts[0].column_names
    sums = (
        pa.concat_tables(counts)
        .group_by(key_cols, use_threads=False)
        .aggregate([(count_col, "sum")])
    )
    return sums.select([*key_cols, "n_sum"]).rename_columns([*key_cols, count_col])


def fit_unigrams(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit a unigram baseline with additive smoothing: p = (c + smoothing) / (N + smoothing * (V + 1)).

    Text is split into words on ASCII whitespace, with A-Z lowercased, and words are identified by a 64-bit hash.
    Each text also contributes one end-of-text event.
    """
    counts = count_events(docs, _word_events)
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    log10_p = F.log10(
        (F.col("n") + smoothing) / (n_tokens + smoothing * (vocab_size + 1))
    )
    return LanguageModel(
        _word_events,
        counts.withColumn("log10_p", log10_p),
        lambda unseen: unseen.withColumn("n", F.lit(0)).select(
            "event", log10_p.alias("log10_p")
        ),
    )


def _word_events(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes, offsets = word_hashes(texts)
    events = np.insert(hashes.view(np.int64), offsets[1:], _END_OF_TEXT)
    offsets = offsets + np.arange(len(offsets))
    for start in range(0, len(events), EVENT_BATCH_SIZE):
        yield events[start : start + EVENT_BATCH_SIZE], offsets.clip(
            start, start + EVENT_BATCH_SIZE
        ) - start


def score_documents(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    max_broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Score each text with all `models` in a single pass.

    Returns one row per input row: `doc_id` and a struct column named after each model, containing `n_events`,
    `n_known` (events seen in training) and `log10_probability`.

    A null or empty text is scored on its end-of-text event only. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input yields empty output. Texts are not truncated. Each model
    broadcasts at most `max_broadcast_events` events, at 16 bytes each.
    """
    model_names = list(models)
    extractors = [model.events for model in models.values()]
    get_lookups = broadcast_with_worker_cache(
        docs.sparkSession,
        [
            _collect_most_frequent(model.table, max_broadcast_events)
            for model in models.values()
        ],
        # Lookup misses return index -1, so append a log probability of 0 for them.
        lambda tables: [
            (pd.Index(events), np.append(log_probs, 0.0))
            for events, log_probs in tables
        ],
    )

    def score_chunk(texts: pa.Array) -> dict:
        results = (
            _score_frequent_events(extract(texts), *lookup)
            for extract, lookup in zip(extractors, get_lookups())
        )
        return {
            f"{name}_{i}": values
            for i, columns in enumerate(results)
            for name, values in columns.items()
        }

    model_indices = range(len(model_names))
    schema = ", ".join(
        f"n_{i} bigint, sum_{i} double, rare_{i} array<bigint>, times_{i} array<int>"
        for i in model_indices
    )
    partial_scores = checkpoint_and_clean_shuffles(
        map_texts(docs, score_chunk, schema, ["doc_id"]).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    with_rare_scores = reduce(
        lambda acc, i: acc.join(
            _score_rare_events(partial_scores, i, models[model_names[i]]), "row", "left"
        ),
        model_indices,
        partial_scores,
    )
    score_cols = (
        F.struct(
            F.col(f"n_{i}").alias("n_events"),
            (F.col(f"n_{i}") - F.coalesce(f"n_unseen_{i}", F.lit(0))).alias("n_known"),
            (F.col(f"sum_{i}") + F.coalesce(f"rare_sum_{i}", F.lit(0.0))).alias(
                "log10_probability"
            ),
        ).alias(model_names[i])
        for i in model_indices
    )
    return with_rare_scores.select("doc_id", *score_cols)


def _collect_most_frequent(
    table: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    top_events = (
        table.where(is_among_most_used(table, F.col("n"), F.lit(1), limit))
        .select("event", "log10_p")
        .toArrow()
    )
    return top_events["event"].to_numpy(), top_events["log10_p"].to_numpy()


def _score_frequent_events(
    event_batches: Iterator[tuple[np.ndarray, np.ndarray]],
    frequent_events: pd.Index,
    log_probs: np.ndarray,
) -> dict:
    """Score the broadcast events of each text and count the rest.

    Returns, per text, the total event count (`n`), the summed log probability of the broadcast events (`sum`),
    and the remaining distinct events (`rare`) with their counts (`times`).
    """
    n_events, log_prob_sums, batch_counts = 0, 0.0, []
    for events, offsets in event_batches:
        indices = frequent_events.get_indexer(events)
        n_events = n_events + np.diff(offsets)
        log_prob_sums = log_prob_sums + segment_sums(log_probs[indices], offsets)
        rare = np.flatnonzero(indices < 0)
        text_indices = np.searchsorted(offsets, rare, "right") - 1
        batch_counts.append(
            _sum_counts(
                [
                    pa.table(
                        {
                            "text": text_indices,
                            "event": events[rare],
                            "n": np.ones(len(rare), np.int64),
                        }
                    )
                ]
            )
        )
    total_counts = _sum_counts(batch_counts).sort_by("text")
    offsets = np.searchsorted(total_counts["text"], np.arange(len(log_prob_sums) + 1))
    rare = total_counts["event"].to_numpy()
    occurrences = total_counts["n"].to_numpy().astype(np.int32)
    return {
        "n": n_events,
        "sum": log_prob_sums,
        "rare": to_list_array(rare, offsets),
        "times": to_list_array(occurrences, offsets),
    }


def _score_rare_events(
    partial_scores: DataFrame, model_index: int, model: LanguageModel
) -> DataFrame:
    """For each row with non-broadcast events, sum their log probabilities and count those unseen in training."""
    rare_events = partial_scores.select(
        "row", F.inline(F.arrays_zip(f"rare_{model_index}", f"times_{model_index}"))
    ).toDF("row", "event", "times")
    event_stats = checkpoint_and_clean_shuffles(
        rare_events.groupBy("event")
        .count()
        .join(model.table.select("event", "log10_p"), "event", "left")
    )
    unseen = event_stats.where(F.col("log10_p").isNull()).select("event", "count")
    scored_unseen = unseen.join(
        model.price_unseen(unseen.select("event")), "event"
    ).withColumn("is_unseen", F.lit(True))
    log_probs = event_stats.where(F.col("log10_p").isNotNull()).unionByName(
        checkpoint_and_clean_shuffles(scored_unseen), allowMissingColumns=True
    )
    occurrences = F.col("times")
    return (
        salted_join(rare_events, log_probs, ["event"], F.col("count"), ["row"])
        .groupBy("row")
        .agg(
            F.sum(occurrences * F.col("log10_p")).alias(f"rare_sum_{model_index}"),
            F.sum(F.when(F.col("is_unseen"), occurrences)).alias(
                f"n_unseen_{model_index}"
            ),
        )
    )
