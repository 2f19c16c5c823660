"""Prediction by partial matching (PPM): a pretrained byte-context trie with escapes and symbol exclusion.

Each symbol is predicted from the longest context seen in training. A context with total count T over
D distinct symbols assigns probability n / (T + D) to a symbol with count n, and reserves D / (T + D)
for escaping to the next shorter context (method C). After an escape, symbols seen in the longer context
are excluded from T and D. Escaping the empty context gives a uniform distribution over the remaining symbols.

The trie is stored as an edge table and a node table. Each event is packed into one integer: `order` context
symbols followed by the predicted symbol, nine bits each.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.execution import checkpoint_and_clean_shuffles
from mailsift.llm.language_models import EVENT_BATCH_SIZE, LanguageModel, count_events
from mailsift.llm.words import flat_bytes

ORDER = 4
MAX_ORDER = 6

# The alphabet is the 256 byte values plus a boundary symbol, which pads the start of a text and is predicted at its end.
_BOUNDARY = 256
_N_SYMBOLS = 257
_SYMBOL_BITS = 9

_NODE_KEY = ["depth", "context"]
_EDGE_KEY = [*_NODE_KEY, "symbol"]


def fit_ppm(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Fit a PPM model by counting each byte of the ASCII-lowercased texts in contexts of up to `order` bytes.

    Counts are not pruned. Null text is treated as empty, duplicate rows are all counted, and empty input
    yields a uniform distribution. Use the model with `language_models.score_documents`.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}, not {order}")
    extract_events = partial(_byte_events, order=order)
    counts = count_events(docs, extract_events)
    edges = checkpoint_and_clean_shuffles(
        _explode_context_depths(counts, 0, order)
        .groupBy(*_EDGE_KEY)
        .agg(F.sum("n").alias("n"))
    )
    nodes = checkpoint_and_clean_shuffles(_nodes(edges))
    observed_df = _explode_context_depths(counts, order, order).join(nodes, _NODE_KEY)
    log_probs_df = observed_df.select(
        "event",
        "n",
        F.log10(F.col("n") / (F.col("total") + F.col("distinct"))).alias("log10_p"),
    )
    return LanguageModel(
        extract_events,
        checkpoint_and_clean_shuffles(log_probs_df),
        partial(_compute_log_probabilities, edges=edges, nodes=nodes, order=order),
    )


def _byte_events(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    all_symbols = np.insert(data, offsets[1:], 0).astype(np.uint16)
    offsets = offsets + np.arange(len(offsets))
    all_symbols[offsets[1:] - 1] = _BOUNDARY
    for start in range(0, len(all_symbols), EVENT_BATCH_SIZE):
        # Overlap with the previous batch to provide context for this batch's first events.
        context_start = max(0, start - order)
        end = min(start + EVENT_BATCH_SIZE, len(all_symbols))
        symbols = all_symbols[context_start:end]
        text_starts = (
            offsets[(offsets >= context_start) & (offsets < end)] - context_start
        )
        events = symbols.astype(np.int64)
        for lag in range(1, order + 1):
            symbols = np.roll(symbols, 1)
            symbols[text_starts] = _BOUNDARY
            events |= np.left_shift(symbols, _SYMBOL_BITS * lag, dtype=np.int64)
        yield events[start - context_start :], offsets.clip(start, end) - start


def _last_symbols(symbols: Column, count: Column) -> Column:
    return symbols.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), count * _SYMBOL_BITS) - 1
    )


def _explode_context_depths(
    events: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Explode each event into one row per context depth, with the key of the corresponding trie edge."""
    exploded_df = events.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    context = _last_symbols(F.shiftright("event", _SYMBOL_BITS), F.col("depth"))
    return exploded_df.withColumns(
        {"context": context, "symbol": _last_symbols(F.col("event"), F.lit(1))}
    )


def _nodes(edges: DataFrame) -> DataFrame:
    """Aggregate edges into `total`, `distinct` and `excluded` counts per context.

    `excluded` is the total count of the context's symbols in the next shorter context. Any symbol seen in a
    context is also seen in the shorter ones, so this count covers everything an escape excludes.
    """
    backoff_edges = edges.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("context").alias("shorter"),
        "symbol",
        F.col("n").alias("n_shorter"),
    )
    return (
        edges.withColumn(
            "shorter",
            _last_symbols(F.col("context"), F.greatest(F.col("depth") - 1, F.lit(0))),
        )
        .join(backoff_edges, ["depth", "shorter", "symbol"], "left")
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("n").alias("total"),
            F.count("*").alias("distinct"),
            F.sum("n_shorter").alias("excluded"),
        )
    )


def _compute_log_probabilities(
    events: DataFrame, edges: DataFrame, nodes: DataFrame, order: int
) -> DataFrame:
    """Compute each event's log10 probability by summing its escape terms, longest context first, and its symbol term."""
    steps_df = (
        _explode_context_depths(events, 0, order)
        .join(nodes, _NODE_KEY, "left")
        .join(edges, _EDGE_KEY, "left")
    )
    backoff_window = Window.partitionBy("event").orderBy(F.desc("depth"))

    def get_longer_context_count(column_name: str) -> Column:
        return F.coalesce(F.lag(column_name).over(backoff_window), F.lit(0))

    n_distinct = F.col("distinct") - get_longer_context_count("distinct")
    denominator = F.col("total") - get_longer_context_count("excluded") + n_distinct
    escape_log_prob = F.when(
        n_distinct > 0, F.log10(n_distinct / denominator)
    ).otherwise(0.0)
    unseen_log_prob = F.when(
        F.col("depth") == 0, -F.log10(_N_SYMBOLS - F.coalesce("distinct", F.lit(0)))
    ).otherwise(0.0)
    step_log_prob = (
        F.when(get_longer_context_count("n") > 0, 0.0)
        .when(F.col("n") > 0, F.log10(F.col("n") / denominator))
        .otherwise(escape_log_prob + unseen_log_prob)
    )
    return (
        steps_df.withColumn("step", step_log_prob)
        .groupBy("event")
        .agg(F.sum("step").alias("log10_p"))
    )
