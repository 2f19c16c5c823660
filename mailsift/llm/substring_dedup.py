"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each passage.

A window is a `min_length`-byte substring of one document. A single task cannot sort the suffixes of a
whole corpus, so they are partitioned into small blocks that co-locate identical windows:

1. A window's anchor (minimizer) is the minimum hash of its fixed-length substrings. Identical windows
   share an anchor, as do most adjacent windows. Only hashes are shuffled to find repeated anchors.
2. Each repeated anchor is assigned a home bucket based on one of its occurrences. Copies of a passage map
   to the same buckets, so they are shuffled as long passages. The text is hashed once, and Bloom filters
   exclude unique anchors, and text slabs without a repeated anchor, from subsequent shuffles.
3. Home buckets are hash-partitioned into blocks. A suffix array is built for each block, and its longest
   previous factors identify, by exact byte comparison, the windows that also occur earlier in the corpus.

A bucket larger than a block is split across several blocks. The first occurrences within each of those
blocks are then reprocessed with longer anchors until no bucket is oversized.
"""

from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bloom import BloomFilter, bloom_left_join
from mailsift.llm.documents import DOC_KEY, select_keyed_documents
from mailsift.llm.execution import (
    map_chunks,
    checkpoint_and_clean_shuffles,
    materialize_as_parquet,
)
from mailsift.llm.hot_keys import salted_join
from mailsift.llm.spans import replace_spans, merge_spans
from mailsift.llm.suffix_arrays import longest_previous_factors
from mailsift.llm.words import (
    to_list_array,
    flat_bytes,
    mix_hash64,
    sliding_window_reduce,
)
from mailsift.operators.frames import deduplicate_by_key

MIN_LENGTH = 100
BLOCK_BYTES = 1 << 18

# A passage is identified by its document key and starting byte offset.
_POSITION_KEY = (*DOC_KEY, "offset")
_POSITION_SCHEMA = "doc_order bigint, variant bigint, offset int"
_HASHED_AT_ONCE = 1 << 17
_POSITION_BITS = 32
# Text is fetched in fixed-size slabs. This is the slab size as a multiple of `min_length`.
_SLAB_LENGTHS = 16


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same text, including
    overlaps. Texts are UTF-8, matches never cross documents, and all matching uses the original input.
    `block_bytes` controls the suffix array size and does not affect the result.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the removed byte ranges, end exclusive)
    and `kept` (the remaining bytes, where a removal may have split a character). Null text is treated as
    empty, and texts shorter than `min_length` are unchanged. Null ids sort last. Rows with the same id and
    text are treated as one document and get the same result. Other columns are ignored, and empty input
    produces empty output. Long texts are searched in overlapping chunks, so no match is missed.
    """
    if min_length < 1 or block_bytes < 4 * min_length:
        raise ValueError(
            "min_length must be positive, and block_bytes at least four times as much"
        )
    documents = select_keyed_documents(docs)
    spans = (
        _find_repeated_spans(documents, min_length, block_bytes)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )
    docs_with_spans = bloom_left_join(documents, spans, DOC_KEY).select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("binary").alias("content"),
        "spans",
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_chunks(docs_with_spans, _remove_spans, schema)


def _find_repeated_spans(
    documents: DataFrame, min_length: int, block_bytes: int
) -> DataFrame:
    """Return rows of `DOC_KEY` and a byte `span` (array of start and end) that together cover all duplicates."""
    texts = documents.select(
        *DOC_KEY,
        F.lit(0).alias("offset"),
        F.col("text").cast("binary").alias("content"),
    )
    passages = _split_passages(texts, min_length, block_bytes // 4, min_length - 1)
    # Once anchors span whole windows, a narrow home bucket has too few distinct windows to fill more
    # than a quarter of a block. Each further pass then at least halves the bytes left to process.
    narrow_width = block_bytes // (4 * min_length)
    wide_width = _SLAB_LENGTHS * min_length
    initial_passes = [
        (max(1, min_length // 3), wide_width),
        (max(1, min_length * 4 // 5), narrow_width),
    ]

    def search_block(block: pa.Table) -> pa.Table:
        return _search_block(block, min_length)

    span_dfs = []
    for anchor_length, bucket_width in chain(
        initial_passes, repeat((min_length, narrow_width))
    ):
        routes = _assign_blocks(
            _find_candidate_ranges(passages, min_length, anchor_length, bucket_width),
            block_bytes,
        )
        blocks = _with_content(routes, passages, min_length).groupBy("block")
        results = checkpoint_and_clean_shuffles(
            blocks.applyInArrow(
                search_block, f"{_POSITION_SCHEMA}, end int, content binary"
            )
        )
        span_dfs.append(
            results.filter(F.col("content").isNull()).select(
                *DOC_KEY, F.array("offset", "end").alias("span")
            )
        )
        passages = results.filter(F.col("content").isNotNull()).drop("end")
        if passages.isEmpty():
            return reduce(DataFrame.union, span_dfs)


def _split_passages(
    passages: DataFrame, min_length: int, step: int, overlap: int
) -> DataFrame:
    """Split passages into chunks that start every `step` bytes and overlap by `overlap` bytes."""
    starts = F.explode(
        F.sequence(F.lit(0), F.length("content") - min_length, F.lit(step))
    )
    exploded = passages.filter(F.length("content") >= min_length).withColumn(
        "start", starts
    )
    content = F.substring("content", F.col("start") + 1, step + overlap)
    return exploded.select(
        *DOC_KEY,
        (F.col("offset") + F.col("start")).alias("offset"),
        content.alias("content"),
    )


def _find_candidate_ranges(
    passages: DataFrame, min_length: int, anchor_length: int, bucket_width: int
) -> DataFrame:
    """Return ranges whose windows have a repeated anchor: slab key, `start` within the slab, `length` and `home`."""
    find_runs = partial(
        _find_anchor_runs, min_length=min_length, anchor_length=anchor_length
    )
    schema = f"{_POSITION_SCHEMA}, stops array<int>, anchors array<bigint>"
    hashed = checkpoint_and_clean_shuffles(
        map_chunks(passages, find_runs, schema, _HASHED_AT_ONCE)
    )
    runs = hashed.select("*", F.posexplode("anchors").alias("run", "anchor")).select(
        *_POSITION_KEY,
        F.zeroifnull(F.get("stops", F.col("run") - 1)).alias("first"),
        F.get("stops", F.col("run")).alias("stop"),
        "anchor",
    )
    bucket_hash = F.xxhash64(
        *DOC_KEY, F.floor((F.col("offset") + F.col("first")) / bucket_width)
    )
    anchor_buckets = runs.groupBy("anchor").agg(
        F.min(bucket_hash).alias("home"), F.count("*").alias("n")
    )
    anchor_buckets = checkpoint_and_clean_shuffles(
        anchor_buckets.filter(F.col("n") > 1)
    )
    candidates = BloomFilter.of_keys(anchor_buckets.select("anchor")).passed(runs)
    bucketed_runs = salted_join(
        candidates, anchor_buckets, ["anchor"], F.col("n"), [*_POSITION_KEY, "first"]
    )

    start_in_slab = F.col("first") % (_SLAB_LENGTHS * min_length)
    slab_offset = (F.col("offset") + F.col("first") - start_in_slab).alias("offset")
    run = F.struct(
        start_in_slab.alias("first"),
        (F.col("stop") - F.col("first") + start_in_slab).alias("stop"),
        "home",
    )
    runs_by_slab = bucketed_runs.groupBy(*DOC_KEY, slab_offset).agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    return checkpoint_and_clean_shuffles(
        runs_by_slab.select(
            *_POSITION_KEY, F.inline(_merge_adjacent_runs(F.col("runs"), min_length))
        )
    )


def _merge_adjacent_runs(runs: Column, min_length: int) -> Column:
    """Convert sorted window runs to byte ranges, merging adjacent runs that share a home bucket."""

    def is_boundary(run: Column, next_run: Column) -> Column:
        return ~(
            run["stop"].eqNullSafe(next_run["first"])
            & run["home"].eqNullSafe(next_run["home"])
        )

    def to_range(first_run: Column, last_run: Column) -> Column:
        length = last_run["stop"] - first_run["first"] + min_length - 1
        return F.struct(
            first_run["first"].alias("start"),
            length.alias("length"),
            first_run["home"].alias("home"),
        )

    first_runs = F.filter(
        runs, lambda run, index: is_boundary(F.get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: is_boundary(run, F.get(runs, index + 1))
    )
    return F.zip_with(first_runs, last_runs, to_range)


def _assign_blocks(routes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each range a `block`, and set `is_split` if its home bucket is split across blocks."""
    total_bytes = F.sum("length")
    n_blocks = (routes.agg(total_bytes).first()[0] or 0) // block_bytes + 1
    bucket_sizes = routes.groupBy("home").agg(
        F.ceil(total_bytes / block_bytes).alias("parts"), F.count("*").alias("n")
    )
    oversized_buckets = materialize_as_parquet(bucket_sizes.filter(F.col("parts") > 1))
    salt_cols = [*_POSITION_KEY, "start"]
    salt = F.pmod(F.xxhash64(*salt_cols), F.coalesce("parts", F.lit(1)))
    assigned = salted_join(
        routes, oversized_buckets, ["home"], F.col("n"), salt_cols, "left"
    ).select(
        *_POSITION_KEY,
        "start",
        "length",
        F.col("parts").isNotNull().alias("is_split"),
        ((F.pmod(F.xxhash64("home"), F.lit(n_blocks)) + salt) % n_blocks).alias(
            "block"
        ),
    )
    return materialize_as_parquet(assigned, compact=False)


def _with_content(routes: DataFrame, passages: DataFrame, min_length: int) -> DataFrame:
    """Join each range to its content. A run has at most `min_length` windows, so it ends within its slab's overlap."""
    slabs = _split_passages(
        passages, min_length, _SLAB_LENGTHS * min_length, 2 * min_length
    )
    candidate_slabs = deduplicate_by_key(
        BloomFilter.of_keys(routes.select(*_POSITION_KEY)).passed(slabs), _POSITION_KEY
    )
    return routes.join(candidate_slabs, list(_POSITION_KEY)).select(
        *DOC_KEY,
        (F.col("offset") + F.col("start")).alias("offset"),
        F.substring("content", F.col("start") + 1, F.col("length")).alias("content"),
        "is_split",
        "block",
    )


def _find_window_runs(
    labels: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Run-length encode window labels as arrays of passage index, start window, stop window (exclusive) and label.

    `labels` has one entry per window of the concatenated passages. Windows that cross passages are excluded.
    """
    is_run_start = np.concatenate([[True], labels[1:] != labels[:-1]])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(labels)),
        offsets[passage_indices + 1] - min_length + 1,
    )
    passage_indices, starts, stops = (
        values[stops > starts] for values in (passage_indices, starts, stops)
    )
    base_offsets = offsets[passage_indices]
    return (
        passage_indices,
        (starts - base_offsets).astype(np.int32),
        (stops - base_offsets).astype(np.int32),
        labels[starts],
    )


def _find_anchor_runs(
    passages: pa.RecordBatch, min_length: int, anchor_length: int
) -> dict:
    data, offsets = flat_bytes(passages["content"])
    hashes = sliding_window_reduce(
        data.astype(np.uint64),
        anchor_length,
        lambda left, right: mix_hash64(left) + right,
    )
    hashes = mix_hash64(hashes).view(np.int64)
    # Split runs on the anchor's position rather than its value, so identical windows never share a run.
    packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
    minimizers = sliding_window_reduce(
        packed, min_length - anchor_length + 1, np.minimum
    )
    passage_indices, _, stops, run_minimizers = _find_window_runs(
        minimizers, offsets, min_length
    )
    runs = {
        "stops": stops,
        "anchors": hashes[run_minimizers & ((1 << _POSITION_BITS) - 1)],
    }
    run_offsets = np.searchsorted(passage_indices, np.arange(len(offsets)))
    return {name: passages[name] for name in _POSITION_KEY} | {
        name: to_list_array(runs[name], run_offsets) for name in runs
    }


def _parts(
    passages: pa.RecordBatch,
    passage_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> dict:
    """Slice the given byte ranges from the passages and return their position key and content columns."""
    data, offsets = flat_bytes(passages["content"])
    ranges = zip(
        (offsets[passage_indices] + start).tolist(),
        (offsets[passage_indices] + end).tolist(),
    )
    return {name: passages[name].to_numpy()[passage_indices] for name in DOC_KEY} | {
        "offset": passages["offset"].to_numpy()[passage_indices] + start,
        "content": pa.array(
            [data[low:high].tobytes() for low, high in ranges], pa.binary()
        ),
    }


def _search_block(block: pa.Table, min_length: int) -> pa.Table:
    """Return the block's duplicate ranges (null content) and ranges that may occur earlier in another block (with content)."""
    # Deduplicate by position and sort in corpus order, so a smaller index in the block is an earlier window.
    _, order = np.unique(
        np.stack([block[name].to_numpy() for name in _POSITION_KEY], axis=1),
        axis=0,
        return_index=True,
    )
    passages = block.take(order).combine_chunks().to_batches()[0]
    is_repeat = _flag_repeated_windows(passages["content"], min_length)
    runs = _find_window_runs(is_repeat, flat_bytes(passages["content"])[1], min_length)
    should_emit = runs[3] | passages["is_split"].to_numpy(zero_copy_only=False)[runs[0]]
    passage_indices, starts, stops, is_repeated_run = (
        values[should_emit] for values in runs
    )
    columns = _parts(passages, passage_indices, starts, stops + min_length - 1)
    content = pc.if_else(
        is_repeated_run, pa.scalar(None, pa.binary()), columns.pop("content")
    )
    return pa.table(
        columns
        | {
            "end": columns["offset"] + (stops - starts) + (min_length - 1),
            "content": content,
        }
    )


def _flag_repeated_windows(contents: pa.Array, min_length: int) -> np.ndarray:
    """Flag each window of the concatenated passages whose longest previous factor is at least `min_length`.

    Only the first two copies of identical passages are suffix-sorted. Later copies reuse the second one's factors.
    """
    codes = contents.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    capped_indices = np.minimum(
        np.arange(len(order)), np.searchsorted(codes[order], codes[order]) + 1
    )
    representatives, inverse_indices = np.unique(
        order[capped_indices][np.argsort(order)], return_inverse=True
    )

    data, offsets = flat_bytes(contents.take(representatives))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    factors = longest_previous_factors(
        data, (remaining_bytes >= min_length)[: len(data) - min_length + 1], min_length
    )
    factors = (
        to_list_array(np.pad(factors, (0, min_length - 1)), offsets)
        .take(inverse_indices)
        .flatten()
        .to_numpy()
    )
    return factors[: len(factors) - min_length + 1] >= min_length


def _remove_spans(documents: pa.RecordBatch) -> dict:
    contents = documents["content"].to_pylist()
    spans = [
        merge_spans(raw_spans or []) for raw_spans in documents["spans"].to_pylist()
    ]
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": list(map(len, contents)),
        "spans": spans,
        "kept": [
            replace_spans(content, doc_spans, b"")
            for content, doc_spans in zip(contents, spans)
        ],
    }
