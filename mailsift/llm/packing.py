"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

sequences = assemble_sequences(pack_pieces(tokenize_and_split(docs)))
"""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from mailsift.functions.expressions import collection_literal
from mailsift.llm.documents import column_named
from mailsift.llm.execution import (
    map_texts,
    broadcast_with_worker_cache,
    checkpoint_and_clean_shuffles,
)
from mailsift.llm.packing_plan import Pattern, plan_sequences
from mailsift.llm.tokenizing import ChunkTokenizer
from mailsift.llm.vocabularies import read_vocabulary
from mailsift.llm.words import lengths_to_offsets
from mailsift.operators.frames import collect_bounded, require_columns

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2

_SHARDS_PER_PARTITION = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns one row per piece: `doc_id`, `piece`
    (zero-based), `start` (token offset in the document), `length`, and `ids` (little-endian uint32 values).

    `tokenizer_path` points to a `tokenizers` library file. A null or empty text yields one piece containing only
    the EOS token. Rows with null ids and duplicate rows are tokenized as usual, other columns are ignored, and
    empty input yields empty output.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    get_tokenizer = broadcast_with_worker_cache(
        docs.sparkSession,
        read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER),
        ChunkTokenizer,
    )
    eos_bytes = eos_token_id.to_bytes(4, "little")

    def split_into_pieces(token_bytes: bytes) -> list[tuple]:
        n_tokens = len(token_bytes) // 4
        spans = pairwise(
            [0, *range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)]
        )
        return [
            (index, start, end - start, token_bytes[4 * start : 4 * end])
            for index, (start, end) in enumerate(spans)
        ]

    def tokenize_chunk(texts: pa.Array) -> dict:
        ids, offsets = get_tokenizer().encode(texts)
        return {
            "pieces": [
                split_into_pieces(ids[start:end].tobytes() + eos_bytes)
                for start, end in pairwise(offsets.tolist())
            ]
        }

    schema = (
        "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    return map_texts(docs, tokenize_chunk, schema, ["doc_id"]).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, both zero-based and without gaps.

    A global packing plan is built from the histogram of lengths. Each piece's row number within its length
    determines its slot in the plan. Pieces of equal length are ordered by a hash of their numeric, string and
    binary columns; duplicate rows each get their own slot.

    Columns of any type are preserved, including nulls, but existing `sequence_id` and `offset` columns are
    replaced. Raises an error if a `length` is null or not between 1 and `capacity`. Empty input yields empty output.
    """
    require_columns(pieces, "length")
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    hash_cols = (
        field.name
        for field in pieces.schema
        if isinstance(field.dataType, NumericType | StringType | BinaryType)
    )
    sort_key = F.xxhash64(*map(column_named, hash_cols))
    rows = checkpoint_and_clean_shuffles(
        pieces.select(F.struct("*").alias("row"), "length", sort_key.alias("order"))
    )
    length_counts = dict(
        collect_bounded(rows.groupBy("length").count(), capacity, "different lengths")
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    slots = F.broadcast(
        spark.createDataFrame(_places(plan_sequences(length_counts, capacity)))
    )

    slot_index = F.col("number") - F.col("first_number")
    assigned = (
        _with_row_number(rows, length_counts)
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("n_pieces")))
    )
    return assigned.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_index % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its token `ids`, and its pieces' `doc_ids` and `lengths` in order.

    A null `doc_id` appears as a null in `doc_ids`, and a piece with null `ids` makes the whole sequence's `ids`
    null. Duplicate rows are all included, other columns are ignored, and empty input yields empty output.
    Sequence size is bounded regardless of document length.
    """
    require_columns(packed, "sequence_id", "offset", "doc_id", "length", "ids")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _with_row_number(rows: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add `number`, a zero-based row number within each length.

    Each length is sharded in proportion to its piece count, to avoid skew from the many full-length pieces.
    There is one shard per length plus a few per shuffle partition; only shard sizes are collected to the driver.
    """
    extra_shards = _SHARDS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_pieces = max(sum(length_counts.values()), 1)
    shards_per_length = [
        1 + length_counts.get(length, 0) * extra_shards // n_pieces
        for length in range(max(length_counts, default=0) + 1)
    ]
    first_shard_ids = lengths_to_offsets(shards_per_length)

    def lookup(values: np.ndarray, index_col: str) -> Column:
        return collection_literal(values.tolist(), "array<bigint>")[F.col(index_col)]

    shard = lookup(first_shard_ids, "length") + F.pmod(
        "order", lookup(np.array(shards_per_length), "length")
    )
    sharded = rows.withColumn("shard", shard)
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    shard_offsets = lengths_to_offsets(
        [shard_sizes.get(shard_id, 0) for shard_id in range(first_shard_ids[-1])]
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("shard").orderBy("order")) - 1
    )
    return sharded.withColumn(
        "number",
        lookup(shard_offsets, "shard")
        - lookup(shard_offsets[first_shard_ids], "length")
        + index_in_shard,
    )


def _places(plan: dict[Pattern, int]) -> pa.Table:
    """Return one row per run of equal lengths in each pattern, mapping its row numbers to sequences and offsets."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    column_names = [
        "length",
        "first_number",
        "n_pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )
