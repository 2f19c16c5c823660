"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Texts are read once and never shuffled. Documents with the same fingerprint are collapsed into one node before
the search in `mailsift.llm.hamming`, so exact duplicates add no search cost, however many there are.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import connected_components
from mailsift.llm.execution import map_texts, materialize_as_parquet
from mailsift.llm.hamming import BITS, BLOCK_SIZE, find_spanning_links
from mailsift.llm.hot_keys import salted_join

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
SEED = 42

# Long texts are processed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, a bigint holding the bitwise strict majority of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Each window of `shingle_words` words, duplicates
    included, is joined with spaces and hashed with XXH64. A shorter text forms a single shingle, and null,
    empty or blank text has fingerprint 0. Long texts are not truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return map_texts(docs, compute_fingerprints, "fingerprint bigint", ["doc_id"])


def find_components(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components, linking documents whose fingerprints are within Hamming distance `max_distance`.

    The search is exact. Each input row gets the columns of `simhash_documents` plus `component_id`, the minimum
    id in its component, including its own. To deduplicate, keep rows where `component_id` equals `doc_id`.
    Texts without words are linked like any other. Rows with null ids still connect other rows, and a component
    with only null ids has a null `component_id`. Duplicate rows are preserved, other columns are ignored, and
    empty input yields empty output.
    """
    return group_fingerprints(
        simhash_documents(docs, shingle_words), max_distance, block_size
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster precomputed `simhash_documents` output, e.g. from several crawls, as in `find_components`."""
    fingerprints_df = materialize_as_parquet(
        fingerprints_df.select("doc_id", "fingerprint"), compact=False
    )
    nodes = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        materialize_as_parquet(find_spanning_links(nodes, max_distance, block_size))
    ).toDF("fingerprint", "root")
    nodes_with_root = materialize_as_parquet(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = materialize_as_parquet(
        nodes_with_root.groupBy("root").agg(
            F.min("first").alias("component_id"), F.count("*").alias("size")
        )
    )
    component_lookup = salted_join(
        nodes_with_root, components, ["root"], F.col("size"), ["fingerprint"]
    )
    component_lookup = materialize_as_parquet(
        component_lookup.select("fingerprint", "n_rows", "component_id")
    )
    result_df = salted_join(
        fingerprints_df, component_lookup, ["fingerprint"], F.col("n_rows"), ["doc_id"]
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _iter_shingles_by_chunk(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    overlap_words, is_short_text = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = overlap_words + chunk[0].lower().split()
        yield zip(*(words[offset:] for offset in range(shingle_words)))
        overlap_words = words[max(0, len(words) - shingle_words + 1) :]
        is_short_text = is_short_text and len(words) < shingle_words
    if is_short_text and overlap_words:
        yield [overlap_words]
