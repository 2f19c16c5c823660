"""Exact deduplication with a Bloom prefilter, using only DataFrame functions.

The first pass inserts the digest of every text into a Bloom filter that detects bits set more than once,
and keeps only the words containing such a bit. A digest that occurs twice sets all its bits twice.
The second pass therefore shuffles only the rows whose bits are all in the retained words. The rest are
unique and bypass the shuffle.

The first filter is a sparse table that grows with the corpus. Only its retained words are merged into the
broadcast filter, which is sized by their count, up to `max_filter_bytes`. If the duplicates exceed that
capacity, more unique rows are shuffled as false positives, and are compared exactly like the rest.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bloom import MAX_FILTER_BYTES, BloomFilter, compute_word_hash_and_mask
from mailsift.llm.documents import text_or_empty
from mailsift.llm.hot_keys import salted_join
from mailsift.operators.frames import deduplicate_by_key, require_columns
from mailsift.sources.workspace import checkpoint_dataframe

# Empty words cost nothing in the sparse first-pass filter, so it is sized to make bit collisions rare.
_WORDS_PER_ROW = 256


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = fold_ascii_case,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Group the rows whose texts are equal after `normalize`, and mark the largest id in each group as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, and `text_sha256` of the normalized text.
    Null and empty texts form one group. A row with a null id is kept only if every id in its group is null.
    Identical rows are counted separately and share the same `kept` value. Other columns are ignored, and empty
    input gives empty output. Texts of any length are read once, and only their digests are passed downstream.
    """
    require_columns(docs, "doc_id", "text")
    digests = checkpoint_dataframe(docs.select("doc_id", _hash_text(normalize)))
    duplicate_filter = _build_duplicate_filter(digests, max_filter_bytes)
    unique = duplicate_filter.ruled_out(digests)
    candidates = duplicate_filter.passed(digests)
    groups = checkpoint_dataframe(
        candidates.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    annotated = singletons.unionByName(
        salted_join(
            candidates, groups, ["text_sha256"], F.col("group_size"), ["doc_id"]
        )
    )
    return annotated.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = fold_ascii_case,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return exactly one row, with all its columns, per `find_duplicates` group, chosen from those marked as kept.

    Edge cases are grouped as in `find_duplicates`, and empty input gives empty output. Only candidate duplicates
    are hashed twice.
    """
    require_columns(docs, "doc_id", "text")
    digests = checkpoint_dataframe(docs.select("doc_id", _hash_text(normalize)))
    candidate_ids = checkpoint_dataframe(
        _build_duplicate_filter(digests, max_filter_bytes)
        .passed(digests)
        .select("doc_id")
    )
    id_filter = BloomFilter.of_keys(candidate_ids, max_filter_bytes)
    packed_docs = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    candidates = id_filter.passed(packed_docs).select(
        "row", "doc_id", _hash_text(normalize)
    )
    deduplicated = deduplicate_by_key(candidates, ["text_sha256"], greatest="doc_id")
    return (
        id_filter.ruled_out(packed_docs)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _hash_text(normalize: Callable[[Column], Column]) -> Column:
    return F.sha2(normalize(text_or_empty()), 256).alias("text_sha256")


def _build_duplicate_filter(digests: DataFrame, max_filter_bytes: int) -> BloomFilter:
    """Build a Bloom filter that matches every duplicated digest, so any digest it rejects is unique."""
    word, mask = compute_word_hash_and_mask("text_sha256")
    word = F.pmod(word, F.lit(_WORDS_PER_ROW * digests.count() + 1))
    word_masks = digests.select(word.alias("word"), mask.alias("mask"))
    words = word_masks.groupBy("word").agg(
        F.bit_or("mask").alias("mask"), F.sum(F.bit_count("mask")).alias("hits")
    )
    collision_words = checkpoint_dataframe(
        words.filter(F.col("hits") > F.bit_count("mask"))
    )
    return BloomFilter.of_words(collision_words, word, mask, max_filter_bytes)
