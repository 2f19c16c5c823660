"""Bloom filters built from DataFrame functions, used to prune rows before a shuffle.

The filters are blocked: all bits of a key lie in one 64-bit word, so an insert is one small row and a probe is
one lookup. A filter is stored as a table of pages of words. It is broadcast, so its size is capped. If the keys
exceed that capacity, the only effect is a higher false positive rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.execution import checkpoint_and_clean_shuffles, materialize_as_parquet

MAX_FILTER_BYTES = 256 << 20
PAGE_WORDS = 16

# These settings give a false positive rate of about 0.5%.
_CELLS_PER_KEY = 3
_KEYS_PER_WORD = 3


def compute_word_hash_and_mask(*key_cols: str) -> tuple[Column, Column]:
    """Return the hash that selects a key's word, and the mask of the key's bits within that word."""
    bit_hash = F.xxhash64(F.lit("cells"), *key_cols)
    offsets = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_CELLS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    return F.xxhash64(*key_cols), reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: materialized `pages`, plus expressions for a row's word index (`place`) and `mask`."""

    pages: DataFrame
    place: Column
    mask: Column

    @classmethod
    def of_words(
        cls, word_masks: DataFrame, word: Column, mask: Column, max_filter_bytes: int
    ) -> "BloomFilter":
        """Build a filter from rows of `word` and `mask`, sized by the row count. Reads `word_masks` twice."""
        target_pages = word_masks.count() // (_KEYS_PER_WORD * PAGE_WORDS)
        max_pages = max_filter_bytes // (8 * PAGE_WORDS)
        n_words = F.lit(PAGE_WORDS * max(1, min(target_pages + 1, max_pages)))
        page, slot = _page_and_slot(F.pmod("word", n_words))
        words = (
            F.bit_or(F.when(slot == i, F.col("mask")).otherwise(0))
            for i in range(PAGE_WORDS)
        )
        pages = word_masks.groupBy(page.alias("_page")).agg(
            F.array(*words).alias("_words")
        )
        return cls(materialize_as_parquet(pages), F.pmod(word, n_words), mask)

    @classmethod
    def of_keys(
        cls, keys: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter from `keys`, reading it twice. Probed tables need the same key column names and types."""
        word, mask = compute_word_hash_and_mask(*keys.columns)
        return cls.of_words(
            keys.select(word.alias("word"), mask.alias("mask")),
            word,
            mask,
            max_filter_bytes,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose bits are all set: every true match, plus a few false positives."""
        return self._where(df, True)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that are definitely not in the filter, the complement of `passed`."""
        return self._where(df, False)

    def _where(self, df: DataFrame, all_bits_set: bool) -> DataFrame:
        page, slot = _page_and_slot(self.place)
        probed = df.withColumns({"_page": page, "_slot": slot, "_mask": self.mask})
        probed = probed.join(F.broadcast(self.pages), "_page", "left")
        matched_bits = F.get("_words", F.col("_slot")).bitwiseAND(F.col("_mask"))
        return probed.filter(
            matched_bits.eqNullSafe(F.col("_mask")) == all_bits_set
        ).select(*df.columns)


def bloom_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join on `join_keys`, shuffling only the rows of `left` that may have a match. Reads `left` twice."""
    right = checkpoint_and_clean_shuffles(right)
    bloom_filter = BloomFilter.of_keys(right.select(*join_keys))
    joined = bloom_filter.passed(left).join(right, list(join_keys), "left")
    return joined.unionByName(bloom_filter.ruled_out(left), allowMissingColumns=True)


def _page_and_slot(word_index: Column) -> tuple[Column, Column]:
    return F.call_function("div", word_index, F.lit(PAGE_WORDS)), (
        word_index % PAGE_WORDS
    ).cast("int")
