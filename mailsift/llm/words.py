"""Split batches of text into words without allocating a Python object per word.

Variable-length sequences are stored as one flat array of items plus `offsets`, where
sequence i is items[offsets[i]:offsets[i + 1]].
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_CACHE_BYTES = 16 << 20

_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: word j is distinct[codes[j]], and `offsets` delimits the words of each text."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat items and their offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence as a float. Empty sequences sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    nonempty_idxs = np.flatnonzero(np.diff(offsets))
    sums[nonempty_idxs] = np.add.reduceat(
        values, offsets[nonempty_idxs], dtype=np.float64
    )
    return sums


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, returning a new array. Mixing between inputs makes a hash order-sensitive."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by applying `combine` to growing ranges, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split `data` at `starts` and return the distinct slices and the dictionary index of each slice."""
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(data)).astype(np.int32)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    data, offsets = flat_bytes(texts)
    is_whitespace = _is_space(data)
    is_boundary = np.concatenate([[True], is_whitespace])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
    distinct, codes = _dictionary_encode_slices(data, starts)
    return TokenizedTexts(
        pc.ascii_trim_whitespace(distinct.view(pa.string())),
        codes,
        np.searchsorted(starts, offsets),
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ASCII-lowercased word, and the per-text offsets into those hashes."""
    hashes = [np.empty(0, np.uint64)]
    offsets = np.zeros(len(texts) + 1, np.int64)
    for chunk in _split_long_text(texts):
        words = split_words(pc.ascii_lower(chunk))
        distinct = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes.append(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
            )[words.codes]
        )
        offsets += words.offsets
    return np.concatenate(hashes), offsets


def _split_long_text(texts: pa.Array) -> Iterator[pa.Array]:
    """Chunk a single-text batch at word boundaries, as it may be arbitrarily long. Other batches pass through."""
    if len(texts) != 1:
        return iter([texts])
    return (
        pa.array([match[0]], pa.string())
        for match in _TEXT_CHUNK_PATTERN.finditer(flat_bytes(texts)[0].data)
    )


class WordwiseEncoder:
    """Tokenizes texts word by word, with an LRU cache of token ids per word.

    Each word includes its leading whitespace, so the result is exact for tokenizers that never merge
    whitespace into the preceding word. `encode_words` must return the token ids of each UTF-8 word
    packed as little-endian uint32 values.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], list[bytes]],
        cache_bytes: int = WORD_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        # Most recently used first. Columnar storage takes a fifth of the memory of a dict.
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        data, offsets = flat_bytes(texts)
        starts = self._word_starts(data, offsets)
        distinct, codes = _dictionary_encode_slices(data, starts)
        token_ids, word_offsets = flat_bytes(
            self._look_up(distinct).cast(pa.large_binary()).take(codes)
        )
        return (
            token_ids.view("<u4"),
            word_offsets[np.searchsorted(starts, offsets)] // 4,
        )

    @staticmethod
    def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text starts and of spaces or line feeds that follow definite non-whitespace."""
        is_start = np.append((data == 0x20) | (data == 0x0A), False)
        is_start[1:] &= data > 0x20
        # In UTF-8, non-ASCII whitespace is either two bytes with lead byte C2 or three with lead byte E1 to E3.
        is_start[2:] &= data[:-1] != 0xC2
        is_start[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_start[offsets] = True
        return np.flatnonzero(is_start[:-1])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of the distinct `words`, encoding cache misses and updating the cache."""
        word_idxs = pc.index_in(self._words, words)
        hits = word_idxs.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        encoded = pa.array(
            self._encode_words(
                words.take(misses).to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        token_ids = pa.concat_arrays(
            [self._ids.filter(word_idxs.is_valid()), encoded]
        ).take(np.argsort(np.append(hits, misses)))

        self._words = pa.concat_arrays([words, self._words.filter(word_idxs.is_null())])
        self._ids = pa.concat_arrays([token_ids, self._ids.filter(word_idxs.is_null())])
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._words, self._ids = (
                column[: len(column) * 15 // 16] for column in (self._words, self._ids)
            )
        return token_ids
