"""Vectorized counting of the unigrams and bigrams defined in `functions.terms`.

Words are dictionary-encoded and a bigram is a pair of word ids, so no string is allocated per term occurrence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailsift.functions.patterns import ASCII_ALNUM_CHARS

_NON_ALNUM_TO_SPACE = bytes(
    byte if chr(byte) in ASCII_ALNUM_CHARS else ord(" ") for byte in range(256)
)


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms in `texts`, their document frequencies and their total counts."""
    text_idxs, tokens = _tokenize(texts)
    encoded = tokens.dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    bigram_text_idxs, bigram_keys = _pairs(text_idxs, word_ids, len(words))
    bigrams = pa.array(bigram_keys).dictionary_encode()
    first_words, second_words = map(
        words.take, np.divmod(bigrams.dictionary.to_numpy(), len(words))
    )
    terms = pa.concat_arrays(
        [words, pc.binary_join_element_wise(first_words, second_words, " ")]
    )

    term_idxs = np.concatenate([word_ids, bigrams.indices.to_numpy() + len(words)])
    _, deduped_term_idxs, _ = _count_text_term_pairs(
        np.concatenate([text_idxs, bigram_text_idxs]), term_idxs
    )
    return (
        terms,
        np.bincount(deduped_term_idxs, minlength=len(terms)),
        np.bincount(term_idxs, minlength=len(terms)),
    )


class TermCounter:
    """Counts term occurrences against a fixed vocabulary."""

    def __init__(self, terms: Sequence[str]):
        split_terms = [term.split(" ", 1) for term in terms]
        # Id 0 is reserved for out-of-vocabulary words.
        word_to_id = {
            word: idx
            for idx, word in enumerate(
                dict.fromkeys(
                    [" ", *(word for term_words in split_terms for word in term_words)]
                )
            )
        }
        self._words = pa.array(list(word_to_id))
        self._term_of_word = np.full(len(word_to_id), -1, np.int32)
        self._starts_pair, self._ends_pair = np.zeros((2, len(word_to_id)), bool)
        bigram_to_term_idx = {}
        for term_idx, term_words in enumerate(split_terms):
            first_id = word_to_id[term_words[0]]
            last_id = word_to_id[term_words[-1]]
            if len(term_words) == 2:
                bigram_to_term_idx.setdefault(
                    first_id * len(word_to_id) + last_id, term_idx
                )
                self._starts_pair[first_id] = self._ends_pair[last_id] = True
            elif self._term_of_word[first_id] < 0:
                self._term_of_word[first_id] = term_idx
        self._pair_keys = pa.array(list(bigram_to_term_idx), pa.int64())
        self._term_of_pair = np.int32([*bigram_to_term_idx.values(), -1])

    def count(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the total terms per text, then the text indices, term indices and counts of vocabulary terms.

        Totals include out-of-vocabulary terms, and the other three arrays are sorted by text and term index.
        Each word is hashed once. A bigram is hashed only if each of its words appears in the same position
        in some vocabulary bigram.
        """
        text_idxs, tokens = _tokenize(texts)
        word_ids = (
            pc.index_in(tokens, self._words).fill_null(0).to_numpy().astype(np.intp)
        )
        bigram_starts = np.flatnonzero(
            self._starts_pair[word_ids[:-1]]
            & self._ends_pair[word_ids[1:]]
            & (np.diff(text_idxs) == 0)
        )
        bigram_idxs = pc.index_in(
            word_ids[bigram_starts] * len(self._words) + word_ids[1:][bigram_starts],
            self._pair_keys,
        )
        term_idxs = np.concatenate(
            [
                self._term_of_word[word_ids],
                self._term_of_pair[bigram_idxs.fill_null(-1).to_numpy()],
            ]
        )
        in_vocab_idxs = np.flatnonzero(term_idxs >= 0)
        n_tokens = np.diff(np.searchsorted(text_idxs, np.arange(len(texts) + 1)))
        return np.maximum(2 * n_tokens - 1, 0), *_count_text_term_pairs(
            np.append(text_idxs, text_idxs[bigram_starts])[in_vocab_idxs],
            term_idxs[in_vocab_idxs],
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each token's text index and the tokens, in order. Null texts produce no tokens."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    normalized_bytes = (
        data[offsets[0] : offsets[-1]].to_pybytes().translate(_NON_ALNUM_TO_SPACE)
    )
    word_lists = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(
            len(texts),
            pa.py_buffer(offsets - offsets[0]),
            pa.py_buffer(normalized_bytes),
        )
    )
    is_token = pc.greater(pc.binary_length(word_lists.values), 1)
    return word_lists.value_parent_indices().filter(
        is_token
    ).to_numpy(), word_lists.values.filter(is_token)


def _pairs(
    text_idxs: np.ndarray, word_ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and integer key of each bigram. Bigrams never span two texts."""
    is_same_text = text_idxs[:-1] == text_idxs[1:]
    return (
        text_idxs[1:][is_same_text],
        (word_ids[:-1] * np.int64(n_words) + word_ids[1:])[is_same_text],
    )


def _count_text_term_pairs(
    text_idxs: np.ndarray, term_idxs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs in ascending order, with their counts."""
    term_bits = int(term_idxs.max(initial=0)).bit_length()
    # Use 32-bit keys when they fit, since they sort twice as fast.
    key_dtype = (
        np.int32
        if int(text_idxs.max(initial=0)).bit_length() + term_bits < 32
        else np.int64
    )
    packed_keys, counts = np.unique(
        text_idxs.astype(key_dtype) << term_bits | term_idxs, return_counts=True
    )
    return (
        (packed_keys >> term_bits).astype(np.intp),
        (packed_keys & (1 << term_bits) - 1).astype(np.int32, copy=False),
        counts,
    )
