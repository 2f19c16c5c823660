"""Batch tokenization that produces the same ids as the `tokenizers` library at a fraction of the cost."""

import json
import re
from collections.abc import Callable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from mailsift.llm.words import WordwiseEncoder, lengths_to_offsets

# The byte-level pre-tokenization regex, and the bytes that map to themselves in a byte-level vocabulary.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Spaces or newlines, then visible ASCII or U+00C0 to U+07FF. These words keep their boundaries when concatenated,
# and both libraries classify their characters identically, regardless of the Unicode version they were built with.
_PLAIN_WORD = rb"[ \n]++(?:[!-~]++|[\xc3-\xdf].)++"
_WORDS_PER_CALL = 256


class ChunkTokenizer:
    """Wrapper around a `tokenizers` tokenizer. `encode` returns the token ids and offsets for an array of texts.

    A plain byte-level tokenizer encodes each distinct word only once. When the ids are guaranteed to match,
    BPE merging is delegated to tiktoken, which avoids the cost of aligning tokens with the text.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        self._library = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        if not _supports_per_word_encoding(config):
            self.encode = self._encode_whole
            return
        # In a byte-level vocabulary, each character of a token represents one byte of text.
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._merger = to_tiktoken_encoding(self._library, config["model"])
        self._is_plain = _build_plain_word_matcher(
            [token["content"] for token in config.get("added_tokens", [])]
        )
        self.encode = WordwiseEncoder(self._encode_words).encode

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._ids, texts.to_pylist()))
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if self._merger is None:
            return list(self._by_library(words))
        is_plain = list(map(bool, map(self._is_plain, words)))
        tiktoken_ids = self._by_rank(list(compress(words, is_plain)))
        fallback_ids = self._by_library(
            [word for word, plain in zip(words, is_plain) if not plain]
        )
        return [next(tiktoken_ids if plain else fallback_ids) for plain in is_plain]

    def _by_rank(self, words: list[bytes]) -> Iterator[bytes]:
        return self._told_apart(
            self._merger.encode_ordinary(b"".join(words).decode()), words
        )

    def _by_library(self, words: list[bytes]) -> Iterator[bytes]:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            ids += self._library.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return self._told_apart(ids, words)

    def _told_apart(self, ids: list[int], words: list[bytes]) -> Iterator[bytes]:
        """Split batched token ids per word using byte lengths. Words are batched because per-call overhead dominates."""
        ids = np.array(ids, "<u4")
        boundaries = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        packed = ids.tobytes()
        return (packed[start:end] for start, end in pairwise((4 * boundaries).tolist()))


def to_tiktoken_encoding(
    tokenizer: tokenizers.Tokenizer, model: dict
) -> tiktoken.Encoding | None:
    """Convert a byte-level tokenizer's `model` to a tiktoken encoding, or return None if the ids could differ.

    `tokenizers` applies the earliest pair in the merge list, while tiktoken merges whichever pair forms the
    lowest id. If every token encodes to itself, two adjacent tokens that form it must be its listed pair,
    because its bytes merge the same way inside a word as in isolation. The libraries then agree, provided
    that ids increase in merge order.
    """
    if model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return None
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    # A merge is serialized as either a pair or a space-separated string.
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    alphabet = set(map(chr, byte_decoder))
    is_equivalent = (
        set("".join(merged_tokens)) <= alphabet <= vocab.keys()
        and all(
            vocab[first] < vocab[second] for first, second in pairwise(merged_tokens)
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )
    if not is_equivalent:
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in (*alphabet, *merged_tokens)
    }
    return tiktoken.Encoding(
        "byte level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _build_plain_word_matcher(
    added_tokens: list[str],
) -> Callable[[bytes], re.Match | None]:
    """Build a matcher for a short `_PLAIN_WORD` without added tokens. tiktoken is slow or fails on long words."""
    exclusions = [
        rb".{256}",
        *(b".*" + re.escape(token.encode()) for token in added_tokens),
    ]
    return re.compile(
        b"(?!%b)%b" % (b"|".join(exclusions), _PLAIN_WORD), re.DOTALL
    ).fullmatch


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether the tokenizer preserves every byte and never merges whitespace into the preceding word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_plain = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"])
        for token in config.get("added_tokens", [])
    )
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            config["model"].get("continuing_subword_prefix")
            or config["model"].get("end_of_word_suffix")
        )
        and added_tokens_are_plain
    )
