"""Tests for chunked tokenization against the tokenizers library. All texts and small vocabularies are synthetic."""

import json
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from mailsift.llm.packing import DEFAULT_TOKENIZER
from mailsift.llm.tokenizing import ChunkTokenizer, to_tiktoken_encoding
from mailsift.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))


def supports_rank_merging(tokenizer: Tokenizer) -> bool:
    return (
        to_tiktoken_encoding(tokenizer, json.loads(tokenizer.to_str())["model"])
        is not None
    )


def assert_same_ids(tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = ChunkTokenizer(tokenizer.to_str().encode()).encode(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text[:80]


def test_character_classes_match_reference_tokenizer(library):
    assert supports_rank_merging(library)
    assert_same_ids(
        library,
        [
            f"x {c} a{c}s 1{c}2 .{c}. '{c}'s\n\n{c}{c}  {c}"
            for c in map(chr, range(0x900))
        ],
    )


def test_adjacent_token_merges_match_reference_tokenizer(library):
    rng = random.Random(1)
    vocab_size = library.get_vocab_size()
    texts = [
        library.decode(rng.choices(range(vocab_size), k=30), skip_special_tokens=False)
        for _ in range(5000)
    ]
    assert_same_ids(library, texts)


def test_added_tokens_empty_texts_and_long_runs(library):
    added_token_texts = [
        f"a {t.content} b{t.content}c {t.content[:-1]}"
        for t in library.get_added_tokens_decoder().values()
    ]
    runs = [
        f"x {unit * n}y z"
        for unit in ("a", "ab", "=", " ", "\n")
        for n in (2, 3, 127, 254, 255, 100_000)
    ]
    assert_same_ids(library, ["", *added_token_texts, *runs])
    assert_same_ids(library, [""])


@pytest.mark.parametrize(
    "tokens, merges, is_equivalent",
    [
        (["ab", "bc", "abc"], ["a b", "b c", "ab c"], True),
        (["ab", "bc", "abc"], ["a b", "b c", "a bc"], False),
        (["bc", "ab"], ["a b", "b c"], False),
        (["ab", "bc", "abc"], ["a b", "b c", "a bc", "ab c"], False),
    ],
    ids=[
        "as trained",
        "unreachable token",
        "ids out of order",
        "two merges for one token",
    ],
)
def test_falls_back_to_tokenizers_when_rank_merging_is_unsupported(
    tokens, merges, is_equivalent
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            sorted(pre_tokenizers.ByteLevel.alphabet()) + tokens
        )
    }
    tokenizer = Tokenizer(
        models.BPE(vocabulary, [tuple(merge.split()) for merge in merges])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    assert supports_rank_merging(tokenizer) == is_equivalent
    assert_same_ids(
        tokenizer, ["x " + "".join(letters) for letters in product("abc ", repeat=5)]
    )
