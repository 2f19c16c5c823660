"""Tests for the backtracking encoder against SentencePiece and naive BPE merging. All test data is synthetic."""

import os
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from mailsift.llm import piece_encoding
from mailsift.llm.piece_encoding import DEFAULT_MODEL, PieceCodec, Segmenter
from mailsift.llm.vocabularies import read_vocabulary
from mailsift.llm.words import WordwiseEncoder, lengths_to_offsets
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_vocabulary(None, DEFAULT_MODEL))


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    rows = make_edge_case_rows()
    encoded_df = piece_encoding.encode(
        documents(spark, rows, clashing=True), with_decoded=True
    )
    encoded = index_by_id(encoded_df, rows)
    decoded = index_by_id(piece_encoding.decode(encoded_df), rows)
    for doc_id, text in rows:
        ids = library.encode(text or "")
        assert encoded[doc_id].ids == ids
        assert encoded[doc_id].decoded == decoded[doc_id].text == library.decode(ids)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_handles_empty_input_null_arrays_and_null_ids(spark, library):
    assert piece_encoding.encode(documents(spark, [])).collect() == []
    rows = [(1, None), (2, []), (None, [None, *library.encode("hi there")])]
    decoded_df = piece_encoding.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    )
    assert decoded_df.collect() == [(1, ""), (2, ""), (None, "hi there")]


def test_encoding_random_pieces_matches_sentencepiece(library, codec):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, library.vocab_size())
    ]
    pieces += [" ", "  ", "\n", "\t", "▁", "\u00a0", "\U0001f9ff"] * 1500
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(5000)]
    texts += [unit * count for unit in (" ", "=", "ab", ".-") for count in range(100)]
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == library.encode(texts)


def test_decoding_random_ids_matches_sentencepiece(library, codec):
    rng = random.Random(2)
    id_pools = [
        range(3),
        range(3, 259),
        *[range(library.vocab_size())] * 6,
        library.encode("   1"),
    ]
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(7))]
        for _ in range(5000)
    ]
    flat_ids = np.array([token_id for ids in id_lists for token_id in ids])
    assert codec.decode(flat_ids, lengths_to_offsets(list(map(len, id_lists)))) == [
        library.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_scores(seed):
    rng = random.Random(seed)
    candidates = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab", repeat=size)
    ]
    scores = {"a": 0, "b": 0, "ab": 1} | {
        piece: rng.randrange(6) for piece in rng.sample(candidates, 25)
    }
    segmenter = Segmenter(scores)
    for _ in range(200):
        word = "".join(rng.choices("aaabbbc", k=rng.randrange(40)))
        parts = list(word)
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert segmenter.segment(word) == parts


def test_word_cache_eviction_does_not_change_results():
    encoder = WordwiseEncoder(
        lambda words: [np.array(list(word), "<u4").tobytes() for word in words], 200
    )
    for start in range(0, 200, 10):
        text = " ".join(map(str, range(start, start + 30)))
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()) == text.encode()


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        piece_encoding.encode(documents(spark, []))
