"""Tests for sequence packing against the tokenizers library and best-fit decreasing. All test data is synthetic."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailsift.llm import packing_plan
from mailsift.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from mailsift.llm.packing_plan import plan_sequences
from tests.llm.corpora import documents, make_edge_case_rows


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def best_fit_bin_sizes(lengths, capacity) -> list[int]:
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_size = max(
            (size for size in bin_sizes if size + length <= capacity), default=None
        )
        if best_size is None:
            bin_sizes.append(length)
        else:
            bin_sizes[bin_sizes.index(best_size)] += length
    return sorted(bin_sizes)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    parts = [
        *"ab1.' \n\t\r\x1c",
        "  ",
        "'s",
        "the",
        "é",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "あ",
        "<|endoftext|>",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(2000)
    ]
    pieces = tokenize_and_split(
        documents(spark, rows, clashing=True), path, capacity=16
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -16))):
            start = max(0, end - 16)
            expected[
                doc_id, piece_index, start, end - start, tuple(ids[start:end])
            ] += 1
    assert (
        Counter((*row[:4], tuple(unpack_token_ids(row.ids))) for row in pieces)
        == expected
    )


def test_packs_each_piece_once_without_gaps(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (100 + n, "a " * rng.randrange(300)) for n in range(600)
    ]
    pieces_df = tokenize_and_split(documents(spark, rows), capacity=128)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "7 AS number", "8 AS row"), 128
    )
    packed_rows = packed_df.collect()
    sequences = defaultdict(list)

    assert Counter(row[:5] for row in packed_rows) == Counter(
        map(tuple, pieces_df.collect())
    )
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (row.offset, row.number, row.row) == (
            len(sequences[row.sequence_id]),
            7,
            8,
        )
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= len(
        best_fit_bin_sizes([row.length for row in packed_rows], 128)
    )
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.createDataFrame([(9,)], "length int"), 8)


def test_exact_fit_uses_fewer_sequences_than_greedy_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert plan_sequences(counts, 100) == {(51, 26, 23): 6, (27, 27, 23, 23): 3}
    assert len(best_fit_bin_sizes(Counter(counts).elements(), 100)) == 11


@pytest.mark.parametrize("seed", range(30))
def test_plan_uses_each_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 1024])
    counts = {
        rng.randint(1, capacity): rng.choice([1, 2, 3, 50, 10**12])
        for _ in range(rng.randrange(200))
    }
    used = Counter()
    for pattern, n_sequences in plan_sequences(counts, capacity).items():
        assert 0 < sum(pattern) <= capacity and n_sequences > 0
        for length in pattern:
            used[length] += n_sequences
    assert used == Counter(counts)


@pytest.mark.parametrize("seed", range(10))
def test_grouped_best_fit_matches_per_piece_best_fit(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 101), 12), k=300)
    plan = packing_plan._pack_best_fit(Counter(lengths), 100)
    assert sorted(map(sum, plan.elements())) == best_fit_bin_sizes(lengths, 100)


def test_unhashable_columns_pass_through(spark):
    extra_columns = [
        "map('id', id) AS tags",
        "array(map(id, 1)) AS nested",
        "parse_json('[1]') AS anything",
    ]
    packed_rows = pack_pieces(
        spark.range(8).selectExpr("id % 4 + 1 AS length", *extra_columns), capacity=5
    ).collect()
    assert sorted(row.tags["id"] for row in packed_rows) == list(range(8))
    assert len({row.sequence_id for row in packed_rows}) == 4
