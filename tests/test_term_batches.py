"""Tests that batched term counts match per-row term extraction. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from mailsift.functions.term_batches import TermCounter, count_terms
from mailsift.functions.terms import terms
from mailsift.operators.tfidf import Vocabulary, build_vocabulary_table
from tests.helpers import evaluate, create_dataframe

_rng = random.Random(3)
TEXTS = [
    None,
    "",
    "a",
    "go, go a GO 42",
    *("".join(_rng.choices("abA1  .\né", k=size)) for size in range(200)),
]


@pytest.fixture(scope="module")
def listed(spark) -> list[list[str]]:
    return [
        doc_terms or []
        for doc_terms in evaluate(spark, terms(F.col("text")), text=TEXTS)
    ]


@pytest.mark.parametrize("part", [slice(None), slice(1), slice(3), slice(50, 90)])
def test_batch_counts_match_per_row_terms(listed, part):
    vocab, doc_freq, corpus_count = count_terms(pa.array(TEXTS)[part])
    assert dict(zip(vocab.to_pylist(), doc_freq)) == Counter(
        term for doc_terms in listed[part] for term in set(doc_terms)
    )
    assert dict(zip(vocab.to_pylist(), corpus_count)) == Counter(
        term for doc_terms in listed[part] for term in doc_terms
    )


@pytest.mark.parametrize(
    "known", [(), ("ab ba", "go", "go go", "GO 42", "aa", "never seen")]
)
def test_counts_known_terms_even_if_their_unigrams_are_out_of_vocabulary(
    spark, listed, known
):
    counts_df = Vocabulary(known, (1.0,) * len(known)).count_known(
        create_dataframe(spark, clean_body=TEXTS)
    )
    for row, doc_terms in zip(counts_df.collect(), listed, strict=True):
        expected = [
            (term_idx, doc_terms.count(term))
            for term_idx, term in enumerate(known)
            if term in doc_terms
        ]
        assert (row.n_terms, list(zip(row.term_idxs, row.counts))) == (
            len(doc_terms),
            expected,
        )


def test_term_occurrences_are_not_materialized_as_rows_or_strings(spark, capsys):
    documents_df = spark.range(9).select(F.col("id").cast("string").alias("clean_body"))
    build_vocabulary_table(documents_df).explain()
    Vocabulary(("job",), (1.0,)).transform(documents_df).explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_hashes_unigrams_once_and_only_candidate_bigrams(monkeypatch):
    lookup_sizes, index_in = [], pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, value_set: lookup_sizes.append(len(values))
        or index_in(values, value_set),
    )
    result = TermCounter(["good news", "news"]).count(
        pa.array(["some good news is good", "news news", None])
    )
    assert [array.tolist() for array in result] == [
        [9, 3, 0],
        [0, 0, 1],
        [0, 1, 1],
        [1, 1, 2],
    ]
    assert lookup_sizes == [7, 1]


def test_large_batch_does_not_overflow_32_bit_cell_index():
    vocab, doc_freq, _ = count_terms(
        pa.array([f"w{i % 65_536}" for i in range(70_000)])
    )
    assert dict(zip(vocab.to_pylist(), doc_freq)) == Counter(
        f"w{i % 65_536}" for i in range(70_000)
    )
