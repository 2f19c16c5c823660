"""Tests for the toxicity model. All test texts, including the insults, are synthetic."""

import random
import re
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest

from mailsift.llm import toxicity
from mailsift.llm.toxicity import THRESHOLD, ToxicityModel
from mailsift.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    SECOND_PERSON,
    compute_dense_features,
)
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int").coalesce(2)


def make_text(doc_id: int) -> str:
    """Generate a text, appending rare inflections of an invented slur for every fifth ID."""
    rng = random.Random(doc_id)
    slurs = ["zorg" + "".join(rng.choices("aeiklmn", k=3)) for _ in range(3)]
    return " ".join(
        [generate_text(doc_id, rng.randint(20, 80)), *slurs * (doc_id % 5 == 0)]
    )


def fit_model(spark, **options) -> ToxicityModel:
    docs = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(100, 700)]
        + make_edge_case_rows(),
        clashing=True,
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 700)] * 2
    labels += [(None, 1), (0, 0), (1, None), (9999, 1)]
    return ToxicityModel.fit(docs, make_labels_df(spark, labels), **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def reference_features(text: str, lexicon: dict[str, float]) -> list[float]:
    tokens = [token.decode() for token in text.encode().split()]
    stripped = [token.strip(punctuation).lower() for token in tokens]
    obfuscated = [
        bool(re.search(r"[^\W\d_][\d@$*#!._]+[^\W\d_]", word)) for word in stripped
    ]
    leet_table = str.maketrans("013457@$!", "oieastasi")
    words = [
        "".join(filter(str.isalpha, w.translate(leet_table) if is_obfuscated else w))
        for w, is_obfuscated in zip(stripped, obfuscated)
    ]
    strengths = [
        max(lexicon.get(term, 0) for term in [w, *(f"{w[:n]}-" for n in range(4, 8))])
        for w in words
    ]
    hits = [pos for pos, word in enumerate(words) if strengths[pos] or word in INSULTS]
    totals = [
        sum(strength >= 0.5 for strength in strengths),
        sum(strength > 0 for strength in strengths),
        sum(strengths),
        sum(word in INSULTS for word in words),
        sum(word in SECOND_PERSON for word in words),
        sum(
            any(word in SECOND_PERSON for word in words[max(0, pos - 5) : pos + 6])
            for pos in hits
        ),
        sum(token.isupper() and len(word) > 1 for token, word in zip(tokens, words)),
        sum(len(token) - len(token.strip(punctuation)) for token in tokens),
        sum(token.endswith("!") for token in tokens),
        sum(obfuscated),
    ]
    return [
        *(total / max(len(words), 1) for total in totals),
        totals[0],
        np.log1p(len(words)),
    ]


def reference_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Return the distinct scores and their isotonic regression values, using the max-min formula."""
    points = np.unique(scores)
    edges = [*np.searchsorted(np.sort(scores), points), len(scores)]
    sums = np.concatenate([[0], np.cumsum(labels[np.argsort(scores)])])[edges]
    with np.errstate(invalid="ignore"):
        means = np.subtract.outer(sums, sums) / np.subtract.outer(edges, edges)
    return points, [
        means[: i + 1, i + 1 :].min(axis=1).max() for i in range(len(points))
    ]


def test_features_match_reference_implementation():
    rng = random.Random(1)
    lexicon = {"zorg-": 0.75, "zorgan-": 0.875, "fellow": 0.25, "é": 0.5}
    parts = [
        *"you YOUR 1d10t i.d.i.o.t zorg Zorgans fellow é OK 12 ! ...".split(),
        *" " * 9,
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    strengths = np.array([[strength] for strength in lexicon.values()], np.float32)
    actual = compute_dense_features(
        pa.array(texts), pa.array(list(lexicon)), strengths, np.zeros(len(texts), int)
    )
    np.testing.assert_allclose(
        actual, [reference_features(text, lexicon) for text in texts]
    )


def test_calibration_matches_isotonic_fit_on_out_of_fold_scores(spark):
    rng, doc_ids = random.Random(2), range(100, 880)
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in doc_ids])
    noisy_labels = [
        (doc_id, int(rng.random() < (0.7 if doc_id % 5 == 0 else 0.1)))
        for doc_id in doc_ids
    ]
    model = ToxicityModel.fit(docs, make_labels_df(spark, noisy_labels))
    labels, folds, raw_scores = map(np.array, zip(*model.out_of_fold.collect()))

    assert (
        np.bincount(folds).tolist() == [130] * 6
        and np.ptp(np.bincount(folds, labels)) <= 1
    )
    points, expected = reference_isotonic(raw_scores, labels)
    assert [
        model.calibration.predict(point) for point in points.tolist()
    ] == pytest.approx(expected)
    held_out_df = model.score(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 2000)])
    )
    means = dict(
        held_out_df.groupBy(held_out_df.doc_id % 5 == 0).avg("score").collect()
    )
    assert means == {
        False: pytest.approx(0.1, abs=0.05),
        True: pytest.approx(0.7, abs=0.1),
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 200])
def test_broadcast_limit_does_not_affect_scores(spark, model, max_broadcast_bytes):
    limited_model = fit_model(spark, max_broadcast_bytes=max_broadcast_bytes)
    assert (
        model.lexicon.tail is None
        and limited_model.lexicon.head.num_rows <= max_broadcast_bytes / 32
    )
    assert (
        limited_model.lexicon.head.num_rows + limited_model.lexicon.tail.count()
        == model.lexicon.head.num_rows
    )

    rows = make_edge_case_rows() + [
        (doc_id, make_text(doc_id)) for doc_id in range(1000, 1300)
    ]
    docs = documents(spark, rows, clashing=True)
    assert index_by_id(limited_model.score(docs), rows) == index_by_id(
        model.score(docs), rows
    )


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1d10t, zorgan fellow!!", "", "you", "idiot"])
    strengths = np.array([[0.9, 0.0], [0.3, 0.3]], np.float32)
    features = compute_dense_features(
        texts, pa.array(["zorg-", "fellow"]), strengths, np.zeros(4, int)
    )

    assert dict(zip(FEATURES, features[0], strict=True)) == pytest.approx(
        {
            "strong_lexicon_density": 1 / 6,
            "lexicon_density": 2 / 6,
            "mean_lexicon_strength": 1.2 / 6,
            "insult_density": 1 / 6,
            "second_person_rate": 1 / 6,
            "second_person_proximity": 3 / 6,
            "capitals_rate": 1 / 6,
            "punctuation_rate": 3 / 6,
            "exclamation_rate": 1 / 6,
            "obfuscation_rate": 1 / 6,
            "strong_lexicon_hits": 1,
            "log_words": np.log(7),
        }
    )
    assert not features[1].any()
    assert features[3, FEATURES.index("second_person_proximity")] == 0
    assert (
        compute_dense_features(
            texts, pa.array(["zorg-", "fellow"]), strengths, np.ones(4, int)
        )[0, 0]
        == 0
    )


def test_detects_unseen_inflections_in_held_out_texts(spark, model):
    scored_df = model.score(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1500)])
    )
    assert (
        np.mean(
            [
                (row.score >= THRESHOLD) == (row.doc_id % 5 == 0)
                for row in scored_df.collect()
            ]
        )
        >= 0.98
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_score_depends_only_on_full_text(spark, model):
    rows = [*make_edge_case_rows(), (60, generate_text(5, 3000) + " zorgan" * 200)]
    scores = dict(
        index_by_id(model.score(documents(spark, rows, clashing=True)), rows).values()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[51] == scores[52] == scores[None]
    assert [doc_id for doc_id, score in scores.items() if score >= THRESHOLD] == [60]


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    docs = documents(
        spark, [*make_edge_case_rows(), (1000, make_text(1000))], clashing=True
    )
    clean_df = model.drop_toxic(docs)
    assert clean_df.columns == docs.columns
    assert clean_df.collect() == docs.collect()[:-1]
    assert model.drop_toxic(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, None)], 0), ([(1, 1), (1, 0)], 1)]
)
def test_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, None)])
    assert ToxicityModel.fit(docs, make_labels_df(spark, labels)).score(
        docs
    ).collect() == [(1, score), (2, score)]


def test_two_examples_score_near_base_rate_and_max_examples_is_enforced(spark):
    docs = documents(spark, [(1, "you idiot"), (2, "")])
    labels = make_labels_df(spark, [(1, 1), (2, 0)])
    scores = dict(ToxicityModel.fit(docs, labels).score(docs).collect())
    assert 0.49 < scores[2] < scores[1] < 0.51
    assert ToxicityModel.fit(docs, labels, max_examples=1).trees is None


def test_tree_ensembles_are_trained_sequentially(spark, model, monkeypatch):
    events = []

    def fake_grow_trees(examples):
        events.append("start")
        examples.count()
        events.append("end")
        return model.trees

    monkeypatch.setattr(toxicity, "_grow_trees", fake_grow_trees)
    fit_model(spark)
    assert events == ["start", "end"] * 4
