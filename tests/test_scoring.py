"""Tests for the zero-shot scorers and the resumable scoring job, using synthetic texts and a tiny stub model."""

import json

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from mailsift.models.scorers import EntailmentScorer, shared_word_logits
from mailsift.operators import zero_shot
from mailsift.plans.resumable_scoring import score_resumably
from mailsift.queries.zero_shot import zero_shot_inference
from mailsift.sources.incremental import AppendTable
from tests.helpers import create_dataframe

DESCRIPTIONS = {"even": "an unpaired letter", "odd": "number seven"}


def _encode_protobuf_field(number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field. Integer values and payload lengths must be below 2**14."""
    payload = value.encode() if isinstance(value, str) else value
    size = payload if isinstance(payload, int) else len(payload)
    varint = bytes([size] if size < 128 else [size & 127 | 128, size >> 7])
    return (
        bytes([number << 3]) + varint
        if isinstance(payload, int)
        else bytes([number << 3 | 2]) + varint + payload
    )


@pytest.fixture
def model_dir(tmp_path):
    """Write an ONNX model whose entailment logit counts the word "bonus" in the text and hypothesis."""
    token_logits = np.array([[0, 0], [0.5, 0], [0, 1]], dtype=np.float32)
    lookup_table = (
        _encode_protobuf_field(1, 3)
        + _encode_protobuf_field(1, 2)
        + _encode_protobuf_field(2, 1)
        + _encode_protobuf_field(8, "table")
        + _encode_protobuf_field(9, token_logits.tobytes())
    )
    gather = (
        _encode_protobuf_field(1, "table")
        + _encode_protobuf_field(1, "input_ids")
        + _encode_protobuf_field(2, "tokens")
        + _encode_protobuf_field(4, "Gather")
    )
    axes = (
        _encode_protobuf_field(1, "axes")
        + _encode_protobuf_field(8, 1)
        + b"\xa0\x01\x07"
    )
    keepdims = (
        _encode_protobuf_field(1, "keepdims")
        + _encode_protobuf_field(3, 0)
        + b"\xa0\x01\x02"
    )
    reduce_sum = (
        _encode_protobuf_field(1, "tokens")
        + _encode_protobuf_field(2, "logits")
        + _encode_protobuf_field(4, "ReduceSum")
        + _encode_protobuf_field(5, axes)
        + _encode_protobuf_field(5, keepdims)
    )
    input_ids = _encode_protobuf_field(1, "input_ids") + _encode_protobuf_field(
        2, _encode_protobuf_field(1, _encode_protobuf_field(1, 7))
    )
    logits = _encode_protobuf_field(1, "logits") + _encode_protobuf_field(
        2, _encode_protobuf_field(1, _encode_protobuf_field(1, 1))
    )
    nodes = _encode_protobuf_field(1, gather) + _encode_protobuf_field(1, reduce_sum)
    graph = (
        nodes
        + _encode_protobuf_field(2, "tiny")
        + _encode_protobuf_field(5, lookup_table)
        + _encode_protobuf_field(11, input_ids)
        + _encode_protobuf_field(12, logits)
    )
    (tmp_path / "model.onnx").write_bytes(
        _encode_protobuf_field(1, 7)
        + _encode_protobuf_field(7, graph)
        + _encode_protobuf_field(8, _encode_protobuf_field(2, 11))
    )

    tokenizer = Tokenizer(
        models.WordLevel({"[PAD]": 0, "[UNK]": 1, "bonus": 2}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"label2id": {"not_entailment": 0, "ENTAILMENT": 1}})
    )
    return str(tmp_path)


def test_entailment_scorer_pairs_every_text_with_every_description(model_dir):
    logits = EntailmentScorer(model_dir)(
        ["", "bonus and bonus"], ["a bonus", "lunch", "a walk"]
    )
    assert logits.tolist() == [[1, 0, 0], [3, 2, 2]]


def test_long_text_is_fully_scored_in_windows_of_max_sequence_length(
    model_dir, tmp_path
):
    texts = ["filler " * 900 + "bonus", "bonus " * 900]
    assert EntailmentScorer(model_dir)(texts, ["lunch"]).tolist() == [[1], [900]]

    config = json.loads((tmp_path / "config.json").read_text()) | {
        "max_position_embeddings": 34
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    assert EntailmentScorer(model_dir)(texts, ["lunch", "a bonus"]).tolist() == [
        [1, 2],
        [31, 31],
    ]


def test_inference_runs_given_model_on_executors(spark, small_dir, model_dir):
    predictions_df = (
        zero_shot_inference(spark, small_dir, model_dir)
        .select("label", "confidence")
        .distinct()
    )
    assert predictions_df.collect() == [("acceptance", round(np.e / (np.e + 5), 4))]


def test_inference_raises_without_model(spark, small_dir):
    with pytest.raises(ValueError, match="needs a model"):
        zero_shot_inference(spark, small_dir)


def test_interrupted_job_resumes_without_rescoring_written_emails(
    spark, tmp_path, monkeypatch
):
    n_emails = 3 * spark.sparkContext.defaultParallelism * 4
    bodies = [
        f"{email_id} is number seven" if email_id % 2 else f"{email_id}"
        for email_id in range(n_emails)
    ]
    emails_df = create_dataframe(spark, email_id=range(n_emails), email_body=bodies)
    calls_log = tmp_path / "calls"

    def scorer(texts, descriptions):
        with calls_log.open("a") as log:
            log.write(json.dumps(texts) + "\n")
        return shared_word_logits(texts, descriptions)

    def run_scoring():
        return score_resumably(
            emails_df,
            DESCRIPTIONS,
            scorer,
            str(tmp_path / "scores"),
            batch_size=3,
            texts_per_task=4,
        )

    def fail_on_second_batch(table, rows, batch, original_write=AppendTable.write):
        if batch == 1:
            raise InterruptedError
        original_write(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_second_batch)
        run_scoring()
    run_scoring()
    labels = dict(run_scoring().select("email_id", "label").collect())

    calls = [json.loads(line) for line in calls_log.read_text().splitlines()]
    assert sorted(text for call in calls for text in call) == sorted(bodies)
    assert max(map(len, calls)) == 3
    assert labels == {
        email_id: ["even", "odd"][email_id % 2] for email_id in range(n_emails)
    }


def test_soft_vote_applies_weights_and_defaults_to_unweighted_mean(spark):
    first = [[50.0, 0, 0, 0, 0, 0]]
    second = [[0, 50.0, 0, 0, 0, 0]]
    calls_df = create_dataframe(
        spark,
        call_id=[1],
        email_id=[1],
        fast_logits=first,
        balanced_logits=second,
        best_logits=second,
    )

    assert zero_shot.soft_vote(calls_df).first() == (
        1,
        3,
        "rejection",
        pytest.approx(2 / 3),
    )
    assert zero_shot.soft_vote(calls_df, {"fast": 3, "best": 1}).first() == (
        1,
        2,
        "acceptance",
        pytest.approx(3 / 4),
    )
