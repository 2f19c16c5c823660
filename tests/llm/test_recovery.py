"""Tests that every operator returns the same result when executor data is lost mid-run."""

import pytest

import corpus_pipeline
from mailsift.llm import queries
from mailsift.llm.conversation_repair import repair_conversations, build_repair_reports
from mailsift.sources.tables import read_table
from tests.losses import assert_recovers_from_executor_loss


@pytest.mark.parametrize(
    "query, every_jobs",
    [
        (queries.neighbour_fingerprints, 2),
        (queries.piece_round_trip, 1),
        (queries.deduplicated_lines, 2),
        (queries.deduplicated_substrings, 3),
        (queries.language_model_scores, 3),
        (queries.simhash_components, 3),
        (queries.whitened_embeddings, 1),
    ],
)
def test_standalone_operators_recover_from_executor_loss(
    spark, small_dir, query, every_jobs
):
    assert_recovers_from_executor_loss(
        spark, lambda: query(spark, small_dir), every_jobs
    )


def test_pipeline_recovers_from_executor_loss(spark, small_dir):
    assert_recovers_from_executor_loss(
        spark, lambda: corpus_pipeline.run(spark, small_dir), every_jobs=5
    )


def test_conversations_split_across_tasks_recover_from_executor_loss(spark, small_dir):
    turns_df = read_table(spark, small_dir, "conversations")
    assert_recovers_from_executor_loss(
        spark,
        lambda: build_repair_reports(repair_conversations(turns_df, stretch_turns=6)),
        every_jobs=2,
    )
