"""Tests for the query plan properties needed to scale to large inputs."""

import json
import re
from collections.abc import Iterator

import pytest

from mailsift.operators import applications, rules
from mailsift.operators.enrichment import (
    ENRICHED_COLUMNS,
    drop_null_bodies,
    enrich,
    with_clean_body,
)
from mailsift.operators.frames import deduplicate_by_key
from mailsift.operators.hybrid import with_hybrid_labels
from mailsift.operators.tfidf import Vocabulary, term_weights
from mailsift.queries.zero_shot import zero_shot_scores
from mailsift.sources.tables import read_phrases, read_table, repartition_small_scan

PHRASE_SCAN = "(?=((?:"
CLEANING = "lower(trim("


@pytest.fixture
def mail(spark, small_dir):
    return drop_null_bodies(read_table(spark, small_dir, "emails"))


@pytest.fixture
def phrases(spark, small_dir):
    return read_phrases(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_enrichment_runs_in_single_jvm_pass(mail, phrases, plan_of):
    plan = plan_of(enrich(mail, phrases).drop("model_body"))
    assert "Exchange" not in plan and "Python" not in plan
    assert (plan.count(PHRASE_SCAN), plan.count(CLEANING)) == (1, 1)


def count_repeated_scans(nodes: Iterator[dict], per_element: bool = False) -> int:
    """Count the full-text regex scans that run once per array element, given an expression's nodes in prefix order."""
    node = next(nodes)
    class_name = node["class"].rpartition(".")[2]
    count = per_element and class_name in ("RegExpExtractAll", "RegExpReplace")
    children = [list(subtree(nodes)) for _ in range(node["num-children"])]
    for child in children:
        is_loop = child[0]["class"].endswith(".LambdaFunction") and not children[0][0][
            "class"
        ].endswith(".CreateArray")
        count += count_repeated_scans(iter(child), per_element or is_loop)
    return count


def subtree(nodes: Iterator[dict]) -> Iterator[dict]:
    yield (root := next(nodes))
    for _ in range(root["num-children"]):
        yield from subtree(nodes)


def test_text_is_not_rescanned_per_array_element(mail, phrases):
    enriched_df = enrich(mail, phrases)
    for column in ENRICHED_COLUMNS:
        plan = json.loads(
            enriched_df.select(column)._jdf.queryExecution().optimizedPlan().toJSON()
        )
        expressions = [
            expression
            for operator in plan
            for expression in operator.get("projectList", [])
        ]
        assert expressions and not any(
            count_repeated_scans(iter(expression)) for expression in expressions
        ), column


def test_unused_stages_and_columns_are_pruned(mail, phrases, plan_of):
    plan = plan_of(enrich(mail, phrases).select("rule_label"))
    assert CLEANING not in plan
    assert "ReadSchema: struct<email_body:string,subject:string>" in plan
    assert "PushedFilters: [IsNotNull(email_body)]" in plan


@pytest.mark.parametrize(
    "operator",
    [rules.doubtful_labels, rules.hits_per_list, applications.application_status],
)
def test_filters_do_not_repeat_phrase_search(mail, phrases, plan_of, operator):
    assert plan_of(operator(mail, phrases)).count(PHRASE_SCAN) == 1


def test_vectorization_does_not_shuffle(mail, plan_of):
    plan = plan_of(term_weights(with_clean_body(mail), Vocabulary(("job",), (1.0,))))
    assert "Exchange" not in plan
    assert plan.count(CLEANING) == 1


def test_partial_deduplication_runs_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        deduplicate_by_key(read_table(spark, small_dir, "email_feed"), ["delivery_id"])
    )
    assert "row_number(), 1, Partial" in plan


def test_repartitions_only_scans_with_fewer_partitions_than_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=n_cores).write.parquet(str(tmp_path / "many"))
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    single_file_df = spark.read.parquet(multi_file_df.inputFiles()[0])

    assert repartition_small_scan(multi_file_df) is multi_file_df
    assert repartition_small_scan(single_file_df).rdd.getNumPartitions() == n_cores
