"""Tests for the labelling sheet and hand-label evaluation. Emails and labels written by the tests are synthetic."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from mailsift.models.classifier import TextClassifier
from mailsift.models.training import NAIVE_BAYES
from mailsift.plans import hand_labels
from mailsift.queries.hand_labels import (
    SHEET_CANDIDATES_SQL,
    evaluate_on_hand_labels,
    hand_labelling_sheet,
)
from tests.helpers import create_dataframe, read_csv, run_sql, sorted_rows
from tests.test_jobs import BODIES, run_command

REJECTION, RECEIPT = BODIES.values()


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    bodies = [body.lower() for body in BODIES.values()] * 3
    model_path = str(tmp_path_factory.mktemp("model"))
    corpus = create_dataframe(
        spark,
        source=["real"] * 6,
        email_id=range(6),
        clean_body=bodies,
        label=list(BODIES) * 3,
    )
    TextClassifier.fit(corpus, vote_weights={NAIVE_BAYES: 1.0}).save(spark, model_path)
    return model_path


def write_csv(path, rows) -> str:
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows(rows)
    return str(path)


def test_sheet_samples_up_to_fifty_candidates_per_label(spark, medium_dir, tmp_path):
    sheet = sorted_rows(hand_labelling_sheet(spark, medium_dir, str(tmp_path)))
    candidates = sorted_rows(run_sql(medium_dir, SHEET_CANDIDATES_SQL))
    sizes = Counter(label for label, *_ in candidates)

    assert min(sizes.values()) < 50 < max(sizes.values())
    assert [row[:2] for row in sheet] == [
        (label, n + 1) for label, size in sizes.items() for n in range(min(size, 50))
    ]
    assert len({(label, *rest) for label, _, *rest in sheet} & set(candidates)) == len(
        sheet
    )
    written = [
        tuple(record.values()) for record in read_csv(tmp_path / "labelling_sheet")
    ]
    assert written == [
        (*("" if value is None else str(value) for value in row), "") for row in sheet
    ]


def test_sheet_deduplicates_texts_and_keeps_first_label(spark, tmp_path):
    bodies = [
        "<b>Same</b>  text",
        "Same text",
        "same text",
        "<p></p>",
        " ",
        None,
        "unlabelled",
    ]
    emails_df = create_dataframe(
        spark,
        email_id=range(7),
        email_body=bodies,
        final_label=["a", "b", "b", "c", "c", "c", None],
    )
    assert sorted_rows(hand_labels.write_sheet(emails_df, str(tmp_path))) == [
        ("a", 1, 1, 0, None, bodies[0]),
        ("b", 1, 1, 2, None, bodies[2]),
    ]
    with pytest.raises(FileExistsError, match="may have been filled in"):
        hand_labels.write_sheet(emails_df, str(tmp_path))
    assert (
        hand_labels.write_sheet(emails_df.limit(0), str(tmp_path / "none")).collect()
        == []
    )


def test_sampling_is_uniform_and_independent_of_partitioning(spark, tmp_path):
    emails_df = spark.range(4000).selectExpr(
        "id AS email_id", "string(id) AS email_body", "'a' AS final_label"
    )
    baseline, repartitioned, reseeded = (
        [
            row[3]
            for row in sorted_rows(
                hand_labels.write_sheet(df, f"{tmp_path}/{i}", 1000, seed=seed)
            )
        ]
        for i, (df, seed) in enumerate(
            [(emails_df, 42), (emails_df.repartition(5), 42), (emails_df, 43)]
        )
    )
    assert sorted(baseline) != baseline == repartitioned != reseeded
    assert all(
        200 < count < 300
        for count in Counter(email_id // 1000 for email_id in baseline).values()
    )


def test_completed_sheet_can_be_evaluated(spark, model_dir, tmp_path):
    emails_df = create_dataframe(
        spark,
        email_id=[7, 8],
        email_body=[REJECTION + ' "Sorry",\r\nHR', RECEIPT],
        final_label=list(BODIES),
    )
    emails_df.write.parquet(f"{tmp_path}/classified")
    run_command(
        spark,
        "sheet",
        "--input",
        tmp_path / "classified",
        "--output",
        tmp_path,
        "--per-label",
        1,
    )
    unlabelled_rows = read_csv(tmp_path / "labelling_sheet")
    labelled_rows = [
        (record | {"true_label": "rejection"}).values() for record in unlabelled_rows
    ]
    sheet_path = write_csv(
        tmp_path / "filled.csv", [unlabelled_rows[0].keys(), *labelled_rows]
    )

    result_df = run_command(
        spark,
        "evaluate",
        "--input",
        sheet_path,
        "--saved-model",
        model_dir,
        "--output",
        tmp_path,
    )
    assert sorted_rows(result_df.drop("file_id")) == [
        (1, "rejection", *["in_process"] * 2),
        (2, *["rejection"] * 3),
    ]


def test_every_record_is_scored_or_accounted_for_and_rerun_overwrites_output(
    spark, model_dir, tmp_path
):
    output = tmp_path / "out"
    header = ("email_body", "true_label")
    records = [(REJECTION, "rejection")] * 2 + [
        (RECEIPT, "acceptance"),
        ("we regret", "Rejection"),
        (RECEIPT, ""),
    ]
    write_csv(
        tmp_path / "labelled.csv",
        [header, *records, ("N/A", "interview"), ("a", "b", "c")],
    )
    write_csv(tmp_path / "unlabelled.csv", [("email_body",), (REJECTION,), ("a", "b")])
    result_df = hand_labels.evaluate_labelers(
        spark, model_dir, str(tmp_path), str(output)
    )

    scored = sorted_rows(result_df.select("record_no", "true_label", "prediction"))
    assert scored == [
        (1, "rejection", "rejection"),
        (2, "rejection", "rejection"),
        (3, "acceptance", "in_process"),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "record_no", "reason"
    )
    assert sorted_rows(quarantine_df) == [
        (4, "unknown_label"),
        (5, "no_label"),
        (7, "wrong_field_count"),
    ]
    counts = dict(
        record.values() for record in read_csv(output / "reports/record_counts.csv")
    )
    assert counts == {
        "kept": "3",
        "no_body": "1",
        "no_label": "1",
        "unknown_label": "1",
        "wrong_field_count": "1",
    }

    empty_df = hand_labels.evaluate_labelers(
        spark, model_dir, f"{tmp_path}/unlabelled.csv", str(output)
    )
    assert empty_df.count() == spark.read.parquet(f"{output}/quarantine").count() == 0
    assert {
        row["accuracy_pct"]
        for row in read_csv(output / "reports/accuracy_comparison.csv")
    } == {""}
    assert read_csv(output / "reports/ensemble_confusion_matrix.csv") == []
