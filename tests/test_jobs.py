"""End-to-end tests for the jobs and their CLI. CSV exports written by the tests are synthetic."""

import csv
import os
import shutil
import time
from collections import Counter

import pytest

from mailsift import cli
from tests.helpers import create_dataframe, read_csv

BODIES = {
    "rejection": "We regret to inform you that the position has been filled.",
    "in_process": "Thank you for applying.\nYour application is under review.",
}


@pytest.fixture
def export(tmp_path) -> str:
    """Write a CSV of 12 emails with duplicate row indices, plus one with no body. Omits subject and company."""
    path = tmp_path / "inbox.csv"
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [
                ("Unnamed: 0", "email_body"),
                *list(enumerate(BODIES.values())) * 6,
                (9, "N/A"),
            ]
        )
    return str(path)


@pytest.fixture
def numbered(tmp_path) -> str:
    """Write a CSV of the same 12 emails with unique row indices in an unnamed column."""
    path = tmp_path / "numbered.csv"
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [("", "email_body"), *enumerate(list(BODIES.values()) * 6)]
        )
    return str(path)


@pytest.fixture
def calls(spark, tmp_path) -> str:
    """Write logits that predict acceptance for all 12 emails, with high confidence only for the rejections."""
    logits = [[9.0, 0, 0, 0, 0, 0], [0.5, 0, 0, 0, 0, 0]] * 6
    create_dataframe(
        spark, call_id=range(12), email_id=range(12), best_logits=logits
    ).write.parquet(f"{tmp_path}/calls")
    return f"{tmp_path}/calls"


def run_command(spark, *argv):
    args = cli.build_parser().parse_args(map(str, argv))
    return args.run(spark, args)


def count_label_body_pairs(classified_df, label_col="final_label") -> Counter:
    return Counter(
        tuple(row) for row in classified_df.select(label_col, "email_body").collect()
    )


def test_zero_shot_run_warns_on_low_agreement_then_falls_back_and_overwrites_output(
    spark, numbered, calls, tmp_path, caplog
):
    output = tmp_path / "out"
    command = (
        "classify",
        "--input",
        numbered,
        "--output",
        output,
        "--model",
        "zero-shot",
        "--calls",
        calls,
    )

    zero_shot_df = run_command(spark, *command, "--preset", "best")
    assert count_label_body_pairs(zero_shot_df) == {
        ("acceptance", BODIES["rejection"]): 6,
        ("in_process", BODIES["in_process"]): 6,
    }
    report = (output / "reports/classification_report.txt").read_text()
    assert "Fallbacks to the rule label: 6" in report and "WARNING" in report

    fallback_df = run_command(spark, *command, "--preset", "fast")
    assert "the ensemble is used" in caplog.text
    assert count_label_body_pairs(fallback_df) == dict.fromkeys(BODIES.items(), 6)
    assert "WARNING" not in (output / "reports/classification_report.txt").read_text()
    assert len(read_csv(output / "classified_emails_csv")) == 12


def test_experiments_on_csv_export_and_unlabelled_table(spark, export, tmp_path):
    create_dataframe(
        spark, email_id=range(8), email_body=list(BODIES.values()) * 4
    ).write.parquet(str(tmp_path / "more"))
    run_command(
        spark,
        "experiments",
        "--input",
        export,
        "--synthetic",
        tmp_path / "more",
        "--output",
        tmp_path,
    )
    comparison = read_csv(tmp_path / "reports/accuracy_comparison.csv")
    assert [float(row["accuracy_pct"]) for row in comparison] == [
        50,
        100,
        100,
        100,
        94,
        97,
    ]


def test_train_and_predict_commands(spark, export, tmp_path):
    model_path = tmp_path / "model"
    run_command(spark, "train", "--input", export, "--output", model_path)
    predictions = run_command(
        spark,
        "predict",
        "--input",
        export,
        "--saved-model",
        model_path,
        "--output",
        tmp_path,
    )
    assert dict(predictions.select("email_id", "prediction").collect()) == dict(
        enumerate(BODIES)
    )


@pytest.mark.parametrize(
    "job, table", [("enrich", "enriched_emails"), ("ingest", "emails")]
)
def test_commands_write_output_table(spark, export, numbered, tmp_path, job, table):
    run_command(spark, job, "--input", tmp_path, "--output", tmp_path / "out")
    ids = [
        row.email_id
        for row in spark.read.parquet(str(tmp_path / "out" / table)).collect()
    ]
    assert sorted(ids) == sorted([0, 1] * 6 + list(range(12)))


def test_watch_command_reads_each_file_once_regardless_of_age(spark, export, tmp_path):
    command = ("watch", "--input", tmp_path, "--output", tmp_path / "_out")
    run_command(spark, *command)
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(shutil.copy(export, tmp_path / "late.csv"), (one_year_ago, one_year_ago))
    assert count_label_body_pairs(
        run_command(spark, *command), "rule_label"
    ) == dict.fromkeys(BODIES.items(), 12)


def test_query_command_writes_result(spark, small_dir, tmp_path):
    run_command(
        spark, "query", "load_counts", "--input", small_dir, "--output", tmp_path
    )
    assert spark.read.parquet(str(tmp_path / "load_counts")).first().n_read == 400
