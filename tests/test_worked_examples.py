"""Check queries on small tables against hand-calculated results. All test emails are synthetic."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailsift.labels import LABELS
from mailsift.plans.relabelling import (
    read_last_applied_phrases,
    relabel,
    get_labels_table,
)
from mailsift.queries import (
    entities,
    features,
    reports,
    rules,
    text,
    training,
    upkeep,
    zero_shot,
)
from mailsift.sources.tables import read_mail, read_phrases
from tests.helpers import assert_same_rows, read_csv, sorted_rows

PHRASES = [
    ("rejection", "sorry", 5),
    ("acceptance", "hired", 5),
    ("interview", "meet", 4),
    ("in_process", "wait", 1.5),
]
ROLE = "You applied for the Pastry Chef position."


@pytest.fixture
def tables(small_dir, tmp_path):
    """Return a function that writes Parquet tables and returns their directory.

    Each row is a dict or an email body. The first column defaults to the 1-based row number.
    """

    def write_tables(**rows_by_table) -> str:
        phrases = [
            {"label": label, "tier": "strong", "phrase": phrase, "weight": weight}
            for label, phrase, weight in PHRASES
        ]
        for name, rows in (
            {"rule_phrases": phrases, "email_logits": []} | rows_by_table
        ).items():
            schema = pq.read_schema(f"{small_dir}/{name}.parquet")
            records = [
                {"email_body": row} if not isinstance(row, dict) else row
                for row in rows
            ]
            records_with_ids = [
                {schema.names[0]: row_id} | row for row_id, row in enumerate(records, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(records_with_ids, schema),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def mail(body, day=None, company=None, **extra_fields) -> dict:
    sent_at = datetime(2025, 1, day, 9) if isinstance(day, int) else day
    return {
        "email_body": body,
        "parsed_datetime": sent_at,
        "company": company,
    } | extra_fields


def make_model_call(email_id: int, label: str, confidence: float) -> dict:
    logit_margin = math.log(5 * confidence / (1 - confidence))
    return {
        "email_id": email_id,
        "balanced_logits": [
            logit_margin * (candidate == label) for candidate in LABELS
        ],
    }


def close(value):
    return pytest.approx(value, abs=1e-12)


def test_derive_date_columns(spark, tables):
    data_dir = tables(
        emails=[
            mail(None, datetime(2024, 12, 30, 0, 5)),
            mail("", datetime(2025, 4, 13, 12)),
            mail("x"),
        ]
    )
    assert sorted_rows(text.derive_date_columns(spark, data_dir)) == [
        (1, "12/30/24, 12:05 AM", date(2024, 12, 30), 1, 12, 2024, 102),
        (2, "4/13/25, 12:00 PM", date(2025, 4, 13), 15, 4, 2025, -2),
        (3, None, None, None, None, None, None),
    ]


def test_application_status_and_funnel(spark, tables):
    other_role = ROLE.replace("Pastry", "Sauce")
    data_dir = tables(
        emails=[
            mail(f"{ROLE} Let us meet.", 2, "A"),
            mail(f"{ROLE} Sorry.", 9, "A"),
            mail(f"{ROLE} Hired!", 9, "A"),
            mail(f"{ROLE} Sorry.", None, "A"),
            mail(other_role, 1, "A"),
            mail(f"{other_role} Sorry.", 3, "A"),
            mail(f"{other_role} Wait.", 20, "A"),
            mail(f"{ROLE} Sorry.", 5, "a"),
            mail(f"{ROLE} Sorry.", 5, ""),
            mail("Sorry, no title.", 5, "B"),
        ]
    )
    timestamps = {day: datetime(2025, 1, day, 9) for day in range(1, 21)}
    assert sorted_rows(entities.application_status(spark, data_dir)) == [
        ("A", "Pastry Chef", 3, timestamps[2], timestamps[9], "acceptance", True),
        ("A", "Sauce Chef", 3, timestamps[1], timestamps[20], "in_process", False),
        ("a", "Pastry Chef", 1, timestamps[5], timestamps[5], "rejection", False),
    ]
    funnel = sorted_rows(entities.application_funnel(spark, data_dir))
    assert funnel == [("A", 2, 1, 1, 0, 1, 2, 4.5), ("a", 1, 0, 0, 1, 0, 0, None)]


def test_contact_directory(spark, tables):
    data_dir = tables(
        emails=[
            mail("Please contact Zoe Reed at Jobs@Firm.example.", 3, "A"),
            mail(
                "noreply@firm.example says: contact Ada Quill, jobs@firm.example",
                None,
                "A",
            ),
            *[mail("jobs@firm.example", 1, "A")] * 2,
            mail("noreply@firm.example", None, "A"),
            mail("jobs@firm.example", 1, ""),
        ]
    )
    assert sorted_rows(entities.company_contact_directory(spark, data_dir)) == [
        ("A", "jobs@firm.example", 4, datetime(2025, 1, 3, 9), "Ada Quill"),
        ("A", "noreply@firm.example", 1, None, None),
    ]


def test_low_confidence_and_multi_signal_emails(spark, tables):
    data_dir = tables(
        emails=[
            "Sorry, hired for the job",
            "A job",
            "Sorry, meet at the job",
            mail("Sorry, we REGRET the job", subject="Schedule"),
            "Sorry: thank you for applying, complete\nthe job, not moving, unfortunately",
            None,
        ]
    )
    assert sorted_rows(rules.low_confidence_emails(spark, data_dir)) == [
        (1, "acceptance", 0.55, "rejection", 0),
        (2, "in_process", 0.30, None, 0),
        (3, "rejection", 0.55, "interview", 1),
    ]
    flagged = sorted_rows(rules.multi_signal_emails(spark, data_dir))
    assert flagged == [
        (4, False, False, True, True, 2),
        (5, True, False, False, True, 2),
    ]


def test_phrase_quality(spark, tables):
    synthetic = [
        mail("sorry sorry", true_label="rejection"),
        mail("Sorry, wait", true_label="interview"),
    ]
    data_dir = tables(
        emails=["sorry", mail("", subject="HIRED"), mail(None, subject="hired")],
        synthetic_emails=synthetic,
    )
    assert sorted_rows(rules.rule_phrase_quality(spark, data_dir)) == [
        (1, "rejection", "sorry", 1, 2, 1, 0.5),
        (2, "acceptance", "hired", 1, 0, 0, None),
        (3, "interview", "meet", 0, 0, 0, None),
        (4, "in_process", "wait", 0, 1, 0, 0),
    ]


def test_tfidf_weights_and_top_terms(spark, tables):
    # Of the four non-null documents, three contain "job" and two contain "sorry"; each bigram occurs in only one.
    data_dir = tables(emails=["sorry job job", "job x sorry", "job", "", None])
    job_idf = math.log(5 / 4) + 1
    sorry_idf = math.log(5 / 3) + 1
    doc1_norm = math.hypot((1 + math.log(2)) * job_idf, sorry_idf)
    doc2_norm = math.hypot(job_idf, sorry_idf)
    weights = [
        (1 + math.log(2)) * job_idf / doc1_norm,
        sorry_idf / doc1_norm,
        job_idf / doc2_norm,
        sorry_idf / doc2_norm,
    ]

    assert sorted_rows(features.tfidf_weights(spark, data_dir)) == [
        (1, "job", 0, close(weights[0])),
        (1, "sorry", 1, close(weights[1])),
        (2, "job", 0, close(weights[2])),
        (2, "sorry", 1, close(weights[3])),
        (3, "job", 0, 1),
    ]
    assert sorted_rows(features.top_terms_per_label(spark, data_dir)) == [
        ("in_process", 1, "job", 1),
        ("rejection", 1, "job", close((weights[0] + weights[2]) / 2)),
        ("rejection", 2, "sorry", close((weights[1] + weights[3]) / 2)),
    ]


def test_vocabulary_and_naive_bayes_on_unseen_emails(spark, tables):
    synthetic = [mail("sorry", true_label="no")] * 2
    synthetic += [mail(body, true_label="yes") for body in ("hired", "hired", "x")]
    data_dir = tables(
        emails=["sorry again", "hired sorry", "?"], synthetic_emails=synthetic
    )

    vectors = sorted_rows(features.tfidf_transform(spark, data_dir))
    assert vectors == [(1, [1], [1]), (2, [0, 1], close([0.5**0.5] * 2)), (3, [], [])]
    assert sorted_rows(features.vocabulary_domain_gap(spark, data_dir)) == [
        ("acceptance", 1, 3, 2, 2 / 3, 0),
        ("rejection", 1, 3, 1, 1 / 3, 0),
        ("unrelated", 1, 0, 0, None, 1),
    ]
    # Per class, the likelihood is 2.5 / 3 for its training term and 0.5 / 3 for the other; the prior ratio is 2:3.
    probabilities = [
        row[2]
        for row in sorted_rows(training.naive_bayes_probabilities(spark, data_dir))
    ]
    assert probabilities == close([10 / 13, 3 / 13, 0.4, 0.6, 0.4, 0.6])


def test_label_prototype_scoring(spark, tables):
    points = [((2, 0), 7), ((0, 1), 3), ((1, 1), None), ((0, 0), 3), ((math.nan, 1), 3)]
    data_dir = tables(
        embeddings=[
            {"embedding": [*point, *[0] * 62], "label": label}
            for point, label in points
        ]
    )
    assert sorted_rows(zero_shot.label_prototype_scoring(spark, data_dir)) == [
        (1, 7, 0.7311, [0.2689, 0.7311]),
        (2, 3, 0.7311, [0.7311, 0.2689]),
        (3, 3, 0.5, [0.5, 0.5]),
    ]


def test_hybrid_labeler_against_ground_truth(spark, tables):
    true_labels = ["interview", "rejection", "rejection"]
    data_dir = tables(
        synthetic_emails=[mail("sorry", true_label=label) for label in true_labels]
        + [mail(None, true_label="rejection")],
        synthetic_logits=[
            make_model_call(1, "interview", 0.7),
            make_model_call(2, "acceptance", 0.5),
            make_model_call(4, "rejection", 0.9),
        ],
    )
    expected_counts = [(0, 2)] * 3 + [(1, 3)] * 4 + [(2, 2)] * 5
    assert sorted_rows(zero_shot.hybrid_threshold_sweep(spark, data_dir)) == [
        (threshold_pct, 3, n_fallback, n_correct, n_correct / 3)
        for threshold_pct, (n_fallback, n_correct) in zip(
            range(40, 100, 5), expected_counts
        )
    ]
    assert sorted_rows(zero_shot.evaluate_labelers(spark, data_dir)) == [
        ("hybrid", "interview", 1, 1, 1, 1),
        ("hybrid", "rejection", 1, 1, 1, 1),
        ("rules", "interview", 1, 0, 0, 0.5),
        ("rules", "rejection", 1, 2, 1, 0.5),
        ("zero_shot", "acceptance", 0, 1, 0, 0.5),
        ("zero_shot", "interview", 1, 1, 1, 0.5),
        ("zero_shot", "rejection", 1, 0, 0, 0.5),
    ]


def test_top_companies(spark, tables):
    companies = ["z", "z", *"ABCDEFGHIJKLMNa", *[None, ""] * 3]
    data_dir = tables(
        emails=[mail("sorry", company=name) for name in companies],
        email_logits=[make_model_call(1, "interview", 0.65)],
    )
    assert sorted_rows(reports.top_companies(spark, data_dir)) == [
        (1, "z", 0, 1, 1, 0, 0, 0, 2),
        *(
            (rank, name, 0, 1, 0, 0, 0, 0, 1)
            for rank, name in enumerate("ABCDEFGHIJKLMN", 2)
        ),
    ]


def test_weekly_label_trend_across_year_boundary(spark, tables):
    emails = [
        mail("job: congratulations", datetime(2024, 12, 30)),
        mail("job", 5),
        mail("hired", 5),
        mail("job", 6),
    ]
    assert sorted_rows(
        reports.weekly_label_trend(spark, tables(emails=[*emails, "job"]))
    ) == [
        (date(2024, 12, 30), "acceptance", 1, close(100 / 3), 0),
        (date(2024, 12, 30), "in_process", 2, close(200 / 3), 0.5),
        (date(2025, 1, 6), "in_process", 1, 100, 0),
    ]


def test_suggested_phrases(spark, tables):
    bodies = ["job: no luck here, no luck here; all the best; so  very sad"]
    bodies += ["No luck here, job. All the best. So  very sad", "all the best, job"]
    bodies += [*["hired but sorry"] * 2, "no luck here"]
    logit_rows = [make_model_call(n, "rejection", 0.9) for n in (1, 2, 4, 5)] + [
        make_model_call(3, "in_process", 0.9),
        make_model_call(6, "interview", 0.6),
    ]
    suggestions_df = upkeep.suggest_rule_phrases(
        spark, tables(emails=bodies, email_logits=logit_rows)
    )
    assert suggestions_df.collect() == [("rejection", 1, "no luck here", 2, 2, 2)]


def test_scoring_backlog(spark, tables):
    versions = [
        (1, "changed"),
        (4, "old"),
        (4, None),
        (9, "<b>answered</b>"),
        (8, "open"),
    ]
    data_dir = tables(
        emails=["answered", "open", " open ", "removed", "", None],
        email_feed=[mail(body, email_id=email_id) for email_id, body in versions],
        email_logits=[
            make_model_call(1, "rejection", 0.9),
            {"email_id": 2, "balanced_logits": [1.0]},
        ],
    )
    backlog_df = upkeep.scoring_backlog(spark, data_dir, batch_size=2)
    assert sorted_rows(backlog_df) == [
        (1, "changed", 1, 0),
        (2, "open", 3, 0),
        (5, "", 1, 1),
    ]


def test_backlog_batch_numbers_are_contiguous_across_partitions(spark, medium_dir):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    batch_numbers = [
        row[3]
        for row in sorted_rows(upkeep.scoring_backlog(no_coalesce_session, medium_dir))
    ]
    assert len(batch_numbers) > 100 and batch_numbers == [
        index // 8 for index in range(len(batch_numbers))
    ]


def test_relabelling_is_incremental_and_idempotent(spark, tables, tmp_path):
    data_dir = tables(
        emails=[
            "sorry, meet at the job",
            "sorry job",
            "wait, meet: job",
            "hired job",
            None,
        ]
    )
    new_phrases_df = read_phrases(spark, data_dir)
    output_dir = tmp_path / "out"
    old_phrases_df = new_phrases_df.filter("phrase IN ('sorry', 'hired')").replace(
        5.0, 6.0, "weight"
    )
    expected = [
        (1, "rejection", 0.95, "rejection", 0.55, ["meet", "sorry"]),
        (3, "in_process", 0.30, "interview", 0.70, ["meet", "wait"]),
    ]
    for _ in range(2):
        assert (
            sorted_rows(
                relabel(
                    read_mail(spark, data_dir),
                    old_phrases_df,
                    new_phrases_df,
                    str(output_dir),
                )
            )
            == expected
        )
        assert get_labels_table(spark, str(output_dir)).last_batch() == 1
        assert_same_rows(
            get_labels_table(spark, str(output_dir)).read(),
            rules.rule_labels(spark, data_dir),
        )
        assert [
            tuple(row.values())
            for row in read_csv(output_dir / "reports/label_transitions.csv")
        ] == [
            ("acceptance", "acceptance", "1"),
            ("in_process", "interview", "1"),
            ("rejection", "rejection", "2"),
        ]


def test_relabelling_handles_new_and_updated_emails_and_persists_applied_phrases(
    spark, tables, tmp_path
):
    data_dir = tables(emails=["sorry job", "wait job"])
    output_dir = str(tmp_path / "out")
    initial_phrases_df = read_phrases(spark, data_dir).filter("phrase <> 'meet'")
    assert read_last_applied_phrases(spark, output_dir) is None
    assert (
        relabel(
            read_mail(spark, data_dir), None, initial_phrases_df, output_dir
        ).collect()
        == []
    )
    assert_same_rows(read_last_applied_phrases(spark, output_dir), initial_phrases_df)

    data_dir = tables(emails=["hired job", "wait job", "sorry job", "meet job"])
    changes_df = relabel(
        read_mail(spark, data_dir), None, read_phrases(spark, data_dir), output_dir
    )
    assert sorted_rows(changes_df) == [
        (4, "in_process", 0.30, "interview", 0.85, ["meet"])
    ]
    assert_same_rows(
        get_labels_table(spark, output_dir).read(), rules.rule_labels(spark, data_dir)
    )
    assert_same_rows(
        read_last_applied_phrases(spark, output_dir), read_phrases(spark, data_dir)
    )
    assert (
        sum(
            int(row["n_emails"])
            for row in read_csv(tmp_path / "out/reports/label_transitions.csv")
        )
        == 4
    )

    final_phrases_df = read_phrases(spark, data_dir).filter("phrase = 'wait'")
    relabel(read_mail(spark, data_dir), final_phrases_df, final_phrases_df, output_dir)
    assert {
        row.rule_label for row in get_labels_table(spark, output_dir).read().collect()
    } == {"in_process"}
