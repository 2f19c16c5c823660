"""Tests for the rule-based labeler. All messages are synthetic."""

import random

import pytest
from mailsift.operators import rules
from mailsift.operators.enrichment import drop_null_bodies
from mailsift.streaming.job import create_append_job
from tests.helpers import create_dataframe, sorted_rows

LABELING_CASES = [
    ("", "About your application.", "in_process", 0.30),
    (None, "Nothing to see.", "unrelated", 0.70),
    ("Status update", "About your application.", "in_process", 0.30),
    ("Status update", "Unfortunately the job is gone.", "rejection", 0.85),
    (
        "Hello",
        "I REGRET TO INFORM you; the job's offer letter went astray.",
        "acceptance",
        0.55,
    ),
    ("Hello", "Please complete the following for the job.", "action_required", 0.95),
    ("Interview", "Your job file is under review.", "interview", 0.70),
    ("Hello", "Your job file is under\nreview.", "in_process", 0.30),
    ("Your offer", "letter for the job", "acceptance", 0.95),
]


def make_phrases_df(spark, phrases):
    df = create_dataframe(spark, phrase_id=range(len(phrases)), phrase=phrases)
    return df.selectExpr(
        "*", "'rejection' AS label", "'strong' AS tier", "1D AS weight"
    )


@pytest.mark.parametrize("n_phrases, longest", [(150, 5), (20_000, 30)])
def test_batch_and_stream_phrase_hits_match_substring_search(
    spark, tmp_path, capsys, n_phrases, longest
):
    rng = random.Random(3)

    def generate_text(max_length):
        return "".join(
            rng.choices("aab  .\\(%\n\u00e9\U0001f600", k=rng.randint(0, max_length))
        )

    bodies = [generate_text(60) for _ in range(200)] * 2
    phrases = [generate_text(longest) for _ in range(n_phrases)] + [
        body[5:30] for body in bodies[:20]
    ]
    emails_df = create_dataframe(
        spark,
        email_id=range(len(bodies)),
        subject=["A"] * len(bodies),
        email_body=bodies,
    )
    emails_df.write.parquet(f"{tmp_path}/mail")
    expected = [
        (
            email_id,
            [
                phrase_id
                for phrase_id, phrase in enumerate(phrases)
                if phrase in f"a {body}"
            ],
        )
        for email_id, body in enumerate(bodies)
    ]

    def find_phrase_hits(reader):
        source_df = reader.schema(emails_df.schema).parquet(f"{tmp_path}/mail")
        return rules.with_phrase_hits(
            source_df, make_phrases_df(spark, phrases)
        ).select("email_id", "hits.phrase_id")

    assert sorted_rows(batch_df := find_phrase_hits(spark.read)) == expected
    assert (
        sorted_rows(
            create_append_job(
                find_phrase_hits(spark.readStream), f"{tmp_path}/job"
            ).catch_up()
        )
        == expected
    )
    batch_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rejects_phrase_list_over_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_PHRASE_BYTES", 5)
    with pytest.raises(ValueError, match="more than 5 bytes"):
        rules.collect_phrase_entries(make_phrases_df(spark, ["\u00e9\u00e9\u00e9"]))


def test_rejects_emails_without_body_column(spark):
    with pytest.raises(ValueError, match="no email_body column"):
        drop_null_bodies(create_dataframe(spark, email_id=[1], text=["Hello"]))
