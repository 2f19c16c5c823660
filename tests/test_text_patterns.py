"""Check the linear-time regex patterns against naive reference implementations. All test data is synthetic."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from mailsift.functions import dates, entities, text
from tests.helpers import evaluate

SPACES = [" ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2028", "\x1c", "\x85"]
UNICODE_EDGE_CASES = [
    "\u00e9",
    "e\u0301",
    "_",
    "\u00b2",
    "\U0001d400",
    "\U0001f600",
    "\u200b",
    "\u212a",
    "\u0130",
]


def generate_random_texts(*fragments: str, count: int = 3000) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def filled(*slots: list[str], count: int = 3000) -> list[str]:
    """Generate texts by repeating the slot sequence one to three times, picking a random fragment for each slot."""
    rng = random.Random(7)
    return ["".join(map(rng.choice, slots * rng.randint(1, 3))) for _ in range(count)]


def replace_with_space(body: str, *patterns: str) -> str:
    for pattern in patterns:
        body = re.sub(pattern, " ", body)
    return body


def assert_matches_reference(spark, column_fn, reference_fn, bodies):
    expected = list(map(reference_fn, bodies))
    assert sum(map(bool, expected)) > len(bodies) / 20
    actual = evaluate(spark, column_fn(F.col("body")), body=bodies)
    assert not [case for case in zip(bodies, actual, expected) if case[1] != case[2]][
        :3
    ]


MARKUP = (r"<[^>]+>", r"&[a-zA-Z]+;", r"&#?\w+;")
URL = r"https?://\S+|www\.\S+"
NOISY_TEXTS = generate_random_texts(
    *"<<>>&&#;;@@..$\\'-",
    "a",
    "Zb",
    "7",
    "amp",
    "http://",
    "HTTPS://",
    "www.",
    *SPACES,
    *UNICODE_EDGE_CASES,
)


def test_strip_html(spark):
    assert_matches_reference(
        spark,
        text.strip_html,
        lambda body: replace_with_space(body, *MARKUP),
        NOISY_TEXTS,
    )


def test_clean_body(spark):
    patterns = (*MARKUP, URL, r"\S+@\S+\.\S+", r"""[^a-zA-Z0-9\s.,!?;:'"-]""", r"\s+")
    bodies = NOISY_TEXTS + generate_random_texts(*"@@..ab ", "\u00a0", "\U0001f600")
    assert_matches_reference(
        spark,
        text.clean_body,
        lambda body: replace_with_space(body, *patterns).strip().lower(),
        bodies,
    )


def test_model_body_is_truncated_after_cleaning(spark):
    def reference(body):
        return replace_with_space(body, *MARKUP, URL, r"\s+").strip()[:9]

    assert_matches_reference(
        spark, lambda body: text.model_body(body, limit=9), reference, NOISY_TEXTS
    )


def test_date_mentions(spark):
    month = rf"(?:{'|'.join(dates.MONTHS)})[a-z]*\.?"
    patterns = (
        r"\d\d?[/-]\d\d?[/-]\d{2,4}",
        rf"{month}\s+\d\d?,?\s+\d{{4}}",
        rf"\d\d?\s+{month}\s+\d{{4}}",
        r"\d{4}-\d\d-\d\d",
    )
    date_parts = [
        "3",
        "12",
        "12",
        "2025",
        "\u0663",
        "\U0001d7d7",
        "MAY",
        "Sept.",
        "\u017fep",
    ]
    separators = ["/", "-", "-", " ", ", ", "\u00a0\n"]
    years = ["25", "202", "2025", "2025", "20255"]
    bodies = filled(
        date_parts,
        separators,
        date_parts,
        separators,
        years,
        ["", *SPACES, *UNICODE_EDGE_CASES],
        count=8000,
    )

    def reference(body):
        return [
            match
            for pattern in patterns
            for match in re.findall(rf"(?i)\b{pattern}\b", body)
        ]

    assert_matches_reference(spark, dates.date_mentions, reference, bodies)


def test_job_role(spark):
    patterns = (
        r"(?:applied|applying|application)\s+(?:for|to)\s+(?:the\s+)?(.{5,80}?)"
        r"\s+(?:position|role|opening|job|opportunity)",
        r"interest in (?:the\s+)?(.{5,80}?)\s+(?:position|role|opening)",
        r"for the (.{5,80}?)\s+(?:position|role)\s+at",
    )
    bodies = filled(
        [
            "Applied\nfor",
            "APPL\u0130ED to the",
            "interest in",
            "interest in the",
            "for the",
        ],
        SPACES,
        [
            "QA",
            '"Ops"',
            "'Chef.',",
            '" Data\rLead "',
            "\U0001f600" * 4,
            "x" * 79,
            "x" * 80,
            "two\nlines",
            "     ",
        ],
        SPACES,
        ["role", "Position at ", "job. ", "team "],
    )

    def reference(body):
        titles = (
            match[1].strip().strip(".,;:'\"")
            for pattern in patterns
            if (match := re.search(f"(?i){pattern}", body))
        )
        return next((title for title in titles if len(title) in range(4, 80)), None)

    assert_matches_reference(spark, entities.job_role, reference, bodies)


def test_contact_person(spark):
    prefix_patterns = (
        r"(?:recruiter|hiring manager|contact)\s*(?:is|:)\s*",
        r"(?:reach out to|contact)\s+",
        r"(?:sincerely|regards|best|cheers),?\s*\n\s*",
    )
    bodies = filled(
        ["recruiter", "contact", "reach out to", "regards", "best", "Sincerely"],
        ["", "", ",", ":", " is", ", \n"],
        SPACES,
        ["Ada", "Ada", "ADA", "A" + "d" * 32],
        SPACES,
        ["Quill ", "Qu\u00e9 ", "quill "],
    )

    def reference(body):
        matches = (
            re.search(prefix + r"([A-Z][a-z]+\s+[A-Z][a-z]+)", body)
            for prefix in prefix_patterns
        )
        return next(
            (match[1] for match in matches if match and len(match[1]) < 40), None
        )

    assert_matches_reference(spark, entities.contact_person, reference, bodies)


def test_contact_email(spark):
    def reference(body):
        addresses = re.findall(r"[\w.+-]+@[\w-]+\.[\w.]+", body)
        return min(
            addresses, key=lambda address: "auto" in address.lower(), default=None
        )

    bodies = generate_random_texts(
        *"@.+- ,", "a", "a@b.c", "@d.e", "Auto", *UNICODE_EDGE_CASES
    )
    assert_matches_reference(spark, entities.contact_email, reference, bodies)


@pytest.mark.parametrize(
    "unit", ["x", "<", "@", "a@", "&a", "1", " ", "\n", "\U0001f600", "jan"]
)
def test_patterns_run_in_linear_time_on_repetitive_input(spark, unit):
    extractors = (
        entities.job_role,
        entities.contact_person,
        entities.contact_email,
        dates.date_mentions,
    )
    column_fns = (text.clean_body, *extractors)
    results_col = F.struct(
        *(
            column_fn(F.col("body")).alias(column_fn.__name__)
            for column_fn in column_fns
        )
    )
    bodies = [
        f"a@b > 1/2/25 {prefix} {unit * 100_000}"
        for prefix in ("regards,", "applied for", "applied for the")
    ]
    start_time = time.monotonic()
    evaluate(spark, results_col, body=bodies)
    assert time.monotonic() - start_time < 20
