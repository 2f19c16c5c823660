"""Tests for secret scanning. All keys, passwords and tokens in this file are fake."""

import os
import random
import re
import string

import pytest
from tokenizers import Tokenizer

from mailsift.llm.identifiers import find_unrecognized_segments
from mailsift.llm.secret_scan import (
    MAX_CHARS_PER_TOKEN,
    PLACEHOLDER,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
)

RANDOM_TOKEN = "q7Zp2XvK9fLw3RbT8yNc5HdJ"


def collect_secrets(spark, texts) -> list[list[tuple[str, str]]]:
    rows = list(enumerate(texts))
    results_by_id = index_by_id(find_secrets(documents(spark, rows)), rows)
    return [
        [(kind, text[start:end]) for kind, start, end in results_by_id[doc_id].secrets]
        for doc_id, text in rows
    ]


def find_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_secret_pattern_boundary_cases(spark):
    texts = [
        "😀 PassWord': 'abc123",
        "token=abc12",
        "AKIA" + "Q" * 16,
        "AKIA" + "Q" * 15,
        "ab" * 12,
        "ſecret=abcdef",
    ]
    assert collect_secrets(spark, texts) == [
        [("assign", "PassWord': 'abc123")],
        [],
        [("access", texts[2])],
        [],
        [("hex", texts[4])],
        [],
    ]


def test_findings_match_reference_regexes_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEFGH",
        "abcdef012345",
        "é",
        "\n",
        "x",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=40))) for n in range(1500)
    ]
    result_df = find_secrets(documents(spark, rows, clashing=True))
    actual = index_by_id(result_df, rows)
    for doc_id, text in rows:
        assert [
            secret for secret in actual[doc_id].secrets if secret.kind != "random"
        ] == find_pattern_matches(text or "")
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_random_strings_by_chars_per_token(spark):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 64))
        )
        for _ in range(500)
    ]
    findings = collect_secrets(
        spark, [f"Bearer {key}." for key in keys] + [RANDOM_TOKEN * 500 + "=="]
    )
    assert sum(
        secrets == [("random", key)] for secrets, key in zip(findings, keys)
    ) >= 0.98 * len(keys)
    assert findings[-1] == [("random", RANDOM_TOKEN * 500 + "==")]


@pytest.mark.parametrize(
    "alphabet, length, least_share",
    [
        (string.ascii_lowercase, 32, 0.85),
        (string.ascii_uppercase, 32, 0.95),
        (string.ascii_lowercase + string.digits, 24, 0.95),
        (string.ascii_letters + string.digits + "-_", 22, 0.95),
        (string.ascii_letters + string.digits + "!@#$%^&*", 24, 0.95),
        (string.ascii_letters + string.digits + string.punctuation, 24, 0.85),
    ],
    ids=["lower", "upper", "base36", "base64", "password", "printable"],
)
def test_detects_single_case_keys_and_passwords(spark, alphabet, length, least_share):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    assert sum(
        map(bool, collect_secrets(spark, [f"log in with {key} today" for key in keys]))
    ) >= least_share * len(keys)


def test_chars_per_token_check_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    rng = random.Random(4)
    parts = ["the", "work", "string", *"bcdfghjkqxz"]
    texts = [
        "".join(["qxzk", *rng.choices(parts, k=rng.randint(16, 30))])
        for _ in range(600)
    ]
    expected = [
        len(text) / len(tokenizer.encode(text).ids) <= MAX_CHARS_PER_TOKEN
        for text in texts
    ]
    assert 100 < sum(expected) < 500
    assert collect_secrets(spark, texts) == [
        [("random", text)] * is_random for text, is_random in zip(texts, expected)
    ]


def test_detects_key_embedded_in_identifier(spark):
    key = f"personal_access_token_for_the_production_database_{RANDOM_TOKEN}"
    assert find_unrecognized_segments(key) == [RANDOM_TOKEN]
    assert collect_secrets(spark, [key]) == [[("random", key)]]


def test_ignores_digests_identifiers_and_long_words(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "9E107D9D372BB6826BD81D3542A419D6",
        "sha384-" + RANDOM_TOKEN * 2,
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2024-01-15T10-30-00Z-0001",
        "getElementsByTagNameInDocument2",
        "HTTPServerConnectionPool_v2",
        "usr/local/share/applications",
        "Donaudampfschifffahrtsgesellschaft",
        "TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256",
        "x86_64-pc-linux-gnu-gcc-12",
        "IMG_20240115_103000_HDR",
        "DSC_0042_20230704T101500Z_1920x1080",
        "VK_FORMAT_R8G8B8A8_SRGB_BLOCK",
        "cp313-cp313-manylinux_2_27_ppc64le",
        "jobs/123e4567-e89b-12d3-a456-426614174000/log",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "https://example.org/v?id=dQw4w9WgXcQ&t=42",
        "Jo.McKay+X7q@mail.example.org",
        "f(x,y)=2*X^2+3*Y^4-1/z",
        "Vec2D(self[0]*other,",
    ]
    assert collect_secrets(spark, non_secrets) == [[]] * len(non_secrets)


def test_assigned_random_string_is_reported_once(spark):
    assert collect_secrets(spark, [f"secret={RANDOM_TOKEN}"]) == [
        [("assign", f"secret={RANDOM_TOKEN}")]
    ]


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    rows = [
        *make_edge_case_rows(),
        (100, f"é token = {'ab12' * 8} then {RANDOM_TOKEN}!"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    redacted_df = redact_secrets(docs_df)
    before = index_by_id(docs_df, rows)
    after = index_by_id(redacted_df, rows)

    assert redacted_df.columns == docs_df.columns
    assert after.pop(100) == (
        100,
        f"é {PLACEHOLDER} then {PLACEHOLDER}!",
        *before.pop(100)[2:],
    )
    assert after == before
    assert find_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
