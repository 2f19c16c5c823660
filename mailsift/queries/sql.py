"""Shared SQL fragments and helpers for the DuckDB queries."""

from collections.abc import Iterable

from mailsift.labels import LABELS

SPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"
WORD_CHARS = r"\p{L}\p{N}_"


def quoted(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def sql_list_literal(values: Iterable[str]) -> str:
    """Return `values` as a SQL list literal."""
    return f"[{', '.join(map(quoted, values))}]"


def replace_with_space_sql(expression: str, *patterns: str) -> str:
    """Build SQL that replaces regex matches in `expression` with a space, applying `patterns` in order."""
    for pattern in patterns:
        expression = f"regexp_replace({expression}, {quoted(pattern)}, ' ', 'g')"
    return expression


def count_phrases_sql(expression: str, phrases: Iterable[str]) -> str:
    """Build SQL that counts how many of `phrases` appear in `expression`."""
    return f"len(list_filter({sql_list_literal(phrases)}, lambda entry: contains({expression}, entry)))"


def rows_with_body_sql(table: str) -> str:
    """Build a subquery for rows with a non-null body, adding the lowercased subject and body as `text`."""
    return f"""(
    SELECT *, lower(coalesce(subject, '') || ' ' || email_body) AS text FROM {table} WHERE email_body IS NOT NULL)"""


LABEL_LIST = sql_list_literal(LABELS)
