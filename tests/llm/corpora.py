"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns or require escaping.
CLASHING_COLUMNS = (
    "row",
    "doc_order",
    "variant",
    "digest",
    "text_sha256",
    "page",
    "bitmap",
    "score",
    "features",
    "label",
    "raw",
    "spans",
    "lines",
    "covered",
    "kept",
    "kept_0",
    "ids",
    "length",
    "offset",
    "node",
    "root",
    "tree",
    "secrets",
    "redacted",
    "event",
    "n",
    "count",
    "_place",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "word",
    "  two  blanks ,\ttabs\r\nand \x0b\x0c \x00 controls \x1c ",
    "İstanbul ÉCOLE école Straße ſ K ﬁ e\u0301",
    "no\u00a0 break\u3000 and\u2028\n other\u0085  blanks ▁ ▁▁ x",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 \ufffd \U0010ffff",
    "it's <s> </s> <unk> <0x41> \n <|endoftext|> x<|endoftext|>y we'll 'd",
    "z" * 3000,
    " " * 70 + "indented" + " " * 37,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random syllables, with a different result for each seed."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "ing",
        "ble",
        "é",
        "ü",
        "sch",
        "ou",
        "ki",
        "ma",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, duplicate texts and rows, and extreme and null IDs."""
    passage = generate_text(1, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(2, 60_000)),
        (51, passage),
        (52, passage),
        (53, generate_text(3, 50)),
        (53, generate_text(3, 50)),
        (-(2**62), generate_text(4, 50)),
        (2**62 + 1, generate_text(4, 50)),
        (None, passage),
    ]


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions, optionally adding `CLASHING_COLUMNS`."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    extra_columns = (
        F.lit(None if i % 2 else name).cast("string").alias(name)
        for i, name in enumerate(CLASHING_COLUMNS)
    )
    return docs.select("*", *extra_columns) if clashing else docs


def deduplicate_and_sort_docs(rows) -> list[tuple[int | None, str]]:
    """Return distinct documents sorted by ID (nulls last), replacing null text with an empty string."""
    return sorted(
        {(doc_id, text or "") for doc_id, text in rows},
        key=lambda row: (row[0] is None, row[0]),
    )


def index_by_id(result: DataFrame, input_rows) -> dict:
    """Index result rows by doc_id, asserting one per input row and identical results for duplicate IDs."""
    result_rows = result.collect()
    assert sorted(str(row.doc_id) for row in result_rows) == sorted(
        str(doc_id) for doc_id, _ in input_rows
    )
    rows_by_id = {row.doc_id: row for row in result_rows}
    assert all(rows_by_id[row.doc_id] == row for row in result_rows)
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
