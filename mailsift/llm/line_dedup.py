"""Corpus-wide deduplication of repeated blocks of lines, such as menus, footers and quoted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import let
from mailsift.llm.bloom import BloomFilter, bloom_left_join
from mailsift.llm.documents import DOC_KEY, select_keyed_documents
from mailsift.llm.execution import checkpoint_and_clean_shuffles
from mailsift.llm.hot_keys import salted_join

WINDOW_LINES = 3

_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Remove every window of `window_size` lines that already occurs under a smaller id or earlier in the same text.

    Lines are trimmed before comparison. Blank lines do not count towards a window and are removed only when
    they fall inside a removed window. Windows overlap and are all evaluated against the original input.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed`, and `spans`, the
    removed line ranges (zero-based, end-exclusive).

    A null or empty text has no lines and is returned as an empty string. Null ids sort last. Rows with the same
    id and text count as one document and all receive its result. Other columns are ignored, and empty input
    yields empty output. Runtime is linear in text length.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one line, not {window_size}")
    documents = select_keyed_documents(docs)
    windows = _windows(documents, window_size)
    position = F.struct(*DOC_KEY, "first_line")

    # Handle skew, e.g. a window on a third of all pages: pre-aggregate to one row per task here, then salt the join.
    occurrences = windows.groupBy("digest").agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")
    )
    duplicate_windows = checkpoint_and_clean_shuffles(
        occurrences.filter(F.col("n") > 1)
    )
    candidates = BloomFilter.of_keys(duplicate_windows.select("digest")).passed(windows)
    lines_to_remove = (
        salted_join(
            candidates,
            duplicate_windows,
            ["digest"],
            F.col("n"),
            [*DOC_KEY, "first_line"],
        )
        .filter(position > F.col("earliest"))
        .groupBy(*DOC_KEY)
        .agg(
            F.flatten(F.collect_set(F.sequence("first_line", "last_line"))).alias(
                "covered"
            )
        )
    )
    annotated = bloom_left_join(documents, lines_to_remove, DOC_KEY).select(
        "doc_id",
        _split_lines().alias("lines"),
        F.sort_array(
            F.array_distinct(F.coalesce("covered", F.array().cast("array<int>")))
        ).alias("covered"),
    )
    kept_indices = F.array_except(_array_indices(F.col("lines")), "covered")
    return annotated.select(
        "doc_id",
        F.array_join(
            F.transform(kept_indices, lambda index: F.col("lines")[index]), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("covered").cast("bigint").alias("n_removed"),
        _to_consecutive_ranges(F.col("covered")).alias("spans"),
    )


def _split_lines() -> Column:
    return F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(
        F.split("text", "\n")
    )


def _array_indices(items: Column) -> Column:
    return F.transform(items, lambda _, index: index)


def _windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return one row per sliding window, with its document key, first and last line numbers, and 128-bit digest."""
    indexed_lines = F.transform(
        _split_lines(),
        lambda line, index: F.struct(
            F.btrim(line, F.lit(_WHITE_SPACE)).alias("line"), index.alias("number")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def build_window_at(first_line: Column, index: Column) -> Column:
            content = F.concat_ws(
                "\n", *(lines[index + offset]["line"] for offset in range(window_size))
            )
            return F.struct(
                F.unhex(F.md5(content)).alias("digest"),
                first_line["number"].alias("first_line"),
                lines[index + window_size - 1]["number"].alias("last_line"),
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.size(lines) - window_size + 1, F.lit(0))),
            build_window_at,
        )

    return documents.select(
        *DOC_KEY,
        F.inline(
            let(
                F.filter(indexed_lines, lambda entry: entry["line"] != ""),
                build_windows,
            )
        ),
    )


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values.

    Each range runs from a value with no predecessor through the next value with no successor.
    """
    successors = F.transform(numbers, lambda number: number + 1)
    return F.zip_with(
        F.array_except(numbers, successors),
        F.array_except(successors, numbers),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
