"""Unigram and bigram extraction for text features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.expressions import let
from mailsift.functions.patterns import ASCII_ALNUM_CHARS


def terms(clean_body: Column) -> Column:
    """Return all tokens of two or more ASCII letters or digits, followed by their bigrams. Duplicates are kept."""

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.concat(
            tokens,
            F.transform(
                next_tokens, lambda token, idx: F.concat(tokens[idx], F.lit(" "), token)
            ),
        )

    return let(
        F.regexp_extract_all(clean_body, F.lit(f"[{ASCII_ALNUM_CHARS}]{{2,}}"), 0),
        append_bigrams,
    )


def term_frequencies(term_list: Column) -> Column:
    """Return the distinct terms and their counts as (term, tf) structs.

    Run-length encoding the sorted array avoids a shuffle by email and term.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_idx: F.struct(
                    sorted_terms[end].alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_idx - 1), F.lit(-1)))
                    .cast("bigint")
                    .alias("tf"),
                ),
            )

        run_end_markers = F.transform(
            sorted_terms,
            lambda term, idx: F.when(
                ~term.eqNullSafe(F.get(sorted_terms, idx + 1)), idx
            ),
        )
        return let(F.array_compact(run_end_markers), build_term_counts)

    return let(F.sort_array(term_list), run_length_encode)
