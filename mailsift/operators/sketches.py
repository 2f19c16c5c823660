"""Corpus profiling with mergeable sketches: a single pass in fixed memory, without shuffling terms."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.terms import terms
from mailsift.functions.text import MODEL_BODY_LIMIT, strip_markup_and_urls

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Pre-aggregate term sketches into this many groups so that no single task has to merge all of them.
_MERGE_GROUPS = 64


def frequent_terms(documents: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Return every term that accounts for at least 1 / `one_in` of all N term occurrences.

    A frequent-items sketch that tracks m terms overestimates by less than 3 N / m and never
    underestimates. With m = 6 `one_in`, `est_count` is within N / (2 `one_in`) of the true count, and no
    term rarer than that is reported.
    """
    max_tracked = 6 * one_in
    return (
        documents.select(F.explode(terms(F.col("clean_body"))).alias("term"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("n").alias("total_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (term, est_count)",
            "total_count",
        )
        .filter(F.col("est_count") >= F.col("total_count") / one_in)
    )


def distinct_counts(documents: DataFrame, label_col: str) -> DataFrame:
    """Estimate distinct terms, senders and companies per label, plus an overall row labelled "all"."""
    # The array holds the sender, the company and then the terms, so an item's position identifies its kind.
    items = F.concat(F.array("sender", "company"), terms(F.col("clean_body")))
    kinds = {"est_terms": 2, "est_senders": 0, "est_companies": 1}

    def pivot_kind(kind: int, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    sketches_df = (
        documents.select(label_col, F.posexplode(items).alias("at", "item"))
        .select(
            label_col,
            F.least("at", F.lit(2)).alias("kind"),
            F.nullif("item", F.lit("")).alias("item"),
        )
        .groupBy(label_col, "kind")
        .agg(
            F.count("*").alias("n_items"),
            F.hll_sketch_agg("item", _HLL_BITS).alias("sketch"),
        )
        .groupBy(label_col)
        .agg(
            pivot_kind(kinds["est_senders"], "n_items").alias("n_emails"),
            *(pivot_kind(kind, "sketch").alias(name) for name, kind in kinds.items()),
        )
    )

    def build_summary_row(
        label: Column, n_emails: Column, get_sketch: Callable[[str], Column]
    ) -> Column:
        estimates = (
            F.hll_sketch_estimate(get_sketch(column)).alias(column) for column in kinds
        )
        return F.struct(label.alias("label"), n_emails.alias("n_emails"), *estimates)

    per_label = F.collect_list(
        build_summary_row(F.col(label_col), F.col("n_emails"), F.col)
    )
    overall = build_summary_row(
        F.lit("all"), F.coalesce(F.sum("n_emails"), F.lit(0)), F.hll_union_agg
    )
    return sketches_df.agg(F.concat(per_label, F.array(overall)).alias("lines")).select(
        F.inline("lines")
    )


def body_length_quantiles(
    emails: DataFrame, label_col: str, limit: int = MODEL_BODY_LIMIT
) -> DataFrame:
    """Return approximate p50, p90 and p99 of the cleaned body length per label, and the count exceeding `limit`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "length", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        emails.withColumn(
            "length", F.length(strip_markup_and_urls(F.col("email_body")))
        )
        .groupBy(label_col)
        .agg(
            F.count("*").alias("n_emails"),
            F.count_if(F.col("length") > limit).alias("n_cut"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
