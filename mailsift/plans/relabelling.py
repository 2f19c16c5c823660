"""Incrementally update stored rule labels after the phrase list changes or new emails arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsift.operators.rule_upkeep import label_changes, diff_phrase_lists
from mailsift.operators.rules import with_rule_labels
from mailsift.sources.incremental import AppendTable, UpsertTable, partition_by_id_range
from mailsift.sources.report_files import ReportWriter
from mailsift.sources.tables import write_table
from mailsift.sources.workspace import checkpoint_dataframe

_LABELS_SCHEMA = "email_id bigint, rule_label string, rule_confidence double"
_PHRASES_SCHEMA = (
    "phrase_id bigint, label string, tier string, phrase string, weight double"
)


def get_labels_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the rule labels table that `relabel` maintains in `output_dir`."""
    schema = StructType.fromDDL(_LABELS_SCHEMA)
    return UpsertTable(
        spark,
        f"{output_dir}/rule_labels",
        schema,
        ["email_id"],
        partition_by_id_range("email_id"),
    )


def read_last_applied_phrases(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Read the phrase list used by the last completed update in `output_dir`, or return None if there is none."""
    phrase_lists_table = _phrase_lists_table(spark, output_dir)
    return (
        phrase_lists_table.read({max(versions)})
        if (versions := phrase_lists_table.batches())
        else None
    )


def relabel(
    emails: DataFrame,
    old_phrases: DataFrame | None,
    new_phrases: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Update the stored rule labels from `old_phrases` to `new_phrases` and return the `label_changes` table.

    Every row in `emails` ends up labelled with `new_phrases`, even if it is new, its body has changed, or it was
    last labelled with another phrase list. Only new or changed labels are upserted, so a rerun writes no labels.
    The first run initializes the table with labels from `old_phrases`. If `old_phrases` is None, it defaults to
    `read_last_applied_phrases`, then to `new_phrases`. The label_transitions report counts `emails` by old and
    new label.
    """
    spark = emails.sparkSession
    labels_table = get_labels_table(spark, output_dir)
    last_phrases = read_last_applied_phrases(spark, output_dir)
    old_phrases = next(
        phrases
        for phrases in (old_phrases, last_phrases, new_phrases)
        if phrases is not None
    )
    if labels_table.last_batch() is None:
        labels_table.write(with_rule_labels(emails, old_phrases), 0)

    changes = write_table(
        label_changes(emails, old_phrases, new_phrases), output_dir, "label_changes"
    )
    new_labels = checkpoint_dataframe(
        with_rule_labels(emails, new_phrases).select(
            "email_id", "rule_label", "rule_confidence"
        )
    )
    upserts = checkpoint_dataframe(
        new_labels.join(
            labels_table.read(parts=labels_table.parts_of(new_labels)),
            new_labels.columns,
            "left_anti",
        )
    )
    if not upserts.isEmpty():
        labels_table.write(upserts, labels_table.last_batch() + 1)

    old_and_new_labels = new_labels.join(
        changes.select("email_id", "old_label"), "email_id", "left"
    )
    transitions = old_and_new_labels.groupBy(
        F.coalesce("old_label", "rule_label").alias("old_label"),
        F.col("rule_label").alias("new_label"),
    ).agg(F.count("*").alias("n_emails"))
    ReportWriter(spark, output_dir).table(
        "label_transitions", transitions.orderBy("old_label", "new_label")
    )

    if (
        last_phrases is None
        or not diff_phrase_lists(
            last_phrases, new_phrases.select(*last_phrases.columns)
        ).isEmpty()
    ):
        phrase_lists_table = _phrase_lists_table(spark, output_dir)
        phrase_lists_table.write(
            new_phrases.to(StructType.fromDDL(_PHRASES_SCHEMA)),
            len(phrase_lists_table.batches()),
        )
    return changes


def _phrase_lists_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(
        spark, f"{output_dir}/phrase_lists", StructType.fromDDL(_PHRASES_SCHEMA)
    )
