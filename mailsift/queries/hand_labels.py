"""Generate a manual annotation sheet and evaluate the classifiers against hand labels."""

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.hybrid import with_hybrid_labels
from mailsift.operators.rules import with_rule_labels
from mailsift.operators.zero_shot import model_answers
from mailsift.plans.hand_labels import SAMPLES_PER_LABEL, evaluate_labelers, write_sheet
from mailsift.queries.text import MODEL_BODIES_SQL
from mailsift.queries.training import save_final_model
from mailsift.queries.zero_shot import HYBRID_LABELS_SQL
from mailsift.sources.tables import read_mail, read_phrases, read_table, table_path
from mailsift.sources.workspace import new_run_dir


def hand_labelling_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_per_label: int = SAMPLES_PER_LABEL,
) -> DataFrame:
    """Write an annotation sheet with a random sample of deduplicated emails, stratified by hybrid label."""
    phrases = read_phrases(spark, data_dir)
    predictions = model_answers(read_table(spark, data_dir, "email_logits"))

    def add_labels(emails: DataFrame) -> DataFrame:
        return with_hybrid_labels(with_rule_labels(emails, phrases), predictions)

    return write_sheet(
        read_mail(spark, data_dir),
        output_dir or new_run_dir(spark, "sheet"),
        samples_per_label,
        add_labels,
    )


SHEET_CANDIDATES_SQL = f"""
SELECT final_label AS suggested_label, count(*) OVER (PARTITION BY final_label) AS n_candidates,
       email_id, subject, email_body
FROM emails JOIN ({HYBRID_LABELS_SQL}) USING (email_id)
WHERE email_id IN (SELECT min(email_id) FROM ({MODEL_BODIES_SQL}) WHERE model_body <> '' GROUP BY model_body)"""


def evaluate_on_hand_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ensemble on the mailbox and save it, then evaluate it and the rules on the hand-labelled exports."""
    output_dir = output_dir or new_run_dir(spark, "evaluate")
    model_dir = f"{output_dir}/model"
    exports_path = table_path(data_dir, "email_files")
    save_final_model(spark, data_dir, model_dir)
    return evaluate_labelers(
        spark, model_dir, exports_path, output_dir, read_phrases(spark, data_dir)
    )
