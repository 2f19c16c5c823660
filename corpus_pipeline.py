"""Build packed training data from raw documents: filter toxicity, deduplicate and redact secrets.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back by the
next stage, so losing an executor recomputes at most part of one stage. All stages except the last preserve
their input columns, regardless of name. Every stage handles nulls in any column, duplicate rows and empty
tables, and processes texts of any length without truncation. Only the last stage splits texts, and it
keeps every chunk.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.exact_dedup import drop_duplicates
from mailsift.llm.jaccard_join import drop_near_duplicates
from mailsift.llm.packing import tokenize_and_split, pack_pieces
from mailsift.llm.queries import toxicity_training_labels
from mailsift.llm.secret_scan import redact_secrets
from mailsift.llm.toxicity import ToxicityModel
from mailsift.session import build_session
from mailsift.sources.tables import read_table, repartition_small_scan, write_table
from mailsift.sources.workspace import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the `labels` table. Keep all if it has no toxic examples."""
    docs = repartition_small_scan(docs)
    return ToxicityModel.fit(docs, toxicity_training_labels(spark, sf_dir)).drop_toxic(
        docs
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(repartition_small_scan(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the end-of-text token.
    """
    return pack_pieces(
        tokenize_and_split(repartition_small_scan(docs)).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("secret_scan", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes a table named after it to `output_dir`, which defaults to a new run directory in
    shared storage.
    """
    output_dir = output_dir or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage's table goes")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
