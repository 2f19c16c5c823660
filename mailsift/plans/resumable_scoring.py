"""Resumable batch inference for scoring a mailbox with a slow model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import model_body
from mailsift.operators.scoring import BATCH_SIZE, Scorer, with_scores
from mailsift.sources.incremental import AppendTable
from mailsift.sources.workspace import new_run_dir

# Number of texts each core scores between writes. This bounds the work lost if the job is interrupted.
TEXTS_PER_TASK = 5000


def score_resumably(
    emails: DataFrame,
    descriptions: dict[str, str],
    scorer: Scorer,
    table_dir: str,
    batch_size: int = BATCH_SIZE,
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Score the emails not yet in the table at `table_dir` and return the full table.

    Columns: email_id, label, confidence, all_scores. Emails are processed in chunks sized to use
    all cluster cores, and each chunk is written as a separate batch.
    """
    spark = emails.sparkSession
    num_cores = spark.sparkContext.defaultParallelism

    def score_texts(texts: DataFrame) -> DataFrame:
        return with_scores(
            texts.repartition(num_cores, "email_id"), descriptions, scorer, batch_size
        ).select(
            "email_id",
            F.col("model_label").alias("label"),
            F.col("model_confidence").alias("confidence"),
            "all_scores",
        )

    def prepare_texts(df: DataFrame) -> DataFrame:
        return df.select(
            "email_id", model_body(F.col("email_body")).alias("model_body")
        )

    table = AppendTable(spark, table_dir, score_texts(prepare_texts(emails)).schema)
    pending = prepare_texts(emails.join(table.read(), "email_id", "left_anti"))
    first_batch_id = max(table.batches(), default=-1) + 1
    for batch_id, chunk in enumerate(
        _split_into_chunks(pending, num_cores * texts_per_task), start=first_batch_id
    ):
        table.write(score_texts(chunk), batch_id)
    return table.read()


def _split_into_chunks(texts: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split `texts` into chunks of about `chunk_size` rows.

    Multiple chunks are staged as partitioned Parquet, so each chunk scans only its own partition.
    """
    num_chunks = math.ceil(texts.count() / chunk_size)
    if num_chunks <= 1:
        return [texts] * num_chunks
    staging_dir = new_run_dir(texts.sparkSession, "pending")
    chunked = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("email_id"), F.lit(num_chunks))
    )
    chunked.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(staging_dir)
    staged = texts.sparkSession.read.schema(chunked.schema).parquet(staging_dir)
    return [staged.filter(F.col("chunk") == chunk_id) for chunk_id in range(num_chunks)]
