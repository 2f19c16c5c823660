"""Pair each document with the next one by id, without a global window."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.documents import DOC_KEY, select_keyed_documents

_RANGES_PER_PARTITION = 16
# Capped because the first id of each range is collected to the driver and broadcast.
_MAX_RANGES = 1 << 17


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, the text of the next row by id. The last row wraps to the first.

    Texts are shuffled once, into id ranges. The first document of each range is also replicated to the end of
    the previous range.

    Null ids sort last, a duplicated row is followed by its duplicate, and a single row is paired with itself.
    Null texts are treated as empty, and texts are not truncated. Other columns are ignored, and empty input
    yields empty output.
    """
    spark = docs.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_ranges = min(_RANGES_PER_PARTITION * n_partitions, _MAX_RANGES)
    documents = select_keyed_documents(docs).withColumn(
        "position", F.col("doc_order").cast("double")
    )
    quantiles = documents.approxQuantile(
        "position", [i / n_ranges for i in range(n_ranges)], 0.25 / n_ranges
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="position", outputCol="range"
    ).transform(documents)
    # A window over a floating-point key would shuffle the texts a second time.
    bucketed = bucketed.withColumn("range", F.col("range").cast("int"))

    range_starts = sorted(bucketed.groupBy("range").agg(F.min("doc_order")).collect())
    replica_targets = [
        (first_id, range_starts[i - 1][0])
        for i, (_, first_id) in enumerate(range_starts)
    ]
    replica_lookup = F.broadcast(
        spark.createDataFrame(replica_targets, "doc_order bigint, borrower int")
    )
    with_replicas = bucketed.join(replica_lookup, "doc_order", "left").select(
        "doc_id",
        *DOC_KEY,
        "text",
        F.posexplode(F.array_compact(F.array("range", "borrower"))).alias(
            "is_lent", "range"
        )
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("is_lent", *DOC_KEY)
    )
    paired = with_replicas.repartition(n_partitions, "range").withColumn(
        "next_text", next_text
    )
    return paired.filter(F.col("is_lent") == 0).select("doc_id", "text", "next_text")
