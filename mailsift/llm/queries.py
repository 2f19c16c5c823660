"""Predefined reports over the `documents`, `labels` and `embeddings` tables in a data directory.

When an operator's output is as large as the corpus, the report contains its digest instead, which is
enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.llm import piece_encoding, secret_scan, toxicity
from mailsift.llm.documents import in_fold
from mailsift.llm.exact_dedup import find_duplicates
from mailsift.llm.fingerprints import compare_versions
from mailsift.llm.jaccard_join import find_near_duplicates
from mailsift.llm.language_models import fit_unigrams, score_documents
from mailsift.llm.line_dedup import remove_repeated_lines
from mailsift.llm.neighbours import with_next_text
from mailsift.llm.packing import tokenize_and_split, pack_pieces
from mailsift.llm.ppm import fit_ppm
from mailsift.llm.simhash import find_components
from mailsift.llm.substring_dedup import remove_repeated_substrings
from mailsift.llm.whitening import Whitening, quantize
from mailsift.sources.tables import read_table, repartition_small_scan

# (held-out fold, number of folds) for each model.
TOXICITY_HOLD_OUT = (2, 4)
LANGUAGE_MODEL_HOLD_OUT = (1, 5)
# The quantized value that represents 0 in an embedding.
ZERO_POINT = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, partitioned across all cores even if it is a single small file."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _array_size(array_col: Column) -> Column:
    return F.size(array_col).cast("bigint")


def neighbour_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document with the next by id, returning its Merkle root, their similarity and the missing ranges."""
    return compare_versions(
        with_next_text(read_table(spark, data_dir, "documents")), ["next"]
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return piece_encoding.encode(
        read_documents(spark, data_dir), with_decoded=True
    ).select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing three-line spans that already occur earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans (100+ bytes), their total size, and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex findings, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        _array_size(filter_by_kind("random")).alias("n_random"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard threshold 0.8) and link count."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring ASCII case) and which document is retained."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPY_GROUPS_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM digests WINDOW copies AS (PARTITION BY digest)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a packed 1,024-token sequence."""
    pieces = tokenize_and_split(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(
        ~in_fold(F.col("doc_id"), *TOXICITY_HOLD_OUT)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, calibrated toxicity score and predicted label."""
    docs = read_documents(spark, data_dir)
    return (
        toxicity.ToxicityModel.fit(docs, toxicity_training_labels(spark, data_dir))
        .score(docs)
        .select(
            "doc_id",
            in_fold(F.col("doc_id"), *TOXICITY_HOLD_OUT).alias("held_out"),
            "score",
            (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM (`score`) and unigram models trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(F.col("doc_id"), *LANGUAGE_MODEL_HOLD_OUT)
    unigram_model = fit_unigrams(docs.filter(~is_held_out))
    ppm_model = fit_ppm(docs.filter(~is_held_out))
    return score_documents(docs, {"words": unigram_model, "ppm": ppm_model}).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("words.n_events").alias("n_tokens"),
        "words.n_known",
        F.lit(unigram_model.training_events()).cast("bigint").alias("train_tokens"),
        F.col("words.log10_probability").alias("base_score"),
        F.col("ppm.log10_probability").alias("score"),
        (
            -F.col("ppm.log10_probability")
            / F.log10(F.lit(2.0))
            / F.col("ppm.n_events")
        ).alias("bits_per_byte"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (four-word shingles) and its component's minimum id (Hamming distance <= 4)."""
    components_df = find_components(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinate and fit metrics for each valid embedding and each of the top 32 components.

    `deviation` is null if it overflows a bigint; `Whitening.transform` returns it with 38-digit precision.
    """
    vectors = quantize(read_table(spark, data_dir, "embeddings"), zero_point=ZERO_POINT)
    model = Whitening.fit(vectors)
    coordinates = model.transform(vectors).select(
        "vec_id",
        F.col("deviation").try_cast("bigint"),
        F.posexplode("whitened").alias("place", "whitened"),
    )
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        collection_literal(model.explained.tolist(), "array<double>")[
            F.col("place")
        ].alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )
