"""Run the corpus operators with production settings on a folder of Parquet tables.

Each returns flat columns for every document or query, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from tasklane.functions.tokens import tokenize
from tasklane.llm.decontamination import flag_contaminated
from tasklane.llm.jaccard_join import jaccard_join
from tasklane.llm.language import fit_language_model
from tasklane.llm.mixing import cyclic_weights, plan_mix
from tasklane.llm.neighbours import find_nearest_neighbours
from tasklane.llm.quality import MIN_QUALITY_SCORE, fit_quality_model
from tasklane.llm.secret_scan import PATTERNS, scan_secrets
from tasklane.llm.sharding import assign_shards, shard_for_key
from tasklane.llm.substring_dedup import remove_repeated_passages

SOURCE_WEIGHTS = (5, 2, 1)
WORD_BUDGET = 1.5
N_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_join(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with pattern match counts and a digest.

    A pattern's span covers the full match, so the span of an assignment starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return scan_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the item with highest containment."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the rest."""
    normalised_text = concat_ws(" ", tokenize(col("kept_text")))
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    docs = read_table(spark, folder, "documents")
    usage = plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), WORD_BUDGET).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    is_held_out = _assign_fold(4) == 2
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    score = fit_quality_model(docs, labels.filter(~is_held_out)).score(docs.text)
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (scored.score >= MIN_QUALITY_SCORE).cast("int")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment after adding one more shard."""
    text = coalesce("text", lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(records, N_SHARDS, tie_breakers=["text_crc32"])
    return sharded.withColumn("grown_shard", shard_for_key(col("doc_id"), N_SHARDS + 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    is_held_out = _assign_fold(5) == 0
    docs = read_table(spark, folder, "documents")
    prediction = fit_language_model(docs.filter(~is_held_out)).identify(docs.text)
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
