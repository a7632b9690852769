"""Queries that run each operator with its production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gridmarket.llm import (
    bpe,
    decontamination,
    divergence,
    importance,
    language_id,
    line_dedup,
    lsh_forest,
    near_dedup,
    packing,
    pii,
    quality,
    suffix_dedup,
    toxicity,
)
from gridmarket.llm.corpus import is_in_fold, read_table
from gridmarket.llm.encoding import Encoder


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus from each document."""
    return suffix_dedup.dedup_passages(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(2, 4)
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return lsh_forest.find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0)
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip_documents(
        read_table(spark, folder, "documents"), bpe.Tokenizer.load()
    )
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking those that share 80% of their four-word shingles."""
    return near_dedup.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, co-training on the whole corpus."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality.fit_and_score(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third's labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, find benchmark items with 80% of their five-word shingles in it."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base PII span counts and digest, all ``spans`` and masked text."""
    detections = pii.find_personal_data(read_table(spark, folder, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("masked_text"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each chunk's position and ids' CRC-32."""
    docs = read_table(spark, folder, "documents")
    chunks = packing.cut_documents(docs, Encoder.load(), end_id=2)
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top ten distinctive terms."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's unigram similarity to the benchmark and select a 10% sample."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    unigrams = importance.NgramFeatures(longest=1, buckets=10_000)
    return importance.resample_documents(
        docs, benchmark, 0.1, unigrams, min_words=20, seed=2024
    )
