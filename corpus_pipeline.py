"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus
tables. All stages except the last preserve the input columns, including extra columns of any name.
Every stage accepts nulls in any column, duplicate rows and empty input; see the docstring of the
underlying operator for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from gridmarket.llm import bpe, decontamination, line_dedup, near_dedup, quality
from gridmarket.llm.corpus import read_table
from gridmarket.session import resolve_output_dir

# Documents that retain less than this after line deduplication mostly repeat themselves or earlier
# ones. What is left of an edited copy no longer resembles the original, so near-duplicate removal
# would miss it.
MIN_REMAINING_RATIO = 1 / 3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier co-trained on ``docs``."""
    return quality.fit_and_filter(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated three-line windows, drop mostly emptied documents and update ``n_chars``."""
    deduped_df = line_dedup.strip_repeated_lines(
        docs, min_remaining=MIN_REMAINING_RATIO
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip ``is_lossless`` flag."""
    return bpe.round_trip_documents(docs, bpe.Tokenizer.load()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "is_lossless",
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet.

    Results are written to new subdirectories of ``target`` (default: the session's shared
    directory) and read back, so losing an executor only reruns tasks of the current stage.
    """
    output_dir = resolve_output_dir(spark, target, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        apply_stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
