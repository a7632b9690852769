"""Helpers for building and inspecting small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    "doc row score kept removed hash words first label example vertex slice repeat spans "
    "token_ids component_id item_id a.b"
).split()


def words(seed: int, n: int) -> list[str]:
    """Generate n random words. Collisions between different seeds are negligible."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]


def make_text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def make_synthetic_text(rng: random.Random, syllables: str, n: int) -> str:
    """Generate n words from the given syllables, so that words recur as in natural text."""
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def preserves_colliding_columns(docs: DataFrame) -> bool:
    return all(
        row[name] == "mine" for row in docs.collect() for name in COLLIDING_COLUMNS
    )


def by_id(result: DataFrame) -> dict:
    return {row.doc_id: row for row in result.collect()}


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
