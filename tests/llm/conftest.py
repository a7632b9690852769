from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups span batch boundaries."""
    spark.conf.set(BATCH_SETTING, "7")
    yield
    spark.conf.unset(BATCH_SETTING)


@pytest.fixture
def every_partition(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that each shuffle partition runs as a separate task."""
    spark.conf.set(COALESCE_SETTING, "false")
    yield
    spark.conf.unset(COALESCE_SETTING)
