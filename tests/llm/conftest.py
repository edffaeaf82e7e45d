from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.tables import table_path


@pytest.fixture(scope="session")
def documents(spark: SparkSession, sample_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sample_dir, "documents"))


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str) -> list[dict]:
    return pq.read_table(table_path(sample_dir, "documents")).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows: list[dict]) -> list[str]:
    return [row["text"] for row in sample_rows]
