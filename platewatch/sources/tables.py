"""Read and write tables stored in one folder as ``<name>.parquet``: exports, replicas and landed inputs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch import schemas
from platewatch.schemas import TableSpec

SCHEMAS = {
    "api_pages": schemas.API_PAGES_SCHEMA,
    "csv_files": schemas.CSV_FILES_SCHEMA,
    "raw_inspections": schemas.RAW_SCHEMA,
    "cleaned_inspections": schemas.LOADABLE_SCHEMA,
    "bucket_files": schemas.FILE_LISTING_SCHEMA,
    "fetch_progress": schemas.FILE_NAMES_SCHEMA,
    "customer_reviews": schemas.CUSTOMER_REVIEWS_SCHEMA,
    **{table.name: table.schema for table in schemas.STORE_TABLES},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files. A declared schema would mask missing columns as nulls."""
    return spark.read.parquet(table_path(data_dir, name))


def save_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written data."""
    path = table_path(data_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins against it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


class StoreTables:
    """The four store tables, each opened lazily on first access."""

    def __init__(self, read: Callable[[TableSpec], DataFrame]) -> None:
        self.read = read

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.read(schemas.RESTAURANTS)

    @cached_property
    def violations(self) -> DataFrame:
        return self.read(schemas.VIOLATIONS)

    @cached_property
    def inspections(self) -> DataFrame:
        return self.read(schemas.INSPECTIONS)

    @cached_property
    def links(self) -> DataFrame:
        """``inspection_violations``: one row per violation cited at a visit."""
        return self.read(schemas.INSPECTION_VIOLATIONS)
