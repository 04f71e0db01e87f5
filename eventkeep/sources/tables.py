"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with a fixed schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))
