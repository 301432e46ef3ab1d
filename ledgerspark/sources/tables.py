"""Reading the input tables.

Each table is a parquet file or folder named ``<name>.parquet`` inside a data
folder.  Reads always pass the declared schema so that a drifted file fails
instead of silently changing types, and so that no inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables are read with their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded transactions, ``raw_data``."""
    return read_table(spark, data_dir, "raw_data")
