"""Readers and writers: landed responses, the tick topic, stored tables, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of one table in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (never inferred)."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))
