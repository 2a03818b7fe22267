"""Reading tables by name with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
