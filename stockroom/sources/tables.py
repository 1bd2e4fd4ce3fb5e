"""Access to the warehouse's landed tables.

Every landed table is one Parquet dataset named ``<name>.parquet`` inside a
data folder. Reading goes through :func:`read_table` so that column pruning
and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
