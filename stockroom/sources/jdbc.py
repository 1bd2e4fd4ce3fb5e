"""Parallel reads of relational tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, split_column: str, num_partitions: int,
              lower: int | None = None, upper: int | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on a numeric column.

    Without bounds, the column's minimum and maximum are fetched first with
    one aggregate query. Rows outside the bounds are still read (by the first
    and last range), so the bounds only shape the split.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
                  .options(**props).load().first())
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower is None:
        lower, upper = 0, 0
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)
