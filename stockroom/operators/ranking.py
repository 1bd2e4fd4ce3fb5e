"""Places and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import work_dir


def running_total(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``place`` (from 1), ``running`` (sum of ``value`` up to the row) and ``total`` in the given order.

    Rows are dealt out by ranges of the order and numbered and summed inside
    each range. What comes before a range is one row per range, so this small
    table is all that is summed in one place. ``order`` should leave no ties.
    """
    path = work_dir(df.sparkSession, "running-total")
    df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier, everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    offsets = (rows.groupBy("part").agg(F.count("*").alias("n"), F.sum(value).alias("sum"))
               .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                       F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"), F.sum("sum").over(everything).alias("total")))
    inside = Window.partitionBy("part").orderBy(*order)
    up_to_here = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(F.broadcast(offsets), "part")
            .select(*df.columns, (F.row_number().over(inside) + F.col("n_before")).alias("place"),
                    (F.coalesce(up_to_here, F.lit(0)) + F.col("before")).alias("running"), "total"))
