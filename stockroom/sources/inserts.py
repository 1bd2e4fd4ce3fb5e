"""Appending rows that omit columns: defaults and a serial key.

New keys continue after the stored maximum as one consecutive block. The
numbering is distributed: each input partition counts its rows, the small
table of per-partition counts (one row per partition) gives every partition
its starting offset, and each row adds its position inside its partition.
No step gathers the rows in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.session import work_dir
from stockroom.sources.storage import append_rows, read_if_exists

# monotonically_increasing_id puts the partition number above bit 33 and the
# row's position inside its partition in the low 33 bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, start: int | F.Column, name: str) -> DataFrame:
    """Add ``name`` = ``start`` + 0, 1, 2, ... with no gaps, without a global sort.

    The rows are written with their partition and position first: computed
    twice, a shuffled input may be cut into other partitions the second time.
    """
    placed = work_dir(df.sparkSession, "numbered-rows")
    df.withColumn("__mid", F.monotonically_increasing_id()).write.parquet(placed)
    tagged = df.sparkSession.read.parquet(placed).withColumn("__part", F.shiftright("__mid", _ROW_BITS)) \
        .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return numbered.withColumn(name, (start_col + F.col("__offset") + F.col("__pos")).cast("bigint")) \
        .drop("__mid", "__part", "__pos", "__offset")


def insert_rows(spark: SparkSession, target_path: str, rows: DataFrame, serial: str,
                defaults: Mapping[str, object]) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``target_path`` and return the appended rows.

    Columns missing from ``rows`` take ``defaults``; the ``serial`` key is
    numbered from the stored maximum + 1. The appended rows are written to a
    staging folder first, so the numbers are fixed once and the same rows are
    appended and returned.
    """
    target = read_if_exists(spark, target_path)
    if target is None:
        raise ValueError(f"no table at {target_path}")
    stored_max = target.agg(F.max(serial)).first()[0] or 0
    filled = rows
    for col, value in defaults.items():
        if col not in rows.columns:
            filled = filled.withColumn(col, F.lit(value))
    numbered = number_rows(filled, stored_max + 1, serial)
    ordered = numbered.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
    staging = f"{target_path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    ordered.write.parquet(staging)
    appended = spark.read.parquet(staging)
    append_rows(appended, target_path)
    return appended
