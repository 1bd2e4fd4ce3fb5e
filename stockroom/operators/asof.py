"""As-of join: for each row, the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from stockroom.session import work_dir


def _carry(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Give each left row of a sorted partition the last right row of its key.

    Rows of the partition's first key that come before its first right row are
    ``open``: theirs may lie in an earlier partition. For later partitions, an
    ``edge`` row at the end holds the last right row of the last key.
    """
    part = TaskContext.get().partitionId()
    tail: pa.Table | None = None
    in_first_key = True

    def rows(table: pa.Table, right: pa.ChunkedArray, open_: np.ndarray, edge: bool) -> Iterator[pa.RecordBatch]:
        found = table.select([*keys, "left"]).append_column("right", right)
        found = found.append_column("part", pa.array(np.full(len(table), part, np.int32)))
        yield from found.append_column("open", pa.array(open_)).append_column("edge", pa.array(np.full(len(table), edge))).to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        begin = 0 if tail is None else 1
        if tail is not None:
            table = pa.concat_tables([tail, table]).combine_chunks()
        n = table.num_rows
        places = np.arange(n)
        new_key = places == 0
        for key in keys:
            column = table.column(key)
            new_key[1:] |= ~pc.fill_null(pc.equal(column.slice(1), column.slice(0, n - 1)), False).to_numpy()
        start = np.maximum.accumulate(np.where(new_key, places, 0))
        is_right = table.column("left").is_null().to_numpy()
        source = np.maximum.accumulate(np.where(is_right, places, -1))
        found = source >= start
        left = np.flatnonzero(~is_right[begin:]) + begin
        matches = table.column("right").take(pa.array(np.where(found, source, 0)[left], mask=~found[left]))
        yield from rows(table.take(left), matches, (~found & (start == 0))[left] & in_first_key, False)
        in_first_key &= bool(start[-1] == 0)
        tail = table.slice(int(source[-1]) if found[-1] else n - 1, 1)
    if tail is not None and tail.column("left").is_null()[0].as_py():
        yield from rows(tail, tail.column("right"), np.array([False]), True)


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str) -> DataFrame:
    """``left`` with the other columns of the latest ``right`` row of the same keys at or before ``left_time``.

    Both sides are sorted together by key and time, so the last right row seen
    is the one wanted: no row meets more than one partner, and a key with very many
    rows spans several partitions. What a partition needs from the ones before it
    is one row each. Left rows without a match, key or time are kept, with NULLs.
    Of right rows with equal key and time any one counts.
    """
    spark = left.sparkSession
    values = [c for c in right.columns if c not in (*keys, right_time)]
    key_types = [left.schema[k] for k in keys]
    left_row = F.struct(*[F.col(c) for c in left.columns])
    right_row = F.struct(*[F.col(c) for c in values])
    l_rows = left.select(*keys, F.col(left_time).alias("time"), F.lit(1).alias("later"), left_row.alias("left"))
    r_rows = (right.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, right_time)))
              .select(*[F.col(f.name).cast(f.dataType) for f in key_types], F.col(right_time).alias("time"), F.lit(0).alias("later"),
                      right_row.alias("right")))
    order = [*keys, "time", "later"]
    merged = (l_rows.unionByName(r_rows, allowMissingColumns=True)
              .repartitionByRange(*order, F.xxhash64("left")).sortWithinPartitions(*order).select(*keys, "left", "right"))
    schema = StructType([*merged.schema.fields, StructField("part", IntegerType()), StructField("open", BooleanType()),
                         StructField("edge", BooleanType())])
    path = work_dir(spark, "as-of")
    merged.mapInArrow(partial(_carry, keys=list(keys)), schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    following = F.lead("part").over(Window.partitionBy(*keys).orderBy("part"))
    edges = found.where("edge").select(*[F.col(k).alias(f"edge_{k}") for k in keys], F.col("right").alias("carried"),
                                       F.col("part").alias("since"), following.alias("until"))
    applies = F.col("open") & (F.col("part") > F.col("since")) & (F.col("until").isNull() | (F.col("part") <= F.col("until")))
    for k in keys:
        applies &= F.col(k) == F.col(f"edge_{k}")
    matched = found.where("NOT edge").join(F.broadcast(edges), applies, "left")  # one edge per partition at most
    row = F.when(F.col("open"), F.col("carried")).otherwise(F.col("right"))
    return matched.select("left.*", row.alias("match")).select(*left.columns, *[F.col("match")[v].alias(v) for v in values])
