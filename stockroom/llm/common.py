"""What the corpus operators share: stored intermediates and Arrow batch handling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives a lost executor without repeating
    the work so far, and several readers see the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text as a string, NULL as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
              max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes`` (at least one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        piece = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``keys`` so that no group is cut in two."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        changed = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            if rest:
                changed[0] |= values[0] != rest[-1].column(key)[-1].as_py()
        starts = np.flatnonzero(changed)
        if not len(starts):
            rest.append(table)
            continue
        last = int(starts[-1])
        done = pa.concat_tables([*rest, table.slice(0, last)])
        if done.num_rows:
            yield done
        rest = [table.slice(last)]
    if rest:
        yield pa.concat_tables(rest)
