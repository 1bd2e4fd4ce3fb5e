"""Exact de-duplication by content sort.

The texts are range-partitioned at sampled splitters and sorted, so equal
texts stand next to each other and one comparison with the neighbour finds
every copy. Rows are ranged by text *and* id: a text with very many copies
spans several partitions instead of filling one. The runs that meet at a
partition's edge (two per partition at most) are then joined by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored, text_of

RUN_COLUMNS = ("id long, text_sha256 string, keep_id long, group_size long, first boolean, "
               "part int, run long, edge_text string")


def equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted ``(id, text, text_sha256)`` rows into runs of equal texts.

    A run's first row names the row that stays. Of the partition's first and
    last run the first row also carries the text, as they may go on next door.
    Only the ids and the hash of an unfinished run are held back, not its texts.
    """
    part, run = TaskContext.get().partitionId(), 0
    held: list[pa.Array] = []
    held_text, held_sha = None, None

    def rows(ids, sha, sizes: np.ndarray, first_run: int, edge: str | None) -> pa.RecordBatch:
        begins = np.cumsum(sizes) - sizes
        n = int(sizes.sum())
        first = np.zeros(n, bool)
        first[begins] = True
        return pa.record_batch({
            "id": ids,
            "text_sha256": sha,
            "keep_id": ids.take(pa.array(np.repeat(begins, sizes))),
            "group_size": pa.array(np.repeat(sizes, sizes)),
            "first": pa.array(first),
            "part": pa.array(np.full(n, part, np.int32)),
            "run": pa.array(np.repeat(np.arange(first_run, first_run + len(sizes)), sizes)),
            "edge_text": pa.array([edge] + [None] * (n - 1), pa.string()),
        })

    def held_rows(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        return rows(ids, pa.array([held_sha] * len(ids), pa.string()), np.array([len(ids)]), run,
                    held_text if edge else None)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, text, sha = (batch.column(c) for c in ("id", "text", "text_sha256"))
        n = batch.num_rows
        new = np.ones(n, bool)
        new[0] = held_text is None or text[0].as_py() != held_text
        if n > 1:
            new[1:] = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        begin = int(starts[0]) if len(starts) else n
        if begin:
            held.append(ids.slice(0, begin))
        if not len(starts):
            continue
        if held:
            yield held_rows(edge=run == 0)
            run += 1
        last = int(starts[-1])
        if last > begin:
            sizes = np.diff(starts)
            yield rows(ids.slice(begin, last - begin), sha.slice(begin, last - begin), sizes, run,
                       text[begin].as_py() if run == 0 else None)
            run += len(sizes)
        held, held_text, held_sha = [ids.slice(last)], text[last].as_py(), sha[last].as_py()
    if held:
        yield held_rows(edge=True)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group equal texts and say which row of each group stays.

    ``keep`` is ``smallest`` or ``largest`` (id). Returns one row per input
    row: ``id, keep_id, group_size, kept, text_sha256``. A NULL text counts as
    empty. A NULL id never stays where the group has another; of rows that
    repeat both id and text one stays. No input, no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    smallest = keep == "smallest"
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    # Splitters are gathered on the driver, so they hold the beginning and a hash of a text instead of all of it.
    lead = [F.substring("text", 1, 32), F.xxhash64("text")]
    last = F.col("id").asc_nulls_last() if smallest else F.col("id").desc_nulls_last()
    runs = stored(
        rows.repartitionByRange(*lead, last).sortWithinPartitions(*lead, "text", last)
        .select("id", "text", F.sha2("text", 256).alias("text_sha256"))
        .mapInArrow(equal_runs, RUN_COLUMNS), "exact-runs")
    best = F.min if smallest else F.max
    # At most two runs per partition have an edge text, so this table is small at any scale.
    seams = (runs.where("edge_text IS NOT NULL").groupBy("edge_text")
             .agg(best("keep_id").alias("seam_keep"), F.sum("group_size").alias("seam_size"),
                  F.min("part").alias("seam_part"), F.collect_list(F.struct("part", "run")).alias("runs"))
             .where(F.size("runs") > 1)
             .select("seam_keep", "seam_size", "seam_part", F.inline("runs")))
    return (runs.join(F.broadcast(seams), ["part", "run"], "left")
            .select("id", F.coalesce("seam_keep", "keep_id").alias("keep_id"),
                    F.coalesce("seam_size", "group_size").alias("group_size"),
                    (F.col("first") & (F.coalesce("seam_part", "part") == F.col("part"))).alias("kept"),
                    "text_sha256"))
