"""Restart-safe streaming sinks.

Every query keeps its offsets (and any aggregation state) in a checkpoint
folder, so a stopped query resumes where it stopped. Micro-batch outputs
go to a fresh folder per attempt and are recorded under their batch id in a
commit log; a batch replayed after a failure is skipped when its id is
already committed, so no batch lands twice and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockroom.sources.storage import folders_of, is_committed, read_folders, write_version


def start_stateful(spark: SparkSession, writer: DataStreamWriter, at_most: int | None = None) -> StreamingQuery:
    """Start a stream that keeps state, with one partition of it per core at most, or ``at_most`` in all.

    Every micro-batch opens and commits each partition of the state, however few
    records it holds, so more than the cores can work on only cost time. A stream
    keeps the number that it first started with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), at_most or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available, then surface errors."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def complete_versions(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for complete-mode results: each trigger stores version ``<batch id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not is_committed(batch.sparkSession, root, batch_id):
            write_version(batch, root, batch_id)
    return write


def latest_complete(spark: SparkSession, root: str) -> DataFrame | None:
    return read_folders(spark, folders_of(spark, root))
