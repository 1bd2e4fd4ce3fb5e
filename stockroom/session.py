"""Session construction and the shared working folder.

Jobs that write tables (vault loads, marts, landings, checkpoints) write
under one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``, which every executor can reach. Only when the
session has none (a laptop or a test) does :func:`work_dir` create a local
one and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (record ids for de-duplication, running counts) in RocksDB, off the JVM
    # heap, committing only the changes of each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stockroom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    ``shuffle_partitions`` should be sized so that one shuffle partition
    holds roughly 128-256 MB at the target scale; AQE then coalesces small
    ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random child folder; its parent is the shared root.
        return os.path.dirname(current.rstrip("/"))
    local = tempfile.mkdtemp(prefix="stockroom-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """Folder for the tables of one job under the shared checkpoint root.

    With ``fresh`` (the default) every call gets its own sub-folder, so two
    runs never see each other's output; pass ``fresh=False`` to reuse a
    stable location across runs, as incremental loads do.
    """
    root = _checkpoint_root(spark).rstrip("/")
    path = f"{root}/stockroom/{name}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
