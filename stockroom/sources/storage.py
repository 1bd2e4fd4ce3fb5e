"""Path-based Parquet tables: read if present, append, and versioned snapshots.

Parquet has no MERGE, and overwriting a path while reading it fails and can
empty the folder. Tables that are rewritten as a whole (upsert targets,
mirrors, complete streaming results) are therefore kept as *versions*: each
attempt at a version is written to a fresh folder ``data/v=<n>/attempt=<id>``
and then recorded in a commit log. A commit ``commits/v=<n>`` lists every
folder that makes up the table at that version, so a writer reads only the
commit before its own, however many there are. Nothing is ever replaced or
removed, so a replayed micro-batch cannot damage what an earlier run wrote.
Insert-only tables (vault hubs, links, satellites) are appended to in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


COMMIT_SCHEMA = "version bigint, attempt string, position int, path string, kind string"


def _commits(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The commit log of the table at ``root``, or only the commits of one version; None where there are none."""
    path = f"{root.rstrip('/')}/commits" + ("" if version is None else f"/v={version}")
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def commit(spark: SparkSession, root: str, version: int, attempt: str,
           folders: Sequence[tuple[str, str]] = ()) -> None:
    """Record that ``attempt`` completed ``version``, which consists of ``folders`` (path, kind).

    Streams commit in every micro-batch; an Arrow table takes Spark half as long to write as a list of rows.
    """
    paths, kinds = zip(*(folders or [(None, None)]))
    n = len(paths)
    rows = pa.table({"version": pa.array([version] * n, pa.int64()), "attempt": [attempt] * n,
                     "position": pa.array(range(n), pa.int32()), "path": pa.array(paths, pa.string()),
                     "kind": pa.array(kinds, pa.string())})
    spark.createDataFrame(rows).coalesce(1).write.parquet(
        f"{root.rstrip('/')}/commits/v={version}/{attempt}")


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    log = _commits(spark, root, version)
    return log is not None and not log.isEmpty()


def committed_attempts(spark: SparkSession, root: str) -> DataFrame | None:
    """One ``attempt`` per committed version.

    If a version was committed twice (a replay that raced its first run), the
    first attempt in name order counts, so every reader picks the same one.
    """
    log = _commits(spark, root)
    return None if log is None else log.groupBy("version").agg(F.min("attempt").alias("attempt")).select("attempt")


def folders_of(spark: SparkSession, root: str, version: int | None = None) -> list[tuple[str, str]]:
    """Folders (path, kind) that make up the table at ``version``, by default the newest; only these reach the driver."""
    if version is None:
        log = _commits(spark, root)
        version = None if log is None else log.agg(F.max("version")).first()[0]
    log = None if version is None else _commits(spark, root, version)
    rows = [] if log is None else log.collect()
    first = min((r["attempt"] for r in rows), default=None)
    return [(r["path"], r["kind"]) for r in sorted(rows, key=lambda r: r["position"])
            if r["attempt"] == first and r["path"] is not None]


def next_version(spark: SparkSession, root: str) -> int:
    """The number for a new version of a table that is rewritten once per run."""
    log = _commits(spark, root)
    newest = None if log is None else log.agg(F.max("version")).first()[0]
    return 0 if newest is None else newest + 1


def new_attempt() -> str:
    """A name for one attempt at writing a version; attempts never share a folder."""
    return f"a{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, version: int, earlier: Sequence[tuple[str, str]] = ()) -> None:
    """Write ``df`` as ``version`` into a fresh folder, then record it in the commit log.

    Without ``earlier`` folders, ``df`` is the whole table; with them it is what
    the version adds. Readers only see committed folders, so an attempt that
    failed half-way is never read.
    """
    attempt = new_attempt()
    path = f"{root.rstrip('/')}/data/v={version}/attempt={attempt}"
    df.write.parquet(path)
    commit(df.sparkSession, root, version, attempt, [*earlier, (path, "delta" if earlier else "snapshot")])


#: A table that grows by what each version adds is written anew once it has so many folders.
FOLDERS_AT_MOST = 8


def extend_version(rows: DataFrame, root: str, version: int, compact: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` to the table of the version before, unless ``version`` is there already.

    Now and then the whole table, as ``compact`` returns it, is written anew in one folder.
    """
    spark = rows.sparkSession
    if is_committed(spark, root, version):
        return
    earlier = folders_of(spark, root, version - 1)
    if len(earlier) < FOLDERS_AT_MOST:
        write_version(rows, root, version, earlier)
    else:
        write_version(compact(read_folders(spark, earlier).unionByName(rows)), root, version)


def read_folders(spark: SparkSession, folders: Sequence[tuple[str, str]]) -> DataFrame | None:
    """The rows of all ``folders``; columns that only some have (a table that gained columns) are NULL in the others."""
    frames = [spark.read.parquet(path) for path, _ in folders]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames) if frames else None
