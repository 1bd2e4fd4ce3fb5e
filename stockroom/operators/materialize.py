"""Materializations of a model (a function from DataFrames to a DataFrame):
full tables, views, incremental tables, dated snapshots and split writes.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom.operators.relational import pick_per_key
from stockroom.sources.storage import append_rows, read_if_exists


def schema_name(custom: str | None, default: str) -> str:
    """The database a model lands in: a custom name (trimmed) replaces the default one."""
    return custom.strip() if custom and custom.strip() else default


def materialize_table(df: DataFrame, name: str, path: str, database: str | None = None,
                      default_database: str = "default") -> DataFrame:
    """Full rebuild of a catalog table, creating its database first when missing.

    Every rebuild is written to a fresh folder under ``path``; the table is
    then pointed at it (an external table, so re-pointing removes no data).
    Readers see the old build until the new one is complete.
    """
    spark = df.sparkSession
    db = schema_name(database, default_database)
    full = f"`{db}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    build = f"{path.rstrip('/')}/build={uuid.uuid4().hex[:12]}"
    df.write.parquet(build)
    return point_table(spark, db, name, build, df.schema)


def point_table(spark: SparkSession, database: str, name: str, folder: str, schema: StructType,
                source: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Make an external table hold what ``folder`` does, and return it.

    An existing table stays in place and only changes its folder, so readers
    find it at any time; one with other columns is created anew.
    """
    full = f"`{database}`.`{name}`"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL":
        raise ValueError(f"{database}.{name} is a managed table; rebuilds only re-point external tables")
    if exists and spark.table(full).dtypes == [(f.name, f.dataType.simpleString()) for f in schema.fields]:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
        return spark.table(full)
    if exists:
        spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    settings = ", ".join(f"'{key}' '{value}'" for key, value in (options or {}).items())
    spark.sql(f"CREATE TABLE {full} ({columns}) USING {source} {f'OPTIONS ({settings})' if settings else ''} LOCATION '{folder}'")
    return spark.table(full)


def materialize_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """A named, unstored model that other models read by name.

    The session keeps the query's text, so each read sees the tables as they are then.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table(name)


def materialize_incremental(df: DataFrame, path: str, key: str) -> DataFrame:
    """Create the table on the first run; afterwards append only rows with an unseen key.

    Within a batch one row per key is kept (the smallest, so the choice does
    not depend on input order); keys already stored are removed by an
    anti-join. Rerunning a batch therefore appends nothing.
    """
    spark = df.sparkSession
    batch = pick_per_key(df, [key], [F.struct(*[F.col(c) for c in df.columns if c != key])]) \
        .select(*df.columns)
    existing = read_if_exists(spark, path)
    new = batch if existing is None else batch.join(existing.select(key), key, "left_anti")
    append_rows(new, path)
    return spark.read.parquet(path)


def freshness_gate(df: DataFrame, col: str, calc_date: datetime.date) -> DataFrame:
    """One row ``(calc_date, ready)``: does any row have ``col`` on or after the start of the date?

    The scan stops at the first matching row.
    """
    start = F.lit(datetime.datetime.combine(calc_date, datetime.time())).cast("timestamp_ntz")
    hit = df.select(col).filter(F.col(col) >= start).limit(1)
    return hit.agg((F.count(F.lit(1)) > 0).alias("ready")).select(
        F.lit(calc_date).alias("calc_date"), "ready")


def dated_snapshot(df: DataFrame, database: str, table: str, path: str, calc_date: datetime.date,
                   ready: bool) -> DataFrame | None:
    """Make the ``calc_date`` partition of a mart table hold exactly ``df``; other dates are kept.

    Creates the database and the partitioned table when missing. The rows
    are written to a fresh folder and the partition is then pointed at it,
    so the partition holds exactly ``df`` after the run (also when ``df`` is
    empty), a rerun gives the same table, readers never see a half-written
    date, and no earlier files are removed. Nothing is written when
    ``ready`` is false. Returns the stored partition.
    """
    spark = df.sparkSession
    full = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}, calc_date date) USING parquet "
              f"PARTITIONED BY (calc_date) LOCATION '{path}'")
    if ready:
        day = calc_date.isoformat()
        folder = f"{path.rstrip('/')}/builds/calc_date={day}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        spec = f"PARTITION (calc_date = DATE'{day}')"
        spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {full} {spec} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(full)
    return spark.table(full).filter(F.col("calc_date") == F.lit(calc_date))


def split_write(df: DataFrame, path: str, routes: Mapping[str, Column], route_col: str = "route") -> DataFrame:
    """Write complementary subsets of one computation, each to its own folder, in one pass.

    Each row is tagged with the first route whose predicate is true (rows
    matching none, such as NULLs under ``>``/``<=`` predicates, are left
    out) and the result is written partitioned by the route, so every route
    gets its own folder ``<path>/<route_col>=<name>`` from a single scan of
    the input. Returns the written rows, tagged.
    """
    tag = F.lit(None).cast("string")
    for name, pred in reversed(list(routes.items())):
        tag = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(tag)
    tagged = df.withColumn(route_col, tag).filter(F.col(route_col).isNotNull())
    tagged.write.partitionBy(route_col).parquet(path)
    stored = df.sparkSession.read.schema(tagged.schema).parquet(path)
    return stored.select(route_col, *df.columns)
