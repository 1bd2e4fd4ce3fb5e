"""Table layout and its diagnostics, on Spark's own writers.

- Hash distribution is Spark bucketing: rows with the same key land in the
  same bucket file, so joins and aggregates on that key need no shuffle.
- Range partitioning adds a partition column holding the first value of the
  row's range (NULL for the default partition) and writes one directory per
  range. Reads that filter on the value also filter on the partition column,
  so only directories that can hold matching rows are listed.
- Skew and size reports are small aggregates over segment numbers or file
  metadata; file sizes come from the ``_metadata`` column, never from
  reading file contents.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.sizes import size_pretty
from stockroom.operators.ranking import running_total

PART_START = "part_start"


# --- hash distribution ------------------------------------------------------------------

def distribute_by(df: DataFrame, table: str, path: str, keys: Sequence[str], n: int,
                  codec: str = "zstd") -> DataFrame:
    """Store ``df`` as a Parquet table hash-bucketed on ``keys`` into ``n`` buckets.

    The table is registered in the catalog under ``table`` with its files at
    ``path``; the bucketed table is returned, read back through the catalog so
    that later joins on the key can use the bucketing.
    """
    keys = list(keys)
    (df.repartition(n, *keys)
       .write.format("parquet").option("compression", codec)
       .option("path", path).bucketBy(n, *keys).sortBy(*keys).saveAsTable(table))
    return df.sparkSession.table(table)


# --- range partitioning ------------------------------------------------------------------

def date_range_start(col: str | Column, start: datetime.date, end: datetime.date, days: int) -> Column:
    """First day of the ``days``-wide range holding the date; NULL outside [start, end] or for NULL."""
    c = F.to_date(F.col(col) if isinstance(col, str) else col)
    offset = F.datediff(c, F.lit(start))
    first = F.date_add(F.lit(start), (F.floor(offset / days) * days).cast("int"))
    inside = (c >= F.lit(start)) & (c <= F.lit(end))
    return F.when(inside, first)


def int_range_start(col: str | Column, start: int, end: int, step: int) -> Column:
    """Lower bound of the ``step``-wide range holding the value in [start, end); NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    first = F.lit(start) + (c - F.lit(start) - F.pmod(c - F.lit(start), F.lit(step)))
    return F.when((c >= start) & (c < end), first.cast("int"))


def range_partition(df: DataFrame, path: str, part_start: Column, codec: str = "zstd") -> DataFrame:
    """Write ``df`` with one directory per range (``part_start=...``) and read it back.

    Rows of one range are brought together before the write, so each range
    directory gets few, large files; a range with very many rows is split.
    """
    staged = df.withColumn(PART_START, part_start)
    (staged.hint("rebalance", PART_START).write.option("compression", codec)
     .partitionBy(PART_START).parquet(path))
    return df.sparkSession.read.schema(staged.schema).parquet(path)


def partition_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(PART_START).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def date_ranges_touching(lo: datetime.datetime, hi: datetime.datetime, start: datetime.date,
                         end: datetime.date, days: int) -> list[datetime.date]:
    """First days of the ranges that can hold a value in [lo, hi)."""
    out = []
    first = start
    while first <= end:
        last = first + datetime.timedelta(days=days)  # exclusive
        if datetime.datetime.combine(first, datetime.time()) < hi and \
                lo < datetime.datetime.combine(last, datetime.time()):
            out.append(first)
        first = last
    return out


def range_scan(spark: SparkSession, path: str, value_col: str, lo, hi,
               candidate_starts: Sequence, schema=None) -> DataFrame:
    """Rows with ``lo <= value < hi`` from a range-partitioned table.

    The partition filter lists the ranges that can hold such values plus the
    default partition, so other directories are never opened; the value
    filter then trims rows inside the boundary ranges.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    part = F.col(PART_START).isin(list(candidate_starts)) | F.col(PART_START).isNull()
    value = (F.col(value_col) >= F.lit(lo)) & (F.col(value_col) < F.lit(hi))
    return df.filter(part).filter(value).drop(PART_START)


# --- two keys at once ------------------------------------------------------------------------

def two_key_layout(df: DataFrame, path: str, first: Column, second: Column, files: int) -> DataFrame:
    """Write ``df`` to ``files`` files of about equal size, each with a short span of both keys, and read it back.

    The rows are cut into about sqrt(files) slices along the first key and each
    slice into as many files along the second. A filter on either key then needs
    little more than its share of the files; the others are skipped by their
    column statistics. Cuts go by row counts, so a value with very many rows is
    spread over several files. Where a value is cut, rows are dealt out by a hash of the row: equal rows stay together.
    """
    slices = max(1, round(math.sqrt(files)))

    def within(seed: int) -> Column:
        """A place in [0, 1) that a row always gets again."""
        return F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)

    def place(seed: int) -> Column:
        """Where the row lies among all rows, from 0 to 1, given the rows up to its value."""
        return (F.col("up_to") - F.col("n") * within(seed)) / F.col("n_all")

    keyed = df.select("*", F.struct(first.alias("value")).alias("__first"), F.struct(second.alias("value")).alias("__second"))
    values = running_total(keyed.groupBy("__first").agg(F.count("*").alias("n")), [F.col("__first")], "n").select(
        "__first", "n", F.col("running").alias("up_to"), F.col("total").alias("n_all"))
    nearest = F.least(F.floor(place(1) * files), F.lit(files - 1))
    sliced = (keyed.join(values, "__first").withColumn("__slice", F.floor(((nearest + 1) * slices - 1) / files))
              .drop("n", "up_to", "n_all"))
    in_slice = Window.partitionBy("__slice")
    cells = (sliced.groupBy("__slice", "__second").agg(F.count("*").alias("n"))
             .select("*", F.sum("n").over(in_slice.orderBy("__second")).alias("up_to"), F.sum("n").over(in_slice).alias("n_all")))
    begin, end = F.floor(F.col("__slice") * files / slices), F.floor((F.col("__slice") + 1) * files / slices)
    file = F.least(begin + F.floor(place(2) * (end - begin)), end - 1).cast("int")
    (sliced.join(cells, ["__slice", "__second"]).withColumn("__file", file)
     .repartitionById(files, "__file").select(*df.columns).write.parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_needed(stored: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Per key and value its rows, and the files whose span of that key includes it.

    There is one span per file, few enough to send everywhere.
    """
    reports = []
    for name, key in keys.items():
        rows = stored.select(key.alias("value"), F.col("_metadata.file_path").alias("file"))
        spans = rows.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        counts = rows.where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n_rows"))
        reports.append(counts.join(F.broadcast(spans), F.col("value").between(F.col("low"), F.col("high")))
                       .groupBy("value", "n_rows").agg(F.count("*").cast("int").alias("files_needed"))
                       .select(F.lit(name).alias("filter_column"), F.col("value").cast("string").alias("filter_value"),
                               "n_rows", "files_needed"))
    return reduce(DataFrame.unionByName, reports)


# --- skew --------------------------------------------------------------------------------

def segment_counts(df: DataFrame, segment: Column) -> DataFrame:
    return df.groupBy(segment.cast("int").alias("segment")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def skew_summary(df: DataFrame, segment: Column) -> DataFrame:
    """Largest and smallest non-empty segment and ``(max - min) * 100 / max``."""
    counts = segment_counts(df, segment)
    agg = counts.agg(F.max("n_rows").alias("max_rows"), F.min("n_rows").alias("min_rows"))
    skew = F.try_divide((F.col("max_rows") - F.col("min_rows")).cast("double") * 100.0,
                        F.col("max_rows").cast("double"))
    return agg.select("max_rows", "min_rows", skew.alias("skew_pct"))


def skew_profile(df: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Rows and percentage of all rows per non-empty segment, for each named segmenting."""
    total = df.agg(F.count(F.lit(1))).scalar()
    parts = []
    for name, seg in segments.items():
        counts = segment_counts(df, seg)
        parts.append(counts.select(F.lit(name).alias("key_name"), "segment", "n_rows",
                                   F.try_divide(F.col("n_rows").cast("double") * 100.0,
                                                total.cast("double")).alias("pct")))
    return reduce(DataFrame.unionByName, parts)


# --- sizes and catalog ---------------------------------------------------------------------

def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Files, rows and bytes per table and partition directory, from file metadata.

    Each file's size is counted once: rows are first grouped per file (path
    and size), then files are grouped per partition directory.
    """
    parts = []
    for name, df in tables.items():
        per_file = df.select(F.col("_metadata.file_path").alias("file_path"),
                             F.col("_metadata.file_size").alias("file_size")) \
            .groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
        partition = F.regexp_extract("file_path", r"^(.*)/[^/]+$", 1)
        per_part = per_file.groupBy(partition.alias("partition")).agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("file_size").cast("bigint").alias("bytes"))
        parts.append(per_part.select(F.lit(name).alias("table_name"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("size_pretty", size_pretty("bytes"))


def column_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns in order with their Spark type and the longest string value seen.

    Names and types come from each schema; the longest lengths come from one
    aggregate pass per table.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.max(F.length(F.col(f.name))).cast("int").alias(f"len{i}")
                if f.dataType.simpleString() == "string" else F.lit(None).cast("int").alias(f"len{i}")
                for i, f in enumerate(fields)]
        row = df.agg(*aggs)
        structs = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("ordinal"),
                            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"len{i}").alias("max_length"))
                   for i, f in enumerate(fields)]
        parts.append(row.select(F.inline(F.array(*structs))))
    return reduce(DataFrame.unionByName, parts)


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Files and bytes of the data files under ``path`` (names starting with '_' or '.' excluded).

    Lists file metadata only; the ``content`` column is never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
        .select("path", "length")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    data = files.filter(~name.startswith("_") & ~name.startswith("."))
    return data.agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                    F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
