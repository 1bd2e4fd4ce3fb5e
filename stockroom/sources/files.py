"""File readers and writers: delimited text, XML, Parquet, JSON, Avro,
schema evolution and format footprints.

Readers take explicit schemas wherever the layout is known, so no pass over
the data is spent on inference and a bad line can fail the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, _parse_datatype_string

from stockroom.operators.layout import stored_bytes
from stockroom.session import work_dir


def as_schema(schema: StructType | str) -> StructType:
    return _parse_datatype_string(schema) if isinstance(schema, str) else schema


# --- delimited text -----------------------------------------------------------------------

def csv_typed_load(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Load delimited text into declared types, by position.

    Header names (which may hold spaces) are skipped and the declared column
    names are used instead. An empty field is NULL. Any line that does not
    fit the types fails the whole load: every column is parsed once, into a
    typed table, which is returned.
    """
    rows = (spark.read.schema(as_schema(schema)).option("header", header).option("sep", sep)
            .option("mode", "FAILFAST").option("enforceSchema", True).csv(path))
    typed = work_dir(spark, "typed-load")
    rows.write.parquet(typed)
    return spark.read.schema(rows.schema).parquet(typed)


def tbl_load(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|") -> DataFrame:
    """Load headerless delimited files whose lines end with the separator.

    The empty field after the trailing separator is read into a spare column
    and dropped.
    """
    base = as_schema(schema)
    spare = StructType(base.fields + [StructField("__trailing", _parse_datatype_string("string"), True)])
    return (spark.read.schema(spare).option("header", False).option("sep", sep)
            .option("mode", "FAILFAST").csv(path).drop("__trailing"))


def csv_scan(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Read delimited text as all-string columns, named from the header when there is one."""
    return spark.read.option("header", header).option("sep", sep).option("inferSchema", False).csv(path)


def csv_sink(df: DataFrame, path: str, single_file: bool = False, header: bool = True) -> None:
    """Write a CSV report with header; ``single_file`` gathers it in one file (small reports only)."""
    out = df.repartition(1) if single_file else df
    (out.write.option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def seed_load(spark: SparkSession, path: str, table: str, schema: StructType | str) -> DataFrame:
    """Load a small dictionary CSV with padded fields into a trimmed, typed catalog table.

    Header names and values are trimmed, empty values become NULL and
    columns are cast to the declared types by name.
    """
    raw = (spark.read.option("header", True).option("sep", ",")
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    target = as_schema(schema)
    typed = raw.select(*[F.nullif(F.trim(F.col(f.name)), F.lit("")).cast(f.dataType).alias(f.name)
                         for f in target.fields])
    typed.write.saveAsTable(table)
    return spark.table(table)


# --- XML -------------------------------------------------------------------------------------

def xml_scan(spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None) -> DataFrame:
    """One row per ``row_tag`` element; attributes become ``_name`` columns, children columns.

    Without a schema the column types are inferred from the data. Values keep
    their surrounding spaces.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(as_schema(schema))
    return reader.load(path)


def xml_sink(df: DataFrame, path: str, row_tag: str, root_tag: str) -> None:
    """Write rows as XML elements; ``_name`` columns become attributes and NULL children are omitted."""
    df.write.format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)


# --- Parquet and JSON ----------------------------------------------------------------------

def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    target = as_schema(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def parquet_roundtrip(df: DataFrame, path: str, schema: StructType | str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet under an explicit schema and codec, then scan it back."""
    cast_to_schema(df, schema).write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(as_schema(schema)).parquet(path)


def partitioned_sink(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """One directory per distinct value of ``cols`` (NULL in the default directory).

    Rows of one value are brought together first, so each directory gets few
    files; a value with very many rows is split over several tasks. An empty
    text lands in the default directory too; the files say which rows had one
    (see :func:`partitioned_read`).
    """
    marked = df.withColumns({_was_empty(c): F.col(c).cast("string") == "" for c in cols})
    marked.hint("rebalance", *cols).write.partitionBy(*cols).parquet(path)


def _was_empty(column: str) -> str:
    return f"{column}_was_empty"


def partitioned_read(spark: SparkSession, path: str, schema: StructType, cols: Sequence[str]) -> DataFrame:
    """All rows that :func:`partitioned_sink` has written, as they were."""
    marks = [StructField(_was_empty(c), BooleanType()) for c in cols]
    rows = spark.read.schema(StructType([*schema.fields, *marks])).parquet(path)
    return rows.withColumns({c: F.when(F.col(_was_empty(c)), F.lit("")).otherwise(F.col(c)) for c in cols}).select(*schema.names)


def partitioned_scan(spark: SparkSession, path: str, schema: StructType, predicate) -> DataFrame:
    """Read a partitioned folder, listing only the directories the predicate can match.

    The schema is given so that partition values are read as stored (no type
    inference from directory names).
    """
    return spark.read.schema(schema).parquet(path).filter(predicate)


def json_sink(df: DataFrame, path: str) -> None:
    """Export as JSON Lines: one object per line, NULL fields omitted."""
    df.write.option("ignoreNullFields", True).json(path)


def json_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(as_schema(schema)).option("mode", "FAILFAST").json(path)


# --- Avro --------------------------------------------------------------------------------------

def avro_available(spark: SparkSession, probe_path: str) -> bool:
    """True when the Avro data source is on the classpath.

    Reading a path that does not exist fails either because the path is
    missing (the source exists) or because the source itself is unknown.
    """
    try:
        spark.read.format("avro").load(probe_path)
    except Exception as exc:
        text = str(exc)
        return "DATA_SOURCE_NOT_FOUND" not in text and "Failed to find data source" not in text
    return True


def avro_roundtrip(df: DataFrame, path: str, avro_schema: str) -> DataFrame:
    """Write records under an Avro schema (JSON text) and read them back with the embedded schema."""
    df.write.format("avro").option("avroSchema", avro_schema).save(path)
    return df.sparkSession.read.format("avro").load(path)


# --- schema evolution ----------------------------------------------------------------------------

def read_as_schema(spark: SparkSession, paths: Sequence[str], reader_schema: StructType | str,
                   fmt: str = "parquet") -> DataFrame:
    """Read files written under newer schemas through an older reader schema.

    Fields the reader does not know are not read at all; fields the writer
    lacked come back NULL.
    """
    schema = as_schema(reader_schema)
    frames = [spark.read.schema(schema).format(fmt).load(p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def schema_drift(df: DataFrame, reader_schema: StructType | str) -> DataFrame:
    """Compare a data set's schema with a reader schema, field by field.

    Status is ``same``, ``added`` (only in the data), ``missing`` (only in
    the reader) or ``retyped``; for retyped fields, ``failed_rows`` counts the
    non-NULL values that do not convert to the reader's type. All counts come
    from one aggregate pass.
    """
    reader = as_schema(reader_schema)
    data_types = {f.name: f.dataType for f in df.schema.fields}
    reader_types = {f.name: f.dataType for f in reader.fields}
    names = list(reader_types) + [n for n in data_types if n not in reader_types]
    checks, rows = [], []
    for name in names:
        if name not in data_types:
            rows.append((name, "missing", None))
        elif name not in reader_types:
            rows.append((name, "added", None))
        elif data_types[name] == reader_types[name]:
            rows.append((name, "same", None))
        else:
            c = F.col(name)
            failed = F.count_if(c.isNotNull() & c.try_cast(reader_types[name]).isNull())
            checks.append(failed.cast("bigint").alias(f"f{len(checks)}"))
            rows.append((name, "retyped", f"f{len(checks) - 1}"))
    agg = df.agg(*checks) if checks else df.sparkSession.range(1).drop("id")
    structs = [F.struct(F.lit(n).alias("field"), F.lit(s).alias("status"),
                        (F.col(col) if col else F.lit(0).cast("bigint")).alias("failed_rows"))
               for n, s, col in rows]
    return agg.select(F.inline(F.array(*structs)))


# --- footprints ------------------------------------------------------------------------------------

# Formats and codecs compared by format_footprint: (label, format, codec).
FOOTPRINT_FORMATS = [
    ("csv", "csv", "none"),
    ("json", "json", "none"),
    ("parquet", "parquet", "none"),
    ("parquet", "parquet", "snappy"),
    ("parquet", "parquet", "zstd"),
    ("avro", "avro", "deflate"),
]


def format_footprint(df: DataFrame, root: str, formats: Sequence[tuple[str, str, str]] = FOOTPRINT_FORMATS,
                     ) -> DataFrame:
    """Write one table in several formats and codecs; report files and bytes on disk.

    Formats whose data source is not installed (Avro without its package) are
    skipped. Sizes come from file listings, never from reading the files.
    """
    spark = df.sparkSession
    parts = []
    for label, fmt, codec in formats:
        if fmt == "avro" and not avro_available(spark, f"{root.rstrip('/')}/_absent"):
            continue
        path = f"{root.rstrip('/')}/{label}-{codec}"
        writer = df.write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.option("compression", codec).save(path)
        parts.append(stored_bytes(spark, path).select(F.lit(label).alias("format"), F.lit(codec).alias("codec"),
                                                      "files", "bytes"))
    return reduce(DataFrame.unionByName, parts)
