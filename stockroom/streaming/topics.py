"""Message topics as Spark sources and sinks.

A topic record has the broker's layout: ``key`` and ``value`` bytes, the
``topic`` name, ``partition``, ``offset``, ``timestamp`` and
``timestampType``; ``(topic, partition, offset)`` names a record.

Two transports share that layout:

- a broker topic, read with the ``kafka`` source (needs the Kafka connector
  package) with ``maxOffsetsPerTrigger`` as the intake cap;
- a *file topic*: a folder of Parquet files in the same layout, each holding
  at most a fixed number of records. A stream reads it one file per trigger,
  which caps the records per micro-batch the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stockroom.session import DEFAULT_CONF
from stockroom.sources.storage import folders_of, is_committed, read_folders, write_version

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])
RECORD_ID = ["topic", "partition", "offset"]
RECORDS_PER_FILE = 1000


def as_records(df: DataFrame) -> DataFrame:
    """Select the record columns in their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


def publish_file_topic(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE,
                       mode: str = "append") -> None:
    """Append records to a file topic, at most ``records_per_file`` per file, in offset order per file.

    Records are dealt out by ranges of offsets, so one busy partition is written by several tasks.
    """
    ordered = as_records(records).repartitionByRange(*RECORD_ID).sortWithinPartitions(*RECORD_ID)
    ordered.write.mode(mode).option("maxRecordsPerFile", records_per_file).parquet(path)


def publish_file_topics(records: DataFrame, root: str, topics: list[str],
                        records_per_file: int = RECORDS_PER_FILE) -> dict[str, str]:
    """Publish each named topic of ``records`` into its own file topic ``<root>/<topic>``.

    Like a broker's per-topic logs, a consumer of one topic then reads only
    that topic's files. Returns the folder of each topic.
    """
    paths = {}
    for topic in topics:
        paths[topic] = f"{root.rstrip('/')}/{topic}"
        publish_file_topic(records.filter(F.col("topic") == F.lit(topic)), paths[topic], records_per_file)
    return paths


def file_topic_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream a file topic from its earliest file, ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def new_file_topic_stream(spark: SparkSession, path: str, start_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream what is published to a file topic after the first start.

    The first call notes the files that are there in ``start_path``; they are
    skipped then and by every later call, so what arrives while the stream is
    down still counts. A broker topic does the same with ``starting="latest"``.
    """
    if not is_committed(spark, start_path, 0):
        present = spark.read.schema(RECORD_SCHEMA).parquet(path).select(F.col("_metadata.file_path").alias("file"))
        write_version(present.distinct(), start_path, 0)
    skipped = read_folders(spark, folders_of(spark, start_path, 0))
    stream = file_topic_stream(spark, path, files_per_trigger).select("*", F.col("_metadata.file_path").alias("file"))
    return stream.join(skipped, "file", "left_anti").drop("file")


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 max_offsets_per_trigger: int = RECORDS_PER_FILE) -> DataFrame:
    """Subscribe to a broker topic with a cap on records per micro-batch (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("maxOffsetsPerTrigger", max_offsets_per_trigger).load())


#: Offsets whose records share one bitmap in the state store; a micro-batch writes 4 KB for each block it touches.
OFFSETS_PER_BLOCK = 32768


class SeenOffsets(StatefulProcessor):
    """Let the first record of each offset pass; remembers a block of offsets as one bit each."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: object) -> Iterator[pd.DataFrame]:
        stored = self._seen.get()
        seen = (np.zeros(OFFSETS_PER_BLOCK, np.uint8) if stored is None
                else np.unpackbits(np.frombuffer(bytes(stored[0]), np.uint8)))
        for records in rows:
            place = records["offset"] % OFFSETS_PER_BLOCK
            new = (seen[place] == 0) & ~place.duplicated().to_numpy()
            seen[place] = 1
            yield records[new]
        self._seen.update((np.packbits(seen).tobytes(),))

    def close(self) -> None:
        pass


def once_per_record(stream: DataFrame) -> DataFrame:
    """Drop repeated copies of a record (same topic, partition and offset).

    There is no watermark: one would discard every record of a partition
    that lags behind the others, not only copies. Offsets are dense, so the
    state store keeps a bit for each instead of its id. State of this kind
    needs the RocksDB store, which the session is set to if it has another.
    """
    settings = stream.sparkSession.conf
    if "RocksDB" not in settings.get(STATE_STORE):
        settings.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    # As a number, a point in time passes through pandas unchanged whatever the session's time zone.
    rows = stream.withColumns({"timestamp": F.unix_micros("timestamp"), "block": F.floor(F.col("offset") / OFFSETS_PER_BLOCK)})
    first = rows.groupBy("topic", "partition", "block").transformWithStateInPandas(SeenOffsets(), rows.schema, "Append", "None")
    return first.withColumn("timestamp", F.timestamp_micros("timestamp")).select(*stream.columns)


def topic_messages(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == F.lit(topic))
