"""Dimension tables that keep every version of a row, built from change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.operators.cdc import change_events
from stockroom.plans.cdc import CDC_DECODE_CUSTOMERS_SQL, CUSTOMERS, FILES_PER_TRIGGER
from stockroom.sources.files import as_schema
from stockroom.sources.storage import extend_version, folders_of, is_committed, read_folders
from stockroom.streaming import sinks
from stockroom.streaming.topics import file_topic_stream, topic_messages

ATTRIBUTES = ["customer_fname", "customer_lname", "customer_gender", "customer_phone"]


def customer_versions(events: DataFrame) -> DataFrame:
    """All versions of the customers in ``events (customer_id, partition, offset, ts_ms, after)``.

    ``after`` is the row after the event, NULL for a delete. An event that
    leaves the row as it was changes nothing; any other ends the version in
    force, and starts the next one unless it is a delete.
    """
    in_order = Window.partitionBy("customer_id").orderBy("partition", "offset")
    changes = (events.withColumn("earlier", F.lag("after").over(in_order))
               .where(~F.col("after").eqNullSafe(F.col("earlier"))))
    return (changes.withColumn("valid_to", F.timestamp_millis(F.lead("ts_ms").over(in_order)))
            .where(F.col("after").isNotNull())
            .select("customer_id", F.row_number().over(in_order).alias("version"),
                    *[F.col("after")[c].alias(c) for c in ATTRIBUTES],
                    F.timestamp_millis("ts_ms").alias("valid_from"), "valid_to"))


def _newest(versions: DataFrame) -> DataFrame:
    """Of each customer the versions written last."""
    last = versions.groupBy("customer_id").agg(F.max("batch").alias("batch"))
    return versions.join(last, ["customer_id", "batch"]).select(*versions.columns)


def _once(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["partition", "offset"])


def customer_dimension_history(spark: SparkSession, topic_path: str, root: str,
                               files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Every version of each customer with the time in which it held; ``valid_to`` is NULL while it does.

    Each micro-batch adds its events to a log and then writes the versions of
    the customers it touches from all their events: versions that ended are
    closed and new ones appended, in whatever order and batches events arrive.
    """
    events_path, dimension = f"{root}/customer_events", f"{root}/customer_history"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, dimension, batch_id):
            return
        events = (change_events(topic_messages(batch, CUSTOMERS.topic), as_schema(CUSTOMERS.row_schema), CUSTOMERS.keys)
                  .where("after IS NOT NULL OR op = 'd'").select("customer_id", "partition", "offset", "ts_ms", "after"))
        extend_version(events, events_path, batch_id, _once)
        log = _once(read_folders(spark, folders_of(spark, events_path, batch_id)))
        touched = customer_versions(log.join(events.select("customer_id").distinct(), "customer_id", "left_semi"))
        extend_version(touched.withColumn("batch", F.lit(batch_id).cast("long")), dimension, batch_id, _newest)

    query = (file_topic_stream(spark, topic_path, files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_checkpoints/customer_history").trigger(availableNow=True).start())
    sinks.run_until_caught_up(query)
    return _newest(read_folders(spark, folders_of(spark, dimension))).drop("batch")


CUSTOMER_DIMENSION_HISTORY_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN op <> 'd' THEN [customer_fname, customer_lname, customer_gender, customer_phone] END AS state
  FROM ({CDC_DECODE_CUSTOMERS_SQL})),
c AS (
  SELECT * FROM e
  QUALIFY state IS DISTINCT FROM LAG(state) OVER (PARTITION BY customer_id ORDER BY partition, "offset")),
v AS (
  SELECT *, LEAD(ts_ms) OVER (PARTITION BY customer_id ORDER BY partition, "offset") AS ended FROM c)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY partition, "offset") AS INTEGER) AS version,
       customer_fname, customer_lname, customer_gender, customer_phone,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(ended * 1000) AS valid_to
FROM v WHERE state IS NOT NULL
"""
