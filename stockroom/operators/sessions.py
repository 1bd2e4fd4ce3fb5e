"""Sessions of activity: stretches of events without a long silence, in a form that grows batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = ["slot", "first", "last", "events"]


def activity_spans(events: DataFrame, keys: Sequence[str], time: str, gap_seconds: int) -> DataFrame:
    """First and last event and their number, per key and time slot as wide as the gap.

    Events of one slot always belong to one session, so this is all that
    sessions need to know of them. Spans are sums: those of two batches merge
    with :func:`merged_spans`, in any order. A busy key is reduced where its events are read.
    """
    micros = F.unix_micros(time)
    slot = F.floor(micros / F.lit(gap_seconds * 1_000_000)).alias("slot")
    return (events.where(F.col(time).isNotNull()).groupBy(*keys, slot)
            .agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.count("*").alias("events")))


def merged_spans(spans: DataFrame) -> DataFrame:
    """One row per key and slot."""
    keys = [c for c in spans.columns if c not in SPAN]
    return spans.groupBy(*keys, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))


def sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """``session_start``, ``session_end`` and ``events`` of each session; neighbours at most the gap apart share one."""
    keys = [c for c in spans.columns if c not in SPAN]
    in_order = Window.partitionBy(*keys).orderBy("slot")
    silence = F.col("first") - F.lag("last").over(in_order)
    numbered = (merged_spans(spans).withColumn("starts", F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order)))
    return (numbered.groupBy(*keys, "session")
            .agg(F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
                 F.sum("events").alias("events")).drop("session"))
