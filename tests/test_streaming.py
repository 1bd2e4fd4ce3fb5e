"""Streaming jobs: capped micro-batches, restarts, quarantine and decoders.

The taxi, device and feed messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from stockroom.streaming.topics import RECORD_SCHEMA, publish_file_topic

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _trip(i, payment=1):
    return {"vendor_id": 2, "tpep_pickup_datetime": f"2024-03-0{1 + i % 2}T23:10:21.000Z",
            "tpep_dropoff_datetime": "2024-03-02T00:34:01.000Z", "passenger_count": 1, "trip_distance": 1.0 + i,
            "payment_type": payment, "total_amount": 2.0 * i + 1}


def _records(values, topic="taxi", start=0, key=None):
    return [(key, None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode()), topic, 0,
             start + i, T0 + dt.timedelta(seconds=start + i), 0) for i, v in enumerate(values)]


def test_seen_records_cost_a_bit_each_and_survive_a_restart(spark, scratch):
    """Made-up records: two partitions, one far behind, and every record published again after the restart."""
    from stockroom.streaming.topics import file_topic_stream, once_per_record

    rows = [(None, b"{}", "taxi", p, n, T0, 0) for p, first in ((0, 0), (1, 70_000)) for n in range(first, first + 3000)]
    passed = []

    def run():
        query = (once_per_record(file_topic_stream(spark, f"{scratch}/topic", 64)).writeStream
                 .foreachBatch(lambda batch, _: passed.extend(batch.select("partition", "offset", "timestamp").collect()))
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    for part in (rows[:4000] + rows[:100], rows):
        publish_file_topic(spark.createDataFrame(part, RECORD_SCHEMA), f"{scratch}/topic")
        state = run()
    assert sorted((r.partition, r.offset) for r in passed) == [r[3:5] for r in rows]
    assert {r.timestamp for r in passed} == {T0.replace(tzinfo=None)}
    assert state.numRowsTotal == 2


def test_state_has_no_more_partitions_than_cores(spark, scratch):
    from stockroom.streaming.sinks import run_until_caught_up, start_stateful
    from stockroom.streaming.topics import file_topic_stream, once_per_record

    publish_file_topic(spark.createDataFrame(_records([_trip(0)] * 2), RECORD_SCHEMA), f"{scratch}/topic")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        write = (once_per_record(file_topic_stream(spark, f"{scratch}/topic")).writeStream.format("noop")
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True))
        query = run_until_caught_up(start_stateful(spark, write))
        assert query.lastProgress.stateOperators[0].numShufflePartitions == cores
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
