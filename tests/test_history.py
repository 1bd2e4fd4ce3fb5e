"""Customer history: the same versions whatever the order and split of the events.

The customers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from stockroom.plans.history import customer_dimension_history
from stockroom.streaming.topics import RECORD_SCHEMA, publish_file_topic

EVENTS = [("c", "Ann"), ("u", "Ann"), ("u", "Anna"), ("d", None), ("d", None), ("c", "Anna"), ("u", None)]


def _record(offset: int) -> tuple:
    op, name = EVENTS[offset]
    row = {"customer_id": 1, "customer_fname": name}
    payload = {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": 1000 * offset}
    return (None, json.dumps({"payload": payload}).encode(), "shop.public.customers", 0, offset, dt.datetime(2024, 1, 1), 0)


def test_history_does_not_depend_on_batches(spark, scratch):
    expected = [(1, "Ann", 0, 2), (2, "Anna", 2, 3), (3, "Anna", 5, 6), (4, None, 6, None)]
    for name, batches in {"one": [range(7)], "split": [[0, 1, 2], [2, 3, 4], [5, 6], [0, 6]], "late": [[5, 3, 6], [0, 4], [2, 1]]}.items():
        for offsets in batches:
            publish_file_topic(spark.createDataFrame([_record(o) for o in offsets], RECORD_SCHEMA), f"{scratch}/{name}")
            found = customer_dimension_history(spark, f"{scratch}/{name}", f"{scratch}/{name}-out")
        seconds = [(r.version, r.customer_fname, r.valid_from.second, r.valid_to and r.valid_to.second) for r in found.collect()]
        assert sorted(seconds) == expected, name


def test_many_small_batches_are_compacted(spark, scratch):
    for n in range(10):
        publish_file_topic(spark.createDataFrame([_record(n % 7)], RECORD_SCHEMA), f"{scratch}/topic")
    found = customer_dimension_history(spark, f"{scratch}/topic", f"{scratch}/out", files_per_trigger=1)
    assert sorted(r.version for r in found.collect()) == [1, 2, 3, 4]
