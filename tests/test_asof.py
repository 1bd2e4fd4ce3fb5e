"""As-of joins against a plain search, with keys that span partitions."""

from __future__ import annotations

import random

import pytest

from stockroom.operators.asof import as_of_join


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_matches_plain_search(spark, partitions):
    rng = random.Random(partitions)
    left = [(rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, *range(60)]), n) for n in range(800)]
    right = [(key, t, None if t % 7 == 0 else t * 10, f"{key}{t}") for key in ("hot", "a", "c") for t in rng.sample(range(60), 9)]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = as_of_join(spark.createDataFrame(left, "k string, t int, n int"),
                       spark.createDataFrame([*right, (None, 1, 1, "x"), ("a", None, 1, "x")], "k string, at int, price int, label string"),
                       ["k"], "t", "at").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before[0])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])

    def expected(k, t) -> tuple:
        earlier = [r for r in right if t is not None and r[0] == k and r[1] <= t]
        return max(earlier, key=lambda r: r[1])[2:] if earlier else (None, None)

    assert sorted(map(tuple, found), key=lambda r: r[2]) == [(k, t, n, *expected(k, t)) for k, t, n in left]


def test_empty_sides(spark):
    left, right = spark.createDataFrame([(1, 5)], "k int, t int"), spark.createDataFrame([(1, 5, 9)], "k int, at int, v int")
    assert as_of_join(left, right.limit(0), ["k"], "t", "at").collect() == [(1, 5, None)]
    assert as_of_join(left.limit(0), right, ["k"], "t", "at").collect() == []

