"""Relational, quality and layout operators on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.operators import layout as lay
from stockroom.operators import quality as q
from stockroom.operators import relational as rel
from stockroom.sources.inserts import number_rows


def test_pick_per_key_hot_key_and_ties(spark):
    rows = [("hot", i % 7, f"v{i}") for i in range(5000)] + [("cold", 3, "b"), ("cold", 3, "a"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(5)
    first = {r["k"]: (r["o"], r["v"]) for r in rel.pick_per_key(df, ["k"], [F.col("o")]).collect()}
    assert first["hot"] == (0, "v0") and first["cold"] == (3, "a") and first[None] == (1, "n")
    last = {r["k"]: (r["o"], r["v"]) for r in rel.pick_per_key(df, ["k"], [F.col("o")], latest=True).collect()}
    assert last["hot"] == (6, "v993")


def test_share_of_total_and_zero_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", None)], "k string, v int")
    got = {r["k"]: r["pct"] for r in rel.share_of_total(df, "v").collect()}
    assert got == {"a": 25.0, "b": 75.0, "c": None}
    zero = spark.createDataFrame([("a", 0)], "k string, v int")
    assert rel.share_of_total(zero, "v").first()["pct"] is None


def test_correlation_constant_and_short_input(spark):
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 1.0)], "x double, y double")
    assert tuple(rel.correlation(const, "x", "y").first()) == (2, None)
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    r = rel.correlation(line, "x", "y").first()
    assert r["n_pairs"] == 3 and 0.99 < r["pearson_r"] <= 1.0


def test_outer_reduced_equals_right_join(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")], "k int, f string")
    dim = spark.createDataFrame([(1, "x"), (3, "y"), (1, "x")], "k int, d string")
    got = sorted(map(tuple, rel.join_outer_reduced(fact, dim, "k").select("k", "d", "f").collect()), key=repr)
    want = sorted(map(tuple, fact.join(dim, "k", "right").select("k", "d", "f").collect()), key=repr)
    assert got == want


def test_number_rows_is_one_consecutive_block(spark):
    df = spark.range(0, 1000, numPartitions=7).filter(F.col("id") % 3 != 0)
    ids = sorted(r[0] for r in number_rows(df, 101, "n").select("n").collect())
    assert ids == list(range(101, 101 + len(ids)))


def test_number_rows_keeps_every_row_of_a_shuffled_input(spark):
    df = spark.range(400_000).withColumn("k", F.col("id") % 3).repartition("k")
    row = number_rows(df, 1, "n").agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(row) == (1, 400_000, 400_000)


def test_uniqueness_of_repeated_ids_is_zero(spark):
    twice = spark.createDataFrame([(1,), (1,), (2,), (2,)], "id long")
    assert q.uniqueness(["id"]).frame(twice).first()[0] == 0


def test_quality_checks_pass_and_fail(spark):
    good = spark.createDataFrame([(1, 5, "male"), (2, 7, None)], "id long, age int, sex string")
    bad = spark.createDataFrame([(1, -5, "F"), (1, 170, "male"), (None, None, "female")],
                                "id long, age int, sex string")
    checks = [q.Check("c", "Warning", [q.check_max("age", lambda v: v <= 100), q.check_non_negative("age"),
                                        q.check_contained_in("sex", ["male", "female"])]),
              q.Check("d", "Error", [q.check_unique("id"), q.check_size(lambda v: v >= 2)])]
    ok = {r["constraint"]: r["constraint_status"] for r in q.dq_verify(good, checks).collect()}
    assert set(ok.values()) == {"Success"}
    res = q.dq_verify(bad, checks).collect()
    status = {r["constraint"]: r["constraint_status"] for r in res}
    assert status["max age"] == "Failure" and status["age non-negative"] == "Failure"
    assert status["sex contained in"] == "Failure" and status["id unique"] == "Failure"
    assert {r["check"]: r["check_status"] for r in res} == {"c": "Warning", "d": "Error"}


def test_metrics_on_empty_input_are_null_and_fail(spark):
    empty = spark.createDataFrame([], "id long, age int")
    metrics = {r["name"]: r["value"] for r in q.dq_analyze(empty, [q.size(), q.completeness("age")]).collect()}
    assert metrics == {"Size": 0.0, "Completeness": None}
    res = q.dq_verify(empty, [q.Check("c", "Error", [q.check_complete("age")])]).first()
    assert res["constraint_status"] == "Failure" and res["check_status"] == "Error"


def test_primary_and_foreign_keys(spark):
    child = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 5), (7, 2)], "a long, b long")
    pk = {(r["a"], r["b"]): r["n_rows"] for r in q.check_primary_key(child, ["a", "b"]).collect()}
    assert pk == {(1, 1): 2, (2, None): 1, (None, 5): 1}
    parent = spark.createDataFrame([(1,), (2,)], "a long")
    fk = {r["key_value"]: r["n_rows"] for r in q.check_foreign_key(child, "a", parent, "a").collect()}
    assert fk == {7: 1}


def test_skew_summary_ignores_empty_segments(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (4,)], "k long")
    r = lay.skew_summary(df, F.pmod("k", F.lit(4))).first()
    assert (r["max_rows"], r["min_rows"]) == (4, 1) and r["skew_pct"] == pytest.approx(75.0)


def test_date_ranges_touching():
    import datetime as dt
    starts = lay.date_ranges_touching(dt.datetime(2023, 1, 31), dt.datetime(2023, 3, 2),
                                      dt.date(2023, 1, 1), dt.date(2023, 12, 31), 30)
    assert starts == [dt.date(2023, 1, 31)]
    wider = lay.date_ranges_touching(dt.datetime(2023, 1, 30, 12), dt.datetime(2023, 3, 2, 0, 0, 1),
                                     dt.date(2023, 1, 1), dt.date(2023, 12, 31), 30)
    assert wider == [dt.date(2023, 1, 1), dt.date(2023, 1, 31), dt.date(2023, 3, 2)]


def test_dated_snapshot_replaces_one_date_and_keeps_others(spark, scratch):
    import datetime as dt
    from stockroom.operators.materialize import dated_snapshot
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    a = spark.createDataFrame([(1, 10)], "k long, v long")
    b = spark.createDataFrame([(2, 20), (3, 30)], "k long, v long")
    dated_snapshot(a, "mart_test", "snap", f"{scratch}/snap", d1, True)
    dated_snapshot(b, "mart_test", "snap", f"{scratch}/snap", d2, True)
    dated_snapshot(b, "mart_test", "snap", f"{scratch}/snap", d1, True)
    dated_snapshot(a, "mart_test", "snap", f"{scratch}/snap", d1, False)
    got = sorted((r["k"], r["calc_date"]) for r in spark.table("mart_test.snap").collect())
    assert got == [(2, d1), (2, d2), (3, d1), (3, d2)]
    empty = spark.createDataFrame([], "k long, v long")
    assert dated_snapshot(empty, "mart_test", "snap", f"{scratch}/snap", d2, True).count() == 0
    assert spark.table("mart_test.snap").count() == 2


def test_running_total_over_many_ranges(spark):
    from stockroom.operators.ranking import running_total

    values = [(n, (n * 37) % 101 - 20) for n in range(500)]
    got = running_total(spark.createDataFrame(values, "id int, v bigint"), [F.col("v").desc(), F.col("id")], "v").collect()
    want, running = [], 0
    for place, (i, v) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), 1):
        running += v
        want.append((i, v, place, running, sum(v for _, v in values)))
    assert sorted(map(tuple, got), key=lambda r: r[2]) == want
