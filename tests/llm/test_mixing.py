import random

import pytest
from pyspark.sql import functions as F

from stockroom.llm import mixing
from stockroom.llm.mixing import _scaled, mixed_sample, rake, sampling_rate


def test_weights_meet_all_targets(spark):
    rng = random.Random(2)
    cells = [(s, g, t, rng.randrange(10, 1000)) for s in "abcd" for g in ("en", "de") for t in ("x", "y", "z")]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {"source": dict(a=1, b=1, c=1, d=1, absent=4), "lang": dict(en=3, de=1), "topic": dict(x=1, y=2, z=1)}
    targets = {k: spark.createDataFrame([(a, float(b)) for a, b in v.items()], "value string, share double")
               for k, v in shares.items()}
    rows = rake(table, targets, tolerance=1e-5).collect()
    total = sum(r.tokens for r in rows)
    for column, share in shares.items():
        present = {k: v for k, v in share.items() if k != "absent"}
        for value, part in present.items():
            tokens = sum(r.tokens * r.weight for r in rows if r[column] == value)
            assert tokens / total == pytest.approx(part / sum(present.values()), rel=1e-3)


def test_sample_follows_the_weights(spark):
    rows = [(i, "five words are in here", "big" if i % 10 else "small", "en", "clash") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, weight string")
    target = {"source": spark.createDataFrame([("big", 1.0), ("small", 1.0)], "value string, share double")}
    got = mixed_sample(docs, F.lit("all"), share=0.2, targets=target)
    counts = {r.source: r["count"] for r in got.where("sampled").groupBy("source").count().collect()}
    assert counts["small"] == 2000 and abs(counts["big"] - 2000) < 200
    assert got.count() == 20000 and dict(got.dtypes)["weight"] == "double"


def test_rare_cells_are_taken_whole(spark):
    cells = spark.createDataFrame([("a", 900, 0.5), ("b", 90, 4.0), ("c", 10, 19.0)], "topic string, tokens long, weight double")
    rate = sampling_rate(cells, 0.5)
    kept = sum(r.tokens * min(1, r.weight * rate) for r in cells.collect())
    assert kept == pytest.approx(500)


def test_odd_rows(spark, make_docs):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "a", None), (2, "word " * 50000, "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mixed_sample(docs, F.lit("all")).collect()
    assert len(got) == 4 and all(0 <= r.probability <= 1 for r in got)
    assert mixed_sample(make_docs([]), F.lit("all")).count() == 0


def test_sweeps_leave_no_broadcasts_in_the_driver(spark, capsys):
    cells = spark.range(60).selectExpr("id % 3 AS lang", "1D AS lang_share", "id AS tokens", "1D AS weight", "0D AS change")
    _scaled(cells, "lang", 10.0).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_each_step_of_a_sweep_plans_only_its_own_join(spark, monkeypatch, capsys):
    store, joins = mixing.stored, []

    def counted(df, name):
        capsys.readouterr()
        df.explain()
        joins.append(capsys.readouterr().out.count("SortMergeJoin"))
        return store(df, name)

    monkeypatch.setattr(mixing, "stored", counted)
    cells = spark.createDataFrame([("a", "x", 5), ("a", "y", 7), ("b", "x", 1)], "source string, topic string, tokens long")
    rake(cells, {c: mixing.flattened_shares(cells, c, 0.8) for c in ("source", "topic")}, max_sweeps=2, tolerance=0.0)
    assert joins[1:] == [1] * 4
