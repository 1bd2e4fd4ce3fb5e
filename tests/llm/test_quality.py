import os

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm.jobs import document_quality
from stockroom.llm.quality import FEATURES, fit_quality, fit_trees, quality_scores, statistics


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = document_quality(spark, data_dir)
    assert scored.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    assert len(rows) > 40 and right > 0.95


def test_trees_learn_a_rule_of_two_columns():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    score = fit_trees(x[:2000], y[:2000]).score(x[2000:])
    assert ((score > 0.5) == y[2000:]).mean() > 0.97


def test_odd_texts_and_columns(spark, make_docs):
    texts = [None, "", " ", "\n\n", "é" * 100_000, "plain words here."]
    assert {len(statistics(t or "")) for t in texts} == {len(FEATURES)}
    docs = make_docs([*texts, "plain words here."]).withColumn("score", F.lit("old")).withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(6, 1), (2, 0), (6, None)], "doc_id long, quality int")
    model = fit_quality(docs.drop("label"), labels)
    rows = quality_scores(docs, model).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows) and rows[0].label == "x"
    unlearned = fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality_scores(docs, unlearned).collect()} == {0.5}
    assert quality_scores(make_docs([]), model).count() == 0
