"""Topics are learned from words alone. The texts are made up from separate vocabularies."""

import random

from pyspark.sql import functions as F

from stockroom.llm.mixing import mixed_sample


def test_mixture_equals_plain_proportional_fitting(spark):
    """Weights of documents against fitting the three margins in plain Python."""
    rng = random.Random(8)
    rows = [(i, "word " * rng.randrange(1, 30), rng.choice("aaaab"), rng.choice(["en", "en", None]), rng.choice("xxy")) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    got = {r.doc_id: r.weight for r in mixed_sample(docs, F.col("topic")).collect()}
    tokens, weight = [len(r[1].split()) for r in rows], [1.0] * len(rows)
    cells = {r[2:]: 0 for r in rows}
    for n, r in zip(tokens, rows):
        cells[r[2:]] += n
    whole = sum(n ** 0.8 for n in cells.values())
    for _ in range(50):
        for column in (2, 3, 4):
            scale = {v: sum(n ** 0.8 for cell, n in cells.items() if cell[column - 2] == v) / whole * sum(tokens)
                     / sum(t * w for t, w, r in zip(tokens, weight, rows) if r[column] == v) for v in {r[column] for r in rows}}
            weight = [w * scale[r[column]] for w, r in zip(weight, rows)]
    assert all(abs(got[i] - w) < 0.02 * w for i, w in enumerate(weight))
