import random
from collections import Counter

import numpy as np
import pytest

from stockroom.llm import repeated_bytes
from stockroom.llm.repeated_bytes import without_repeated_bytes
from stockroom.llm.suffix_arrays import common_prefixes, suffix_array


def brute_force(texts: list, window: int) -> list:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    result = []
    for d in data:
        gone = {j for i in range(len(d) - window + 1) if counts[d[i:i + window]] > 1 for j in range(i, i + window)}
        spans = sum(j - 1 not in gone for j in gone)
        result.append((len(d), len(gone), spans, bytes(b for j, b in enumerate(d) if j not in gone)))
    return result


def corpus(rng) -> list:
    letters = "abcdefghij é漢\n"
    shared = ["".join(rng.choices(letters, k=n)) for n in (50, 150, 199, 200, 201, 900)]
    texts = [None, "", "x", "a" * 3000, "ab" * 150, "no copy of this " + "".join(rng.choices(letters, k=300))]
    for _ in range(120):
        text = "".join(rng.choices(letters, k=rng.randrange(400)))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(shared) + text[at:]
        texts.append(text)
    return texts + [texts[60], texts[61], texts[61]]


def rows_of(docs, window):
    return {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(docs, window).collect()}


@pytest.mark.parametrize("window", [20, 200])
def test_matches_brute_force(make_docs, window):
    texts = corpus(random.Random(window))
    got = rows_of(make_docs(texts), window)
    assert [got[i] for i in range(1, len(texts) + 1)] == brute_force(texts, window)


def test_split_minimisers_and_small_shards_find_the_same(make_docs, monkeypatch):
    for name, value in {"PIECES_PER_PART": 2, "SHARD_BYTES": 500, "PIECE_WINDOWS": 30}.items():
        monkeypatch.setattr(repeated_bytes, name, value)
    texts = corpus(random.Random(7))
    got = rows_of(make_docs(texts), 100)
    assert [got[i] for i in range(1, len(texts) + 1)] == brute_force(texts, 100)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    text = "".join(random.Random(1).choices("abcdef", k=250))
    rows = [(1, text, "k", 0), (1, text, "k", 0), (None, text, None, 1), (2, "other", "k", 2), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, first int")
    found = without_repeated_bytes(docs).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in found) == [(0, 0, 0), (5, 0, 0)] + [(250, 250, 1)] * 3
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_very_long_text(make_docs):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=1_500_000))
    got = rows_of(make_docs([text + text[:1000], "z" * 1_000_000]), 200)
    assert got == {1: (1_501_000, 2000, 2, text[1000:].encode()), 2: (1_000_000, 1_000_000, 1, b"")}


def test_suffix_array_matches_sorting():
    rng = random.Random(2)
    for _ in range(600):
        n, symbols = rng.randrange(1, 80), rng.choice([1, 2, 3, 20, 256])
        text = bytes(rng.choices(range(symbols), k=n)) * rng.randrange(1, 4)
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == suffix_array(data.astype(int) * 300).tolist() == expected
        before, common = common_prefixes(data, order)
        for a, b in zip(expected, expected[1:]):
            assert before[b] == a
            assert text[a:a + common[b]] == text[b:b + common[b]]
            assert text[a:a + common[b] + 1] != text[b:b + common[b] + 1]
