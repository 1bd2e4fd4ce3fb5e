import random
from collections import Counter

import pytest

from stockroom.llm import substrings
from stockroom.llm.substrings import without_repeated_passages


def brute_force(texts: list, window: int) -> list:
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        result.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return result


def corpus(rng) -> list:
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [rng.choices(vocabulary, k=n) for n in (12, 20, 35, 60, 200)]
    texts = [None, "", " one\ttwo\n", "same " * 100, "same " * 9]
    for _ in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(120))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(shared)
        texts.append(" ".join(text))
    return texts + [texts[60], texts[61], texts[61]]


@pytest.mark.parametrize("window", [3, 10, 35])
def test_matches_brute_force(make_docs, window):
    texts = corpus(random.Random(window))
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(make_docs(texts), window).collect()}
    assert [got[i] for i in range(1, len(texts) + 1)] == brute_force(texts, window)


@pytest.mark.parametrize("settings", [{"HOT_PARTS": 5, "HOT_SHARE": 0, "HOT_LEAST": 0}, {"HOT_PARTS": 1, "HOT_SHARE": 1, "RUNS_PER_PART": 4}])
def test_split_buckets_find_the_same(make_docs, monkeypatch, settings):
    for name, value in {"HOT_SAMPLE": 1.0, **settings}.items():
        monkeypatch.setattr(substrings, name, value)
    texts = corpus(random.Random(7))
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(make_docs(texts), 10).collect()}
    assert [got[i] for i in range(1, len(texts) + 1)] == brute_force(texts, 10)


def test_repeated_rows_and_missing_ids(make_docs):
    text = " ".join(f"w{i}" for i in range(50))
    rows = without_repeated_passages(make_docs([(1, text), (1, text), (None, text), (1, "other"), (None, None)])).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(0, 0), (1, 0), (50, 50), (50, 50), (50, 50)]
    assert without_repeated_passages(make_docs([])).count() == 0
