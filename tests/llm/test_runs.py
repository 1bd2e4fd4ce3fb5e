import random

import numpy as np
import pytest

from stockroom.llm.runs import periodic_runs, without_periodic_runs
from stockroom.llm.suffix_trees import SuffixTree


def brute_force(words: list, min_words: int, min_repeats: int) -> list:
    """For each period, the longest stretches of words that equal those one period on."""
    found, n = {}, len(words)
    for p in range(1, n // min_repeats + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(min_words, min_repeats * p):
                found.setdefault((i, length), p)  # larger multiples of a period give the same stretch
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed(words: list, runs: list) -> str:
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts(rng) -> list:
    found = [None, "", "  ", "same " * 23, "same\t" * 24, "a b " * 500 + "c " + "b a " * 30, "a b c d e f g h " * 3 + "a", "a b c d e f g h " * 3]
    for _ in range(150):
        words = rng.choices(["a", "b", "c", "é", "d"], k=rng.randrange(40))
        for _ in range(rng.randrange(4)):
            root = rng.choices("abcdefgh", k=rng.randrange(1, 14))
            words += (root * 9)[:rng.randrange(len(root), 9 * len(root))] + rng.choices("abcxyz", k=rng.randrange(5))
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("min_words,min_repeats", [(24, 3), (9, 3), (3, 3), (20, 5)])
def test_matches_brute_force(make_docs, min_words, min_repeats):
    rows = list(enumerate(texts(random.Random(min_words))))
    got = {r.id: r for r in without_periodic_runs(make_docs(rows), min_words, min_repeats).collect()}
    for i, text in rows:
        words = (text or "").split()
        runs = brute_force(words, min_words, min_repeats)
        assert [tuple(r) for r in got[i].runs] == runs
        assert (got[i].n_words, got[i].collapsed_text) == (len(words), collapsed(words, runs))


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(1, "x " * 30, 1), (1, "x " * 30, 1), (None, "y " * 30, None), (2, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    assert sorted((r.n_words, len(r.runs), r.collapsed_text) for r in without_periodic_runs(docs).collect()) == [
        (0, 0, ""), (30, 1, "x"), (30, 1, "x"), (30, 1, "y")]
    assert without_periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        without_periodic_runs(docs, min_repeats=2)


def test_very_long_text(make_docs):
    rng = random.Random(4)
    plain = [f"w{rng.randrange(5000)}" for _ in range(300_000)]
    root = [f"r{i}" for i in range(7000)]
    [row] = without_periodic_runs(make_docs([" ".join(plain + root * 4)])).collect()
    assert [tuple(r) for r in row.runs] == [(300_000, 28_000, 7000)]
    assert row.collapsed_text == " ".join(plain + root)


def test_suffix_tree_orders_suffixes_and_finds_common_prefixes():
    rng = random.Random(3)
    for _ in range(400):
        text = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.randrange(1, 40)) * rng.randrange(1, 3)
        tree, n = SuffixTree(np.array(text)), len(text)
        by_rank = sorted(range(n + 1), key=lambda i: [*text[i:], 99])
        assert tree.rank[by_rank].tolist() == list(range(n + 1))
        a = np.arange(n)
        b = (a + 1 + np.array(rng.choices(range(n), k=n))) % (n + 1)
        for i, j, common in zip(a.tolist(), b.tolist(), tree.common(a, b).tolist()):
            assert text[i:i + common] == text[j:j + common]
            assert max(i, j) + common == n or text[i + common] != text[j + common]


def test_run_longer_than_a_multiple_of_its_period():
    assert periodic_runs(np.array([5, 1, 2, 1, 2, 1, 2, 1, 7]), 3, 3).tolist() == [[1, 7, 2]]
