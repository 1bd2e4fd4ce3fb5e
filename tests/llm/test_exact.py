import hashlib
import random
from collections import defaultdict

import pytest

from stockroom.llm.exact import exact_duplicates


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_brute_force(make_docs, keep):
    rng = random.Random(1)
    texts = [rng.choice(["", None, "a", "b" * 5000, "é", "a ", "hot"]) if rng.random() < 0.7 else f"t{i}"
             for i in range(400)] + ["hot"] * 900
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[t or ""].append(i)
    got = {r.id: r for r in exact_duplicates(make_docs(texts).repartition(7), keep=keep).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        stays = min(ids) if keep == "smallest" else max(ids)
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (stays, len(ids), i == stays)
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_ids_and_missing_ids(make_docs):
    rows = exact_duplicates(make_docs([(5, "x"), (5, "x"), (None, "x"), (None, "y"), (5, "z")])).collect()
    assert len(rows) == 5 and sum(r.kept for r in rows) == 3
    assert {(r.keep_id, r.group_size) for r in rows} == {(5, 3), (None, 1), (5, 1)}


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
