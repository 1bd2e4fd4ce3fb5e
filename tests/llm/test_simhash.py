import random
import re

import xxhash

from stockroom.llm import simhash
from stockroom.llm.simhash import simhash_components


def plain_simhash(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, max_bits: int = 4) -> dict:
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def near_copies(seed: int, n: int) -> list:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    bases = [rng.choices(words, k=rng.choice([3, 40, 200])) for _ in range(12)]
    texts = [None, "", " \t\n", "One", "one", "É x\x1cy z", "a b c", "A B C"]
    for _ in range(n):
        copy = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts


def test_matches_brute_force(make_docs):
    texts = near_copies(3, 500)
    prints = {i: plain_simhash(t) for i, t in enumerate(texts, 1)}
    want = plain_components(prints)
    got = {r.id: r for r in simhash_components(make_docs(texts)).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(set(prints.values()))


def test_keys_of_many_fingerprints_are_dealt_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    texts = near_copies(4, 200)
    want = plain_components({i: plain_simhash(t) for i, t in enumerate(texts, 1)})
    assert {r.id: r.component_id for r in simhash_components(make_docs(texts)).collect()} == want


def test_other_distances(make_docs):
    texts = near_copies(5, 150)
    prints = {i: plain_simhash(t) for i, t in enumerate(texts, 1)}
    for bits in (0, 1, 7):
        got = {r.id: r.component_id for r in simhash_components(make_docs(texts), max_bits=bits).collect()}
        assert got == plain_components(prints, bits)


def test_odd_rows(make_docs):
    rows = simhash_components(make_docs([(None, "a b c d e"), (7, "a b c d e"), (7, "other text"), (None, "alone here")]))
    assert sorted((r.id or 0, r.component_id or 0) for r in rows.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash_components(make_docs([])).count() == 0
