import hashlib
import random

import numpy as np

from stockroom.llm import fingerprints
from stockroom.llm.fingerprints import edit_fingerprints, embed, likeness, packed, unpacked


def prose(rng, n: int) -> str:
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(n))


def test_one_by_one_equals_side_by_side(monkeypatch):
    rng = random.Random(1)
    texts = [prose(rng, n) for n in (1, 5, 40, 300, 3000, 2)] + ["", "é漢😀" * 50]
    alone = [e.tolist() for e in embed(texts)]
    monkeypatch.setattr(fingerprints, "FEW", 0)
    assert [e.tolist() for e in embed(texts)] == alone
    assert all((unpacked(packed(e)) == e).all() for e in embed(texts))


def test_likeness_falls_with_edits():
    rng = random.Random(2)
    text = prose(rng, 600)
    few, many = list(text), list(text)
    for part, n in ((few, 5), (many, 400)):
        for _ in range(n):
            part.insert(rng.randrange(len(part)), "x")
    a, b, c, other = embed([text, "".join(few), "".join(many), prose(rng, 600)])
    assert likeness(a, a) == 1 and likeness(a, b) > 0.8 > likeness(a, c) and likeness(a, other) < 0.3


def test_every_row_meets_the_next(make_docs):
    rng = random.Random(3)
    texts = [None, "", "a", "same text", "same text", "é漢😀" * 7] + [prose(rng, rng.randrange(60)) for _ in range(150)]
    texts.append(texts[100] + " tail")
    got = {r.id: r for r in edit_fingerprints(make_docs(texts).repartition(5)).collect()}
    assert len(got) == len(texts)
    own = {i: t or "" for i, t in enumerate(texts, 1)}
    prints = dict(zip(own, embed(list(own.values()))))
    for i, text in own.items():
        following = i - 1 or len(texts)
        half = len(text) // 2
        edited = text[:len(text) - half] + own[following][:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == packed(prints[i]).hex()
        assert got[i].edited_fingerprint == packed(embed([edited])[0]).hex()
        assert np.isclose(got[i].near_next, likeness(prints[i], prints[following]))
    assert got[5].near_id == 4 and got[4].near_id is None


def test_near_copies_are_found(make_docs):
    rng = random.Random(4)
    bases = [prose(rng, 300) for _ in range(30)]
    copies = [t[:900] + "zz" + t[900:] for t in bases]
    prints = embed(bases + copies)
    alike = [i for i in range(1, 31) if likeness(prints[i - 1], prints[i + 29]) >= 0.8]
    got = {r.id: r.near_id for r in edit_fingerprints(make_docs(bases + copies)).collect()}
    assert len(alike) >= 20 and sum(got[i + 30] == i for i in alike) >= 0.9 * len(alike)
    assert all(got[i] is None for i in range(1, 31))


def test_pairs_near_the_threshold_are_found(make_docs):
    rng = random.Random(6)
    for letters in (25, 55, 400, 3000):  # made-up texts, each followed by a copy with a few letters changed
        texts = []
        while len(texts) < 160:
            base = prose(rng, letters // 3)[:letters]
            versions = []
            for _ in range(20):
                version = list(base)
                for _ in range(rng.randrange(1, 2 + letters // 50)):
                    version[rng.randrange(letters)] = rng.choice("bcfgjkmpqvwxyz")
                versions.append("".join(version))
            own, *others = embed([base, *versions])
            texts += next(([base, v] for v, e in zip(versions, others) if 0.8 <= likeness(own, e) < 0.9), [])
        prints = embed(texts)
        near = {i: next((j for j in range(1, i) if likeness(prints[i - 1], prints[j - 1]) >= 0.8), None) for i in range(1, 161)}
        got = {r.id: r.near_id for r in edit_fingerprints(make_docs(texts)).collect()}
        alike = [i for i in near if near[i]]
        assert len(alike) >= 80 and sum(got[i] == near[i] for i in alike) >= 0.97 * len(alike), letters
        assert all(got[i] is None for i in near if not near[i])


def test_all_of_a_band_are_compared(make_docs, monkeypatch):
    rng = random.Random(5)
    base = prose(rng, 300)
    copy = base[:700] + "zz" + base[700:]
    versions = []  # made-up versions of one text, each with some passages replaced
    for _ in range(800):
        version = base
        for _ in range(rng.randrange(4, 9)):
            at = rng.randrange(len(version) - 40)
            version = version[:at] + prose(rng, 12)[:40] + version[at + 40:]
        versions.append(version)
    own, second, *others = embed([base, copy, *versions])
    assert likeness(own, second) >= 0.8
    earlier = [v for v, e in zip(versions, others) if 0.7 < likeness(own, e) < 0.8 and likeness(second, e) < 0.8]
    first = len(earlier) + 1
    assert first > 100
    for block in (fingerprints.BLOCK, 16):
        monkeypatch.setattr(fingerprints, "BLOCK", block)
        got = {r.id: r.near_id for r in edit_fingerprints(make_docs([*earlier, base, copy, base])).collect()}
        assert (got[first], got[first + 1], got[first + 2]) == (None, first, first)


def test_odd_rows(make_docs):
    rows = edit_fingerprints(make_docs([(1, "one"), (1, "one"), (None, "x"), (1, "two")])).collect()
    assert len(rows) == 4
    assert edit_fingerprints(make_docs([(9, "alone")])).first().near_next == 1.0
    assert edit_fingerprints(make_docs([])).count() == 0
