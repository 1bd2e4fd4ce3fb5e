import hashlib
import random
import re

import pytest

from stockroom.llm import fill_in_middle as module
from stockroom.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text) -> tuple:
    """Cut by listing all units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", prefix, middle, suffix, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, suffix, f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts(rng) -> list:
    shared = ["".join(rng.choices("ab é漢 \n\t", k=n)) for n in (40, 300, 2000)]
    found = [None, "", " ", "x", " x ", "<P>", "a <M> b", "<S", "P> <P", "\n\n", "z" * 5000, " " * 3000, "\x85 \xa0 \x1c"]
    for _ in range(400):
        text = "".join(rng.choices("abcdef漢é<> \n\t\v", k=rng.randrange(300)))
        found.append(text + rng.choice(shared) + text[:50])
    return found


@pytest.mark.parametrize("chunk", [1, 8, 256])
def test_matches_listing_all_units(make_docs, monkeypatch, chunk):
    monkeypatch.setattr(module, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(module, "MAX_REMEMBERED", 20_000)
    rows = list(enumerate(texts(random.Random(chunk)), 100))
    found = fill_in_middle(make_docs(rows))
    got = {r.id: r for r in found.withColumn("again", restored(found.output, found.form)).collect()}
    for i, text in rows:
        assert tuple(got[i])[1:-1] == expected(i, text)
        assert got[i].again == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_repeated_rows_missing_ids_very_long_text_and_other_columns(spark):
    long_text = "".join(random.Random(1).choices("abcdefgh  ", k=1_000_000))
    rows = [(1, "a b c", "x", 1), (1, "a b c", "x", 1), (None, "d e f", None, None), (4, long_text, "y", 2), (5, None, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, plain int")
    got = sorted((tuple(r)[1:] for r in fill_in_middle(docs, share=1).collect()), key=lambda r: r[-1])
    assert [r[0] for r in got if r[-1]].count(3) == 3
    assert {r[-1] for r in got} >= {""} and max(r[0] for r in got) == len(UNIT.findall(long_text))
    assert fill_in_middle(docs.limit(0)).count() == 0
