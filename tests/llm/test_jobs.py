"""The jobs over a ``documents`` table, every column against a plain computation in Python."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from stockroom.llm import jobs
from stockroom.llm.pretokens import PATTERN
from tests.llm.test_fill_in_middle import expected as expected_middle
from tests.llm.test_repeated_bytes import brute_force as repeated_bytes
from tests.llm.test_substrings import brute_force as repeated_passages


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict:
    """Documents made up for the test: copies, shared passages, odd rows and a very long text."""
    rng = random.Random(11)
    words = ["the", "cat", "Über", "漢字", "naïve", "it's", "12,5", "\t", "\n", "x" * 30, "<|endoftext|>", "A", "house", "of", "🙂"]
    passage = " ".join(rng.choices(words, k=80))
    found = [None, "", " ", "ONE", "one", "<M>", " ".join(rng.choices(words, k=60_000)) + " " + "".join(rng.choices("abcdefgh", k=30_000))]
    for _ in range(150):
        text = " ".join(rng.choices(words, k=rng.randrange(60)))
        found.append(text + rng.choice(["", " " + passage]))
    found += [found[20], found[21], found[21], found[22] + " more"]
    return {7 * i + 3: text for i, text in enumerate(found)}


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def result(job, spark, data_dir) -> dict:
    rows = job(spark, data_dir).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_byte_string_removal(spark, data_dir, texts):
    want = {i: (n, gone, spans, sha(kept)) for i, (n, gone, spans, kept) in zip(texts, repeated_bytes(list(texts.values()), 200))}
    assert result(jobs.byte_string_removal, spark, data_dir) == want


def test_middle_last(spark, data_dir, texts):
    want = {}
    for i, text in texts.items():
        n, form, prefix, middle, _, output = expected_middle(i, text)
        want[i] = (n, form, *(None if x is None else len(x) for x in (prefix, middle)), sha(output), sha(text or ""))
    assert result(jobs.middle_last, spark, data_dir) == want


def test_passage_removal(spark, data_dir, texts):
    want = {i: (n, gone, sha(kept)) for i, (n, gone, kept) in zip(texts, repeated_passages(list(texts.values()), 35))}
    assert result(jobs.passage_removal, spark, data_dir) == want


def test_exact_duplicate_groups(spark, data_dir, texts):
    last, size = {}, Counter(t or "" for t in texts.values())
    for i, text in texts.items():
        last[text or ""] = i
    want = {i: {"keep_id": last[t or ""], "group_size": size[t or ""], "kept": last[t or ""] == i, "text_sha256": sha(t or "")}
            for i, t in texts.items()}
    rows = jobs.exact_duplicate_groups(spark, data_dir).collect()
    assert {r.doc_id: {c: r[c] for c in want[3]} for r in rows} == want and len(rows) == len(want)


def test_encoded_documents(spark, data_dir, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = jobs.read_ranks(f.name)
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text or "")
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))
    assert result(jobs.encoded_documents, spark, data_dir) == want


def test_document_token_counts(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for i, text in texts.items():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[i] = (len((text or "").encode()), n, n > 512)
    assert result(jobs.document_token_counts, spark, data_dir) == want


def fingerprint(text) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lower.encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    ones = [0] * 64
    for h in (xxhash.xxh64_intdigest(s, seed=42) for s in shingles):
        for bit in range(64):
            ones[bit] += h >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def test_near_duplicate_groups(spark, data_dir, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    near = defaultdict(list)
    for i, a in prints.items():
        near[i] = [j for j, b in prints.items() if (a ^ b).bit_count() <= 4]
    component = {}
    for i in prints:  # ids ascend, so the first that reaches a group is its smallest
        stack = [] if i in component else [i]
        while stack:
            j = stack.pop()
            if j not in component:
                component[j] = i
                stack += near[j]
    rows = jobs.near_duplicate_groups(spark, data_dir).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_rows_without_an_id_are_scored_but_not_held_out(spark, tmp_path):
    rows = [(i, f"the cat and house number {i} " * (1 + i % 9), "en" if i % 2 else "de") for i in range(60)] + [(None, "the cat", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)] + [(None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (jobs.document_quality, jobs.document_languages):
        held_out = {r.doc_id: r.held_out for r in job(spark, str(tmp_path)).collect()}
        assert held_out[None] is False and len(held_out) == 61 and set(held_out.values()) == {True, False}
