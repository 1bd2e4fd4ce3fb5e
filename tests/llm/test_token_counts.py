import os
import random

import pytest
from tokenizers import Tokenizer

from stockroom.llm.token_counts import MergeTable, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [
    "", " ", "   \n\n  x", "aaaaaaaaaaaaaaa aaaa", "don't we'll I'M", "x<|endoftext|>y <|endoftext|><|endoftext|>",
    "été œuvre — “quoted” 123½ ²", "汉字 かな 한국어 😀😀 ՘࢏", "\x1c\x1d a\x85b\xa0c d", "z" * 3000,
    "tab\t\tend ", "\r\n\r\n", "=" * 70 + "-" * 70, "\x00\x01", "é á",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "etaoin shrdlu  ETAé\n.,'!$%&0123456789sßœ漢"
    return ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_counts_match_the_library(spark, make_docs, small_dir, library):
    own = ODD_TEXTS + random_texts(200)
    docs = make_docs([None, *own]).select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 10000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.id: r for r in token_counts(docs, FILE).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        assert got[i].n_tokens == len(library.encode(text, add_special_tokens=False).ids), repr(text[:80])
        assert got[i].n_bytes == len(text.encode())


def test_long_text_without_spaces(library):
    text = "".join(random.Random(6).choices("abcdefghijklmnop", k=60_000))
    with open(FILE, encoding="utf-8") as f:
        found = MergeTable(f.read()).count_texts([text])
    assert found.tolist() == [len(library.encode(text, add_special_tokens=False).ids)]


def test_repeated_rows_and_empty_table(make_docs):
    rows = token_counts(make_docs([(1, "a b"), (1, "a b"), (None, "a b")]), FILE).collect()
    assert [r.n_tokens for r in rows] == [2, 2, 2]
    assert token_counts(make_docs([]), FILE).count() == 0
