import os
import random

import pytest
import tiktoken

from stockroom.llm import encoding
from stockroom.llm.encoding import decode, encode, encode_word, read_ranks
from stockroom.llm.pretokens import PATTERN

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
LIBRARY = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark, make_docs, small_dir, monkeypatch):
    monkeypatch.setattr(encoding, "BLOCK_BYTES", 100_000)
    rng = random.Random(8)
    own = [None, "", " ", "a\n\n\n b", "<|endoftext|>", "don't 12½", "漢字 — “x”", "z" * 5000, "\x1c\x85\xa0 x", "é" * 300,
           *("".join(rng.choices("etaoin  \n'sld,.ßœ漢", k=rng.randrange(300))) for _ in range(200))]
    docs = make_docs(own).select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 10000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = encode(docs, RANKS)
    got = {r.id: r for r in encoded.select("id", "token_ids", decode(encoded.token_ids, RANKS).alias("bytes")).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        assert got[i].token_ids == LIBRARY.encode_ordinary(text), repr(text[:60])
        assert bytes(got[i].bytes) == text.encode()


@pytest.mark.parametrize("word", ["aaaaaaa", "aabaabaab", " the", "=====---", "ééé"])
def test_repeated_pairs_merge_from_the_left(word):
    assert encode_word(word.encode(), RANKS) == LIBRARY.encode_ordinary(word)


def test_repeated_rows_and_empty_table(make_docs):
    rows = encode(make_docs([(1, "a b"), (1, "a b"), (None, "c"), (1, "d")]), RANKS).collect()
    assert sorted(len(r.token_ids) for r in rows) == [1, 1, 2, 2]
    assert encode(make_docs([]), RANKS).count() == 0


def test_a_very_long_word_of_varied_letters():
    word = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    assert encode_word(word.encode(), RANKS) == LIBRARY.encode_ordinary(word)
