"""Column expressions: hash keys, hashdiffs, tokens and sizes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from stockroom.functions.hashing import hash_key, hashdiff
from stockroom.functions.sizes import size_pretty
from stockroom.functions.text import tokens


def test_hash_key_known_values(spark):
    df = spark.createDataFrame([(1, None, " a "), (None, None, "")], "a bigint, b bigint, c string")
    out = df.select(hash_key("a").alias("one"), hash_key("a", "b").alias("pair"),
                    hash_key("b").alias("none"), hash_key("c").alias("text")).collect()
    assert out[0]["one"] == "C4CA4238A0B923820DCC509A6F75849B"
    assert out[0]["pair"] == hashlib.md5(b"1||^^").hexdigest().upper()
    assert out[0]["none"] is None
    assert out[0]["text"] == hashlib.md5(b"A").hexdigest().upper()
    assert out[1]["one"] is None and out[1]["text"] is None


def test_hashdiff_sorts_columns_keeps_case_and_is_never_null(spark):
    df = spark.createDataFrame([("Ab", None), (None, None)], "z string, a string")
    out = df.select(hashdiff("z", "a").alias("hd")).collect()
    assert out[0]["hd"] == hashlib.md5(b"^^||Ab").hexdigest().upper()
    assert out[1]["hd"] == hashlib.md5(b"^^||^^").hexdigest().upper()


def test_tokens_split_on_unicode_whitespace(spark):
    # Made-up text with a no-break space, an ideographic space and a U+001F separator.
    text = "Word word, word　x\x1fy  \t z"
    df = spark.createDataFrame([(text,), (None,), ("   ",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got[0] == text.split()
    assert got[1] is None
    assert got[2] == []


def test_size_pretty(spark):
    df = spark.createDataFrame([(5,), (20 * 1024,), (3 * 1024 ** 3,)], "b bigint")
    assert [r[0] for r in df.select(size_pretty("b")).collect()] == ["5 bytes", "20 kB", "3072 MB"]
    assert df.select(F.sum("b")).first()[0] > 0
