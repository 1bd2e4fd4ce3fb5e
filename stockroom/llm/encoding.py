"""Byte-level BPE encoding and decoding of a corpus.

Encoding shuffles words, not texts. Documents are split into pre-tokens and
gathered in blocks; a block keeps the order of its words as numbers and sends
each distinct word once to the word's bucket. A bucket meets all blocks'
words and encodes each distinct one once. The ids travel back to the blocks,
which put them in the order of the words. Decoding looks ids up in the table
of token bytes.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, text_of
from stockroom.llm.pretokens import pretokens
from stockroom.session import work_dir

#: Bytes of text in a block, give or take one document.
BLOCK_BYTES = 8_000_000
#: Between words of a pack; the byte occurs in no UTF-8 text.
_BETWEEN = b"\xff"

BLOCKS = ("block long, ids array<long>, n_words array<int>, places binary, buckets binary, "
          "packs array<struct<bucket: int, words: binary>>")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours with the lowest rank, the leftmost first, again and again.

    Neighbours wait in a heap and parts form a linked list, so a merge costs the same in a word of any length.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_at = [ranks.get(word[i:i + 2]) for i in range(n - 1)]  # of each part with the next one; None: they never merge
    rank_at.append(None)
    waiting = [(rank, i) for i, rank in enumerate(rank_at) if rank is not None]
    heapify(waiting)
    while waiting:
        rank, i = heappop(waiting)
        if rank_at[i] != rank:
            continue  # one of the two has merged with another part since
        middle = after[i]
        end = after[i] = after[middle]
        rank_at[middle] = None
        if end < n:
            before[end] = i
            rank = rank_at[i] = ranks.get(word[i:after[end]])
            if rank is not None:
                heappush(waiting, (rank, i))
        else:
            rank_at[i] = None
        first = before[i]
        if first >= 0:
            rank = rank_at[first] = ranks.get(word[first:end])
            if rank is not None:
                heappush(waiting, (rank, first))
    found, i = [], 0
    while i < n:
        found.append(ranks[word[i:after[i]]])
        i = after[i]
    return found


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: the lowest bytes first, then the next ones, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _to_blocks(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    part, n_blocks = TaskContext.get().partitionId(), 0
    number: defaultdict[str, int] = defaultdict()

    def block() -> pa.RecordBatch:
        nonlocal n_blocks
        words = [w.encode("utf-8") for w in number]
        bucket = np.array([zlib.crc32(w) % n_buckets for w in words], np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        packs = [{"bucket": int(bucket[own[0]]), "words": _BETWEEN.join([words[i] for i in own.tolist()])}
                 for own in np.split(order, cuts) if len(own)]
        n_blocks += 1
        return pa.RecordBatch.from_pylist([{
            "block": part << 32 | n_blocks, "ids": ids, "n_words": sizes,
            "places": pack_numbers(np.concatenate(places) if places else np.zeros(0)), "buckets": pack_numbers(bucket),
            "packs": packs}], schema=_BLOCK_SCHEMA)

    ids, sizes, places, held = [], [], [], 0
    number.default_factory = number.__len__  # a new word gets the next number, so frequent words get low ones
    for batch in in_pieces(batches, max_bytes=2_000_000):
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            found = np.array(list(map(number.__getitem__, pretokens(text))), np.uint32)
            ids.append(i)
            sizes.append(len(found))
            places.append(found)
            held += len(text)
        if held >= BLOCK_BYTES:
            yield block()
            ids, sizes, places, held = [], [], [], 0
            number.clear()
    if ids:
        yield block()


_BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                           ("places", pa.binary()), ("buckets", pa.binary()),
                           ("packs", pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())])))])


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, token_ids`` for every row, as byte-level BPE encodes the whole text without special tokens.

    NULL counts as empty and has no ids. Rows stay apart even where ids repeat or are NULL.
    """
    spark = docs.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    # Stored in buckets by block, so that the order of the words needn't be shuffled when the ids come back.
    table = f"text_blocks_{uuid.uuid4().hex}"
    (rows.mapInArrow(lambda batches: _to_blocks(batches, n_buckets), BLOCKS)
     .write.bucketBy(n_buckets, "block").option("path", work_dir(spark, "text-blocks")).option("compression", "zstd")
     .saveAsTable(table))
    blocks = spark.table(table)

    def encode_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        bucket = None
        for batch in batches:
            encoded = []
            for now, pack in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist()):
                if now != bucket:
                    known, bucket = {}, now
                words = pack.split(_BETWEEN)
                for word in words:
                    if word not in known:
                        known[word] = encode_word(word, shared.value)
                found = [known[w] for w in words]
                encoded.append({"n": pack_numbers(np.fromiter(map(len, found), np.uint32, len(found))),
                                "ids": pack_numbers(np.array([i for ids in found for i in ids], np.uint32))})
            yield pa.record_batch({"block": batch.column("block"), "bucket": batch.column("bucket"),
                                   "encoded": pa.array(encoded, pa.struct([("n", pa.binary()), ("ids", pa.binary())]))})

    encoded = (blocks.select("block", F.inline("packs")).repartitionById(n_buckets, "bucket").sortWithinPartitions("bucket")
               .mapInArrow(encode_packs, "block long, bucket int, encoded struct<n: binary, ids: binary>")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "encoded"))).alias("encoded")))
    return (blocks.drop("packs").join(encoded, "block", "left").drop("block")
            .mapInArrow(_reassemble, "id long, token_ids array<int>"))


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of a block's words in the order of its texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            packs = [p["encoded"] for p in row["encoded"] or []]
            by_bucket = np.concatenate([unpack_numbers(p["n"]) for p in packs] or [np.zeros(0, np.int64)])
            ids = np.concatenate([unpack_numbers(p["ids"]) for p in packs] or [np.zeros(0, np.int64)])
            order = np.argsort(unpack_numbers(row["buckets"]), kind="stable")
            length, start = np.zeros_like(by_bucket), np.zeros_like(by_bucket)
            length[order], start[order] = by_bucket, np.cumsum(by_bucket) - by_bucket
            places = unpack_numbers(row["places"])
            ends = np.append(0, np.cumsum(row["n_words"]))
            # Some documents at a time, to bound the arrays of ids.
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // 400_000)) + 1).tolist(), len(row["ids"])]
            for a, b in zip(cuts, cuts[1:]):
                own = places[ends[a]:ends[b]]
                sizes = length[own]
                upto = np.append(0, np.cumsum(sizes))
                at = np.repeat(start[own] - upto[:-1], sizes) + np.arange(upto[-1])
                yield pa.record_batch({"id": pa.array(row["ids"][a:b], pa.int64()), "token_ids": pa.ListArray.from_arrays(
                    pa.array(upto[ends[a:b + 1] - ends[a]].astype(np.int32)), pa.array(ids[at].astype(np.int32)))})


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; NULL for NULL."""
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        token_bytes[rank] = token

    @F.pandas_udf("binary")
    def join(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else b"".join(map(token_bytes.__getitem__, x.tolist())))

    return join(token_ids)
