"""Removal of repeated passages, found by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the
smallest hash among the shorter word sequences inside it, so equal windows
have equal minimisers, and neighbouring windows mostly share one. Each run of
windows with the same minimiser travels as one packed string of window
hashes to the minimiser's bucket, where sorting puts equal windows side by side.

A passage that very many documents share would fill one bucket. The
minimisers of such passages are known from a sample of the documents; their
buckets are split by document. Each part then reports every window once, and
a plain aggregation finds those that occur in several parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, stored, text_of, whole_groups

#: Words of the sequences among which the minimiser is sought.
SEED_WORDS = 8
#: Bytes kept of a window's hash. With the minimiser's 8 bytes they identify the window.
HASH_BYTES = 7
#: A minimiser with more than this share of the runs in a sample of the documents is split into so many parts. Fewer
#: runs than ``HOT_LEAST`` say nothing.
HOT_SHARE, HOT_PARTS, HOT_SAMPLE, HOT_LEAST = 0.001, 64, 0.02, 20
#: Runs that a task should sort at once; a minimiser with more of them has as many parts as that takes.
RUNS_PER_PART = 200_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


class _Hasher:
    """Hashes of all sequences of ``k`` words at once, from running sums of a polynomial modulo 2^64."""

    def __init__(self) -> None:
        self.up = self.down = _powers(1, 0)

    def sums(self, words: list[bytes]) -> np.ndarray:
        n = len(words)
        if n >= len(self.up):
            self.up, self.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        return np.append(np.uint64(0), np.cumsum(hashes * self.up[:n], dtype=np.uint64))

    def sequences(self, sums: np.ndarray, k: int) -> np.ndarray:
        found = sums[k:] - sums[:-k]
        return found * self.down[:len(found)]


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    width, low = 1, values
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = span - width
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def _parts(minimiser: np.ndarray, key: np.ndarray, hot: np.ndarray, n_parts: np.ndarray) -> np.ndarray:
    """Part of its bucket that each run goes to: 0, or 1 and up for those in ``hot`` (sorted), which have ``n_parts``."""
    if not len(hot):
        return np.zeros(len(minimiser), np.int32)
    at = np.minimum(np.searchsorted(hot, minimiser), len(hot) - 1)
    return np.where(hot[at] == minimiser, key % n_parts[at] + 1, 0).astype(np.int32)


def _runs(batches: Iterator[pa.RecordBatch], window: int, hot: np.ndarray, n_parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut each text into runs of windows that share a minimiser."""
    hasher = _Hasher()
    seed = min(SEED_WORDS, window)
    for batch in in_pieces(batches, max_bytes=4_000_000):
        keys, firsts, minimisers, lengths, packed = [], [], [], [], []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            words = text.encode("utf-8").split()
            if len(words) < window:
                continue
            sums = hasher.sums(words)
            low = _sliding_minimum(hasher.sequences(sums, seed), window - seed + 1)
            first = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
            keys.append(np.full(len(first), key, np.int64))
            firsts.append(first)
            minimisers.append(low[first].view(np.int64))
            lengths.append(np.diff(np.append(first, len(low))))
            packed.append(hasher.sequences(sums, window))
        if not keys:
            continue
        key, minimiser, length = map(np.concatenate, (keys, minimisers, lengths))
        data = (np.concatenate(packed) >> np.uint64(64 - 8 * HASH_BYTES)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
        ends = np.append(0, np.cumsum(length * HASH_BYTES)).astype(np.int32)
        yield pa.record_batch({
            "minimiser": pa.array(minimiser),
            "part": pa.array(_parts(minimiser, key, hot, n_parts)),
            "key": pa.array(key), "first": pa.array(np.concatenate(firsts).astype(np.int32)),
            "windows": pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])})


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sort the windows of each bucket. Return the word ranges ``begin`` to ``end`` under repeated windows and, from
    split buckets, each distinct window once (with its place if it is still single)."""
    for table in whole_groups(batches, ["minimiser", "part"]):
        column = table.column("windows").combine_chunks()
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(-1, HASH_BYTES)
        length = np.diff(ends) // HASH_BYTES
        hashes = np.zeros((len(data), 8), np.uint8)
        hashes[:, :HASH_BYTES] = data
        hashes = hashes.view(np.int64).ravel()
        minimiser, part, key, first = (table.column(c).to_numpy() for c in ("minimiser", "part", "key", "first"))
        row = np.repeat(np.arange(len(length)), length)
        place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        bucket = np.append(0, np.cumsum((minimiser[1:] != minimiser[:-1]) | (part[1:] != part[:-1])))[row]
        order = np.lexsort((hashes, bucket))
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
        repeated = np.zeros(len(row), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        at = np.flatnonzero(repeated)
        begins = np.append(True, (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]]))[:len(at)]
        begin = at[begins]
        last = at[np.append(begins[1:], True)[:len(at)]]
        none = pa.nulls(len(begin), pa.int64())
        yield pa.record_batch({"key": pa.array(key[row[begin]]), "begin": pa.array(place[begin].astype(np.int32)),
                               "end": pa.array((place[last] + window).astype(np.int32)), "minimiser": none, "hash": none})
        one = order[np.append(True, ~same)[:len(order)]]
        one = one[part[row[one]] > 0]
        known = repeated[one]  # its places are among the ranges already
        yield pa.record_batch({"key": pa.array(key[row[one]]), "begin": pa.array(place[one].astype(np.int32), mask=known),
                               "end": pa.array((place[one] + window).astype(np.int32), mask=known),
                               "minimiser": pa.array(minimiser[row[one]]), "hash": pa.array(hashes[one])})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        total, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            words = text.encode("utf-8").split()
            total.append(len(words))
            if ranges:
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, [r["begin"] for r in ranges], 1)
                np.subtract.at(change, [r["end"] for r in ranges], 1)
                covered = np.cumsum(change[:-1]) > 0
                words = [words[i] for i in np.flatnonzero(~covered).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8"))
        yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(total, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})


def without_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """Take out every word under a window of ``window`` words that occurs more than once in the corpus.

    Words end at ASCII white space and are compared as they are. Every
    occurrence goes, the first too, also within one document; windows are
    judged on the input. Returns one row per input row: ``id, n_words,
    n_removed, kept_text`` (words joined by one space). NULL has no words.
    Rows that repeat id and text count as occurrences of their own.
    """
    text = text_of(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(id_column).cast("long"), text).alias("key"),
                       text.alias("text"))
    schema = "minimiser long, part int, key long, first int, windows binary"
    # The sample only settles which buckets are split. What it misses is still counted right.
    none = np.zeros(0, np.int64)
    sample = stored(rows.sample(HOT_SAMPLE, seed=1).select("key", "text")
                    .mapInArrow(partial(_runs, window=window, hot=none, n_parts=none), schema).groupBy("minimiser").count(),
                    "passage-sample")
    least = max(HOT_LEAST, HOT_SHARE * (sample.agg(F.sum("count")).first()[0] or 0))
    needed = F.ceil(F.col("count") / (HOT_SAMPLE * RUNS_PER_PART))
    # Two numbers for each passage that fills a task or a thousandth of the corpus.
    split = (sample.where((F.col("count") > least) | (needed > 1))
             .select("minimiser", F.greatest(F.lit(HOT_PARTS), needed).alias("n")).orderBy("minimiser").collect())
    hot, n_parts = (np.array([r[i] for r in split], np.int64) for i in (0, 1))
    found = (rows.select("key", "text").mapInArrow(partial(_runs, window=window, hot=hot, n_parts=n_parts), schema)
             .repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
             .mapInArrow(partial(_repeats, window=window), "key long, begin int, end int, minimiser long, hash long"))
    found = stored(found, "repeated-passages")
    # One row per part and window: the parts in which a window is single have its place.
    across = (found.where("hash IS NOT NULL").groupBy("minimiser", "hash")
              .agg(F.count("*").alias("n"), F.collect_list(F.when(F.col("begin").isNotNull(), F.struct("key", "begin", "end"))).alias("places"))
              .where("n > 1").select(F.inline("places")))
    ranges = (found.where("hash IS NULL").select("key", "begin", "end").union(across)
              .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))
    return (rows.join(ranges, "key", "left").select("id", "text", "ranges")
            .mapInArrow(_cut, "id long, n_words long, n_removed long, kept_text string"))
