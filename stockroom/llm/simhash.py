"""SimHash near-duplicates, found by pigeonring filtering.

A fingerprint of 64 bits is cut into ``m`` segments that form a ring. If two
fingerprints differ in at most ``t`` bits, some segment starts a chain in
which the first ``l`` segments together differ in at most ``l * t / m`` bits,
for every ``l``. With ``m > t`` the first segment is equal and the second
differs in one bit at most, which a join key can express; longer chains are
tested next, and only what is left gets the full comparison.

Rows that share a key are compared inside a task, and a task reports only
which smaller document a document hangs together with: never all pairs. A
key shared by very many fingerprints is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, stored, text_of, whole_groups
from stockroom.llm.components import connected_components

HASH_SEED = 42
#: Fingerprints compared with each other in one group of a task.
BLOCK = 4096


def simhash(text: str, shingle_words: int) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], ">u8")
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
        hash64 = xxhash.xxh64_intdigest
        hashes = np.array([hash64(joined[a:b], HASH_SEED)
                           for a, b in zip(starts, ends[shingle_words - 1:].tolist())], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def _fingerprint(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        prints = np.array([simhash(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(prints.view(np.int64))})


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of the ring's segments."""
    m = max(3, max_bits + 1)
    widths = [64 // m + (i < 64 % m) for i in range(m)]
    return [(sum(widths[:i]), w) for i, w in enumerate(widths)]


def _chain_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys of the first two segments of each chain.

    Where the second segments may differ in one bit, exactly one of the two
    has an even number of set bits; that one tries all its bits.
    """
    ring = segments(max_bits)
    m = len(ring)
    cut = [F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit((1 << width) - 1)) for shift, width in ring]

    def key(i: int, second: Column) -> Column:
        return (F.shiftleft(cut[i], ring[(i + 1) % m][1]) + second) * m + i

    keys = [F.array(*(key(i, cut[(i + 1) % m]) for i in range(m)))]
    if 2 * max_bits // m:
        for i in range(m):
            second = cut[(i + 1) % m]
            flipped = F.array(*(key(i, second.bitwiseXOR(F.lit(1 << b))) for b in range(ring[(i + 1) % m][1])))
            keys.append(F.when(F.bit_count(second) % 2 == 0, flipped).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*keys)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each ``a[i]`` and ``b[i]``; a label is the smallest row of its group."""
    while True:
        one, two = label[a], label[b]
        differ = one != two
        if not differ.any():
            return label
        np.minimum.at(label, np.maximum(one, two)[differ], np.minimum(one, two)[differ])
        while True:
            further = label[label]
            if (further == label).all():
                break
            label = further


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each key; return each document with the first one it hangs together with."""
    ring = segments(max_bits)
    m = len(ring)
    masks = np.zeros((m, m + 1), np.uint64)
    for i in range(m):
        for length in range(1, m + 1):
            shift, width = ring[(i + length - 1) % m]
            masks[i, length] = masks[i, length - 1] | np.uint64(((1 << width) - 1) << shift)
    for table in whole_groups(batches, ["key", "low", "high"]):
        key, low, high = (table.column(c).to_numpy() for c in ("key", "low", "high"))
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        ids = table.column("id").to_numpy()
        n = len(key)
        new = np.ones(n, bool)
        new[1:] = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        starts = np.flatnonzero(new)
        ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
        label, rows, step = np.arange(n), np.arange(n), 1
        while len(rows := rows[rows + step < ends[rows]]):
            apart = rows[label[rows] != label[rows + step]]
            differ = prints[apart] ^ prints[apart + step]
            for length in range(2, m + 1):  # the last chain is the whole ring: the full comparison
                near = np.bitwise_count(differ & masks[key[apart] % m, length]) <= length * max_bits // m
                apart, differ = apart[near], differ[near]
            label = _merge(label, apart, apart + step)
            step += 1
        linked = np.flatnonzero(label != np.arange(n))
        yield pa.record_batch({"a": pa.array(ids[linked]), "b": pa.array(ids[label[linked]])})


def simhash_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and group those linked by at most ``max_bits`` differing bits.

    Returns one row per input row: ``id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, itself included.
    A NULL text counts as empty; texts without words share fingerprint zero,
    which links like any other. Rows with a NULL id take part through the
    other documents of their fingerprint; alone, their component is NULL.
    """
    if not 0 <= max_bits <= 20:
        raise ValueError("max_bits must be from 0 to 20")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    prints = stored(rows.mapInArrow(partial(_fingerprint, shingle_words=shingle_words),
                                    "id long, fingerprint long"), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-distinct")
    keyed = (distinct.where("id IS NOT NULL")
             .select("id", "fingerprint", F.explode(_chain_keys(F.col("fingerprint"), max_bits)).alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    dealt = (keyed.join(shared, "key")
             .select("key", "id", "fingerprint", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "id", "fingerprint"))
    links = (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
             .mapInArrow(partial(_links, max_bits=max_bits), "a long, b long"))
    groups = connected_components(links)
    named = (distinct.join(groups, distinct.id == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
