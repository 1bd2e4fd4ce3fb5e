"""Removal of byte strings that occur twice, found with suffix arrays.

A corpus is too large for one suffix array, so it is cut into shards by
content. A window is a string of the length that counts as a repeat, and its
minimiser is the smallest hash among the shorter strings inside it: equal
windows have equal minimisers. Neighbouring windows mostly share one and form
a piece. Only pieces whose minimiser occurs in different pieces, or twice in one,
are fetched from the texts; each shard holds all pieces of its minimisers, sorts their suffixes
and finds in the common prefixes which windows occur twice.

Pieces that are equal as a whole are counted first and sorted once, so that
thousands of copies of a text take the room of one. A minimiser with very many
different pieces is split into parts; each part then reports its windows once,
and an aggregation finds those that occur in several parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, stored, text_of, whole_groups
from stockroom.llm.rolling import BYTE_VALUES, RollingHash, sliding_minimum
from stockroom.llm.suffix_arrays import common_prefixes, suffix_array

#: Bytes of the strings among which the minimiser is sought.
SEED_BYTES = 48
#: A piece has so many windows at most; what is longer goes on in the next one.
PIECE_WINDOWS = 1000
#: Bytes that are sorted at once, give or take one minimiser's part. Small shards stay in the processor's cache.
SHARD_BYTES = 250_000
#: A minimiser with more different pieces is split into parts of about this many, a megabyte each.
PIECES_PER_PART = 4000
#: Follows each piece in a shard; the byte occurs in no UTF-8 text.
_END = 0xFF

PIECES = "minimiser long, piece long, key long, first int, n int, recurs boolean"
FETCHED = "minimiser long, part int, key long, first int, copied boolean, bytes binary"
FOUND = "key long, begin int, end int, minimiser long, hash long"


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column without NULL as one array of bytes, and where each begins (and the last ends)."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)), ends - ends[0]


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut each text into pieces: rows of windows that share a minimiser."""
    hasher = RollingHash()
    seed = min(SEED_BYTES, window)
    span = window - seed + 1
    for batch in in_pieces(batches, max_bytes=4_000_000):
        data, ends = _text_bytes(batch.column("text"))
        seeds = hasher.sequences(BYTE_VALUES[data], seed)
        lowest = sliding_minimum(seeds, span)
        if not len(lowest):
            continue
        # A new piece begins with each minimiser, with each text and where a window would leave its text.
        begins = np.zeros(len(data) + 1, bool)
        begins[1:len(lowest)] = lowest[1:] != lowest[:-1]
        begins[ends] = begins[np.maximum(ends - window + 1, 0)] = True
        first = np.flatnonzero(begins[:len(lowest)])
        n = np.diff(np.append(first, len(lowest)))
        text = np.searchsorted(ends, first, side="right") - 1
        inside = first + window <= ends[text + 1]
        first, n, text = first[inside], n[inside], text[inside]
        parts = -(-n // PIECE_WINDOWS)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, text = np.repeat(first, parts) + nth * PIECE_WINDOWS, np.repeat(text, parts)
        n = np.minimum(np.repeat(n, parts) - nth * PIECE_WINDOWS, PIECE_WINDOWS)
        whole = data.tobytes()
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(first.tolist(), (first + n + window - 1).tolist())),
                             np.uint64, len(first))
        yield pa.record_batch({
            "minimiser": pa.array(lowest[first].view(np.int64)), "piece": pa.array(hashes.view(np.int64)),
            "key": batch.column("key").take(pa.array(text)), "first": pa.array((first - ends[text]).astype(np.int32)),
            "n": pa.array(n.astype(np.int32)), "recurs": pa.array(_recurring(seeds, lowest, span, first, n))})


def _recurring(seeds: np.ndarray, lowest: np.ndarray, span: int, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether each piece holds its minimiser twice, as it does if two of its windows are equal. (Or another minimiser,
    which does no harm.)"""
    around = np.zeros(span - 1, np.uint64)
    places = np.flatnonzero(seeds == ~sliding_minimum(~np.concatenate([around, lowest, around]), span))
    again = np.flatnonzero(seeds[places[1:]] == seeds[places[:-1]])
    begin, end = places[again], np.append(places[again + 1], len(seeds) + len(lowest))
    return end[np.searchsorted(begin, first)] <= first + n + span - 2


def _fetch(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Copy the wanted pieces out of the texts."""
    schema = pa.schema([("minimiser", pa.int64()), ("part", pa.int32()), ("key", pa.int64()), ("first", pa.int32()),
                        ("copied", pa.bool_()), ("bytes", pa.binary())])
    last = None
    for batch in in_pieces(batches, max_bytes=2_000_000):
        rows = []
        for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "wanted"))):
            if key != last:  # rows that repeat id and text stand together
                data = text.encode()
                rows += [{**piece, "key": key, "bytes": data[piece["first"]:piece["first"] + piece["n"] + window - 1]} for piece in wanted]
            last = key
        yield pa.RecordBatch.from_pylist(rows, schema)


def _shards(table: pa.Table) -> Iterator[pa.Table]:
    """Cut a table sorted by minimiser and part between these."""
    minimiser, part = table.column("minimiser").to_numpy(), table.column("part").to_numpy()
    size = np.cumsum(pc.binary_length(table.column("bytes")).to_numpy(), dtype=np.int64)
    changes = np.flatnonzero((minimiser[1:] != minimiser[:-1]) | (part[1:] != part[:-1])) + 1
    begin = 0
    for change in [*changes[np.flatnonzero(np.diff(size[changes - 1] // SHARD_BYTES)) + 1].tolist(), table.num_rows]:
        if change > begin:
            yield table.slice(begin, change - begin)
        begin = change


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Find the byte ranges ``begin`` to ``end`` under windows that occur twice in a shard. Split minimisers also
    report each different window once (with its place if it is still single)."""
    for table in whole_groups(batches, ["minimiser", "part"]):
        for shard in _shards(table):
            yield from _repeats_of_shard(shard, window)


def _repeats_of_shard(shard: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    pieces = shard.column("bytes").to_pylist()
    minimiser, part, key, first = (shard.column(c).to_numpy() for c in ("minimiser", "part", "key", "first"))
    copied = np.array(shard.column("copied").to_pylist(), bool)
    text = np.frombuffer(bytes([_END]).join([*pieces, b""]), np.uint8)
    length = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(pieces)), length)
    is_window = np.arange(len(text)) - start[row] < length[row] - window
    before, common = common_prefixes(text, suffix_array(text))
    same = is_window & (common >= window)  # as the window before it in order
    repeated = same.copy()
    repeated[before[same]] = True
    at = np.flatnonzero(repeated & ~copied[row])  # every place of a copied piece is known already
    begins = np.append(True, (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]]))[:len(at)]
    begin, last = at[begins], at[np.append(begins[1:], True)[:len(at)]]
    place = first[row] + np.arange(len(text)) - start[row]
    none = pa.nulls(len(begin), pa.int64())
    yield pa.record_batch({"key": pa.array(key[row[begin]]), "begin": pa.array(place[begin].astype(np.int32)),
                           "end": pa.array((place[last] + window).astype(np.int32)), "minimiser": none, "hash": none})
    one = np.flatnonzero(is_window & ~same & (part[row] > 0))
    if len(one):
        whole = text.tobytes()
        known = repeated[one] | copied[row[one]]
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(whole[a:a + window]) for a in one.tolist()), np.uint64, len(one))
        yield pa.record_batch({"key": pa.array(key[row[one]]), "begin": pa.array(place[one].astype(np.int32), mask=known),
                               "end": pa.array((place[one] + window).astype(np.int32), mask=known),
                               "minimiser": pa.array(minimiser[row[one]]), "hash": pa.array(hashes.view(np.int64))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of the texts."""
    for batch in in_pieces(batches):
        total, removed, spans, kept = [], [], [], []
        for text, ranges in zip(map(str.encode, batch.column("text").to_pylist()), batch.column("ranges").to_pylist()):
            left, end, gone, n = [], 0, 0, 0
            for begin, stop in sorted((r["begin"], r["end"]) for r in ranges or []):
                if begin > end or not n:
                    left.append(text[end:begin])
                    n += 1
                gone += max(stop - max(begin, end), 0)
                end = max(end, stop)
            total.append(len(text))
            removed.append(gone)
            spans.append(n)
            kept.append(b"".join([*left, text[end:]]))
        yield pa.record_batch({"id": batch.column("id"), "n_bytes": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                               "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_bytes(docs: DataFrame, window: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every byte under a string of ``window`` bytes that begins anywhere else in the corpus too.

    Texts are compared as UTF-8 bytes, and no string reaches from one into
    the next. Every occurrence goes, the first too, also within one text, and
    strings are judged on the input. Returns one row per input row: ``id,
    n_bytes, n_removed, n_spans, kept``, where ``n_spans`` counts the gaps and
    ``kept`` is binary, as a cut may divide a character. NULL counts as empty;
    texts shorter than ``window`` stay as they are; rows that repeat id and
    text are copies of each other. No input, no rows. A very long text is cut
    into pieces like any other, but one task must hold it. Other columns are ignored.
    """
    text = text_of(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(id_column).cast("long"), text).alias("key"),
                       text.alias("text"))
    places = stored(rows.select("key", "text").mapInArrow(partial(_pieces, window=window), PIECES), "byte-pieces")
    # One place of each piece: the first values of a group come from one row.
    pieces = stored(places.groupBy("minimiser", "piece")
                    .agg((F.count("*") > 1).alias("copied"), *(F.first(c).alias(c) for c in ("key", "first", "n", "recurs"))), "different-pieces")
    shared = pieces.groupBy("minimiser").agg(F.count("*").alias("pieces"), F.bool_or("recurs").alias("recurs")).where("pieces > 1 OR recurs")
    n_parts = F.ceil(F.col("pieces") / PIECES_PER_PART)
    wanted = (pieces.drop("recurs").join(shared, "minimiser")
              .select("key", F.struct("minimiser", F.when(n_parts > 1, F.pmod("piece", n_parts) + 1).otherwise(0).cast("int").alias("part"),
                                            "first", "n", "copied").alias("piece"))
              .groupBy("key").agg(F.collect_list("piece").alias("wanted")))
    found = stored(rows.join(wanted, "key").select("key", "text", "wanted")
                   .mapInArrow(partial(_fetch, window=window), FETCHED)
                   .repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
                   .mapInArrow(partial(_repeats, window=window), FOUND), "repeated-bytes")
    # One row per part and window: the parts in which a window is single have its place.
    across = (found.where("hash IS NOT NULL").groupBy("minimiser", "hash")
              .agg(F.count("*").alias("n"), F.collect_list(F.when(F.col("begin").isNotNull(), F.struct("key", "begin", "end"))).alias("places"))
              .where("n > 1").select(F.inline("places")))
    copies = (places.join(pieces.where("copied").select("minimiser", "piece"), ["minimiser", "piece"], "left_semi")
              .select("key", F.col("first").alias("begin"), (F.col("first") + F.col("n") + window - 1).alias("end")))
    ranges = (found.where("hash IS NULL").select("key", "begin", "end").union(across).union(copies)
              .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))
    return (rows.join(ranges, "key", "left").select("id", "text", "ranges")
            .mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"))
