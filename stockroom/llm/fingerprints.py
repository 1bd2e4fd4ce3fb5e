"""Document fingerprints by randomised edit embedding.

A random walk reads a text character by character: at step ``j`` it notes the
character under it and then stays or moves on, as a random bit for ``(j,
character)`` says. All texts share these bits. Two walks that an edit has
driven apart soon fall into step again, so texts at a small edit distance
give sequences at a small Hamming distance. A fingerprint samples the
sequence: every early step, then as many from each doubling of the length.

Near copies meet in a band, a key over a few samples. All fingerprints of a
band are compared with each other inside a task, which reports only the
smallest near id of each: never all pairs. A band of very many fingerprints
is dealt out as pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, stored, text_of, whole_groups

PERIOD = 1024
DENSE = 64
PER_DOUBLING = 32
DOUBLINGS = 40
#: Of pairs with likeness 0.8, a share of 1 - (1 - 0.8 ** 8) ** 32 = 99.7 % is expected to meet in a band.
BANDS, BAND_SAMPLES = 32, 8
#: So few texts walk one by one; more of them walk side by side.
FEW = 16
#: Fingerprints compared with each other in one group of a task.
BLOCK = 4096

_random = np.random.default_rng(20240229)
#: Whether the walk moves on, by step and class of character; class 0 is the end, where it stays.
_MOVES = _random.integers(0, 2, (PERIOD, 256)).astype(np.uint8)
_MOVES[:, 0] = 0
#: The hex digit (1 to 15) noted for a class of character; 0 stands for the end.
_DIGIT = np.append(0, _random.integers(1, 16, 255)).astype(np.uint8)


def _sampled_steps() -> tuple[np.ndarray, np.ndarray]:
    steps, weights = [np.arange(DENSE)], [np.ones(DENSE)]
    for k in range(DOUBLINGS):
        begin = DENSE << k
        steps.append(begin + np.sort(_random.choice(min(begin, 1 << 20), PER_DOUBLING, replace=False)) * max(1, begin >> 20))
        weights.append(np.full(PER_DOUBLING, begin / PER_DOUBLING))
    return np.concatenate(steps), np.concatenate(weights)


STEPS, WEIGHTS = _sampled_steps()


def _band_places() -> np.ndarray:
    """The samples of all bands, by number of digits less one.

    Each is drawn by weight from the digits there are, and stays the same for
    a longer walk unless one of the further digits is drawn. So two texts pick
    and read the same sample with a probability that equals their likeness.
    """
    waits = _random.exponential(size=(len(STEPS), BANDS * BAND_SAMPLES)) / WEIGHTS[:, None]
    first = waits == np.minimum.accumulate(waits)
    return np.maximum.accumulate(np.where(first, np.arange(len(STEPS))[:, None], 0)).astype(np.int16)


_BAND_PLACES = _band_places()


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points + 1, 129 + points % 127).astype(np.uint8)


def embed(texts: list[str]) -> list[np.ndarray]:
    """The sampled digits of each text's walk, from its first character past its last."""
    parts = [_classes(t) for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    at = np.cumsum(lengths + 1) - lengths - 1
    ends = at + lengths
    data = np.zeros(int(lengths.sum()) + len(parts), np.uint8)
    for begin, part in zip(at.tolist(), parts):
        data[begin:begin + len(part)] = part
    digits = np.zeros((len(STEPS), len(parts)), np.uint8)
    walking, step, sample = np.flatnonzero(lengths), 0, 0
    at = at[walking]
    while len(walking) > FEW:
        under = data[at]
        if step == STEPS[sample]:
            digits[sample, walking] = _DIGIT[under]
            sample += 1
        at += _MOVES[step % PERIOD][under]
        step += 1
        if step % 256 == 0:
            on = at < ends[walking]
            walking, at = walking[on], at[on]
    if len(walking):
        flat, moves = data.tobytes(), [row.tobytes() for row in _MOVES]
        for text, place in zip(walking.tolist(), at.tolist()):
            now, end = step, int(ends[text])
            for k in range(sample, len(STEPS)):
                if place >= end:
                    break
                wanted = int(STEPS[k])
                while now < wanted:
                    for row in moves[now % PERIOD: min(PERIOD, now % PERIOD + wanted - now)]:
                        place += row[flat[place]]
                        now += 1
                    if place >= end:
                        now = wanted
                digits[k, text] = _DIGIT[flat[place]]
    filled = (digits > 0).sum(axis=0)
    return [digits[:n, i] for i, n in enumerate(filled.tolist())]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the longer walk on which both agree, estimated from the samples; 1 for two empty texts."""
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    return float(WEIGHTS[:short][a[:short] == b[:short]].sum() / WEIGHTS[:long].sum())


def packed(digits: np.ndarray) -> bytes:
    even = np.append(digits, np.zeros(len(digits) % 2, np.uint8))
    return (even[::2] << 4 | even[1::2]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    pairs = np.frombuffer(data, np.uint8)
    digits = np.stack([pairs >> 4, pairs & 15], axis=1).ravel()
    return digits[:np.count_nonzero(digits)]


def bands(digits: np.ndarray) -> np.ndarray:
    """The keys of each row of digits (at least one, then zeros), one per band: a hash of its samples and their places."""
    places = _BAND_PLACES[np.count_nonzero(digits, axis=1) - 1].astype(np.int64)
    read = (places << 4 | np.take_along_axis(digits, places, axis=1)).astype(np.uint64).reshape(len(digits), BANDS, BAND_SAMPLES)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(digits), 1))
    for sample in range(BAND_SAMPLES):
        keys = (keys ^ read[:, :, sample]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, "
            "near_next double, part int, edge string, text string")


def _compared(rows: list[tuple], part: int) -> pa.RecordBatch:
    """One record per ``(id, text, digits, following text, its digits)``."""
    edited = [edited_text(text, following) for _, text, _, following, _ in rows]
    prints = embed(edited)
    return pa.RecordBatch.from_pylist([{
        "id": i, "n_chars": len(text), "edited_sha256": hashlib.sha256(e.encode("utf-8")).hexdigest(),
        "fingerprint": packed(own), "edited_fingerprint": packed(changed), "near_edited": likeness(own, changed),
        "near_next": likeness(own, next_digits), "part": part, "edge": None, "text": None}
        for (i, text, own, _, next_digits), e, changed in zip(rows, edited, prints)], schema=_ARROW)


_ARROW = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()),
                    ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                    ("part", pa.int32()), ("edge", pa.string()), ("text", pa.string())])


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text for the way to its neighbours."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for batch in in_pieces(batches):
        yield pa.record_batch({"id": batch.column("id"), "tie": batch.column("tie"), "text": pa.array(
            [squeeze(t.encode("utf-8")) for t in batch.column("text").to_pylist()], pa.binary())})


def _walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next one of the sorted partition; hand out the first and last for their neighbours."""
    part, held = TaskContext.get().partitionId(), None

    def edge(which: str, i: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"id": i, "part": part, "edge": which, "text": text}], schema=_ARROW)

    release = zstandard.ZstdDecompressor().decompress
    for batch in in_pieces(batches, max_bytes=2_000_000):
        ids, texts = batch.column("id").to_pylist(), [release(t).decode("utf-8") for t in batch.column("text").to_pylist()]
        own = list(zip(ids, texts, embed(texts)))
        if held is None:
            yield edge("first", ids[0], texts[0])
        else:
            own.insert(0, held)
        held = own[-1]
        if len(own) > 1:
            yield _compared([(*a, *b[1:]) for a, b in zip(own, own[1:])], part)
    if held is not None:
        yield edge("last", *held[:2])


def _walk_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        ids, texts, following = (batch.column(c).to_pylist() for c in ("id", "text", "following"))
        yield _compared(list(zip(ids, texts, embed(texts), following, embed(following))), -1)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per band of each fingerprint."""
    for batch in batches:
        if batch.num_rows:
            keys = bands(_side_by_side(batch.column("fingerprint").to_pylist()))
            yield pa.record_batch({"band": keys.ravel(), "print": np.repeat(batch.column("print").to_numpy(), BANDS)})


def _side_by_side(prints: list[bytes]) -> np.ndarray:
    """The digits of packed fingerprints as rows of one table, filled up with zeros to a whole doubling."""
    lengths = np.fromiter(map(len, prints), np.int64, len(prints))
    width = max(DENSE, -(-2 * int(lengths.max()) // PER_DOUBLING) * PER_DOUBLING) // 2
    pairs = np.zeros((len(prints), width), np.uint8)
    pairs[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(prints), np.uint8)
    return np.stack([pairs >> 4, pairs & 15], axis=2).reshape(len(prints), -1)


def _weighed(samples: np.ndarray) -> np.ndarray:
    """Weight of the samples that are set in each row; those of a doubling weigh the same."""
    counts = np.bitwise_count(np.packbits(samples, axis=1).view(np.uint32))
    return counts @ WEIGHTS[:samples.shape[1]:PER_DOUBLING]


def _smallest_near(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each band; return each with the smallest id before its own that is near enough."""
    for table in whole_groups(batches, ["band", "low", "high"]):
        n = table.num_rows
        new = np.zeros(n, bool)
        new[0] = True
        for column in ("band", "low", "high"):
            values = table.column(column).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        digits = _side_by_side(table.column("fingerprint").to_pylist())
        filled = digits > 0
        total = _weighed(filled)
        near, rows = np.full(n, -1), np.arange(n)
        while len(rows := rows[head[rows] < rows]):  # ids rise within a group: the first hit is the smallest
            other = head[rows]
            alike = _weighed((digits[rows] == digits[other]) & filled[rows])
            hit = alike / np.maximum(total[rows], total[other]) >= least
            near[rows[hit]] = other[hit]
            rows = rows[~hit]
            head[rows] += 1
        found, ids = np.flatnonzero(near >= 0), table.column("first").to_numpy()
        yield pa.record_batch({"print": table.column("print").to_numpy()[found], "first": ids[found], "near": ids[near[found]]})


def _near_ids(prints: DataFrame, min_likeness: float) -> DataFrame:
    """``fingerprint, near_id``: the smallest id of the fingerprint and those near it, where there are several ids."""
    groups = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .withColumn("print", F.xxhash64("fingerprint")), "edit-fingerprint-groups")
    banded = (groups.where(F.length("fingerprint") > 0).select("fingerprint", "print")
              .mapInArrow(_banded, "band long, print long"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod("print", blocks)
    dealt = (banded.join(shared, "band")
             .select("band", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
             .join(groups.select("print", "first", "fingerprint"), "print"))
    near = (dealt.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "first")
            .mapInArrow(partial(_smallest_near, least=min_likeness), "print long, first long, near long")
            .groupBy("print", "first").agg(F.min("near").alias("near")))
    return (groups.join(near, ["print", "first"], "left").where("near IS NOT NULL OR last > first")
            .select("fingerprint", F.coalesce("near", "first").alias("near_id")))


def edit_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_likeness: float = 0.8) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and find a near copy among the others.

    The edited copy has its second half replaced by the beginning of the next
    document in descending order of id (after the last comes the first).
    Returns one row per input row: ``id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint`` (hex), ``near_edited`` and ``near_next`` (likeness to
    the edited copy and to the next document), and ``near_id``: the smallest id
    before its own among the documents that share a band with it and have a
    likeness of at least ``min_likeness``. NULL counts as empty; its fingerprint is empty. NULL ids
    come last. Rows that repeat an id are ordered by their text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    order = [F.col("id").desc_nulls_last(), F.col("tie")]
    found = stored(rows.withColumn("tie", F.xxhash64("text")).mapInArrow(_squeeze, "id long, tie long, text binary")
                   .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_walk_partition, COMPARED),
                   "edit-fingerprints")
    edges = found.where("edge IS NOT NULL").select("part", "edge", "id", "text")
    parts = [r.part for r in edges.where("edge = 'first'").select("part").orderBy("part").collect()]  # one per partition
    following = F.broadcast(docs.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int"))
    seams = (edges.where("edge = 'last'").join(following, "part").select("id", "text", "next_part")
             .join(edges.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following")),
                   "next_part").select("id", "text", "following").mapInArrow(_walk_seams, COMPARED))
    full = found.where("edge IS NULL").union(stored(seams, "edit-fingerprint-seams")).drop("part", "edge", "text")
    near = _near_ids(full.where("id IS NOT NULL").select("id", "fingerprint"), min_likeness)
    return (full.join(near, "fingerprint", "left")
            .select("id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
                    F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
                    F.when(F.col("near_id") < F.col("id"), F.col("near_id")).alias("near_id")))
