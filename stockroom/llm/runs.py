"""Periodic runs: stretches of text that repeat the same words over and over.

The run in which a word sequence repeats is found from its Lyndon root, a
period that is smaller than all its own suffixes. Every run holds one, which
reaches from its first word to the next smaller (or, with the order turned
round, larger) suffix. So each position gives two candidates, and how far a
candidate's period goes on in both directions is read from suffix trees of
the text and of its reversal.

Most texts have no run at all. A run repeats every short word sequence inside
it, so only stretches in which all of these occur again go into trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, text_of
from stockroom.llm.rolling import RollingHash, scattered
from stockroom.llm.suffix_trees import SuffixTree


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank, or -1."""
    result, open_ = [-1] * len(rank), []
    ranks = rank.tolist()
    for i, r in enumerate(ranks):
        while open_ and ranks[open_[-1]] > r:
            result[open_.pop()] = i
        open_.append(i)
    return np.array(result)


def periodic_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """``(start, length, period)`` of every run in an array of word numbers, by start and period.

    A run is as long as its smallest period allows, at least ``min_words``, and
    repeats that ``min_repeats`` times or more.
    """
    n = len(words)
    words = np.unique(words, return_inverse=True)[1]
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    found = []
    for rank in (ahead.rank, -ahead.rank):
        end = _next_smaller(rank)
        start = np.flatnonzero(end >= 0)
        end = end[start]
        right = ahead.common(start, end)
        left = back.common(n - start, n - end)
        found.append(np.stack([start - left, end - start + left + right, end - start], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[(runs[:, 1] >= min_words) & (runs[:, 1] >= min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(codes: np.ndarray, begins: np.ndarray, hasher: RollingHash, min_words: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches of the texts beginning at ``begins`` in which every short word sequence occurs again in the text."""
    k = max(1, min_words // min_repeats)  # no longer than what a run has beyond its first two periods
    hashes = hasher.sequences(scattered(codes.astype(np.uint64) + np.uint64(1)), k)
    if not len(hashes):
        return
    places = np.arange(len(hashes))
    text = np.searchsorted(begins, places, side="right")
    hashes ^= scattered(text.astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= places + k <= np.append(begins[1:], len(codes))[text - 1]
    goes_on = again[1:] & again[:-1] & (text[1:] == text[:-1])
    first, last = np.flatnonzero(again & ~np.append(False, goes_on)), np.flatnonzero(again & ~np.append(goes_on, False))
    long_enough = last - first + k >= min_words
    yield from zip(first[long_enough].tolist(), (last[long_enough] + k).tolist())


def _find(batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash()
    for batch in in_pieces(batches, max_bytes=4_000_000):
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        texts = [t.encode().split() for t in batch.column("text").to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter((number[w] for words in texts for w in words), np.int64, int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        runs: dict[int, list[np.ndarray]] = {}
        for a, b in _stretches(codes, begins, hasher, min_words, min_repeats):
            text = int(np.searchsorted(begins, a, side="right")) - 1
            found = periodic_runs(codes[a:b], min_words, min_repeats)
            if len(found):
                runs.setdefault(text, []).append(found + [a - begins[text], 0, 0])
        kept, all_runs = [], []
        for i, words in enumerate(texts):
            own = np.concatenate(runs[i]) if i in runs else np.zeros((0, 3), np.int64)
            if len(own):
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, own[:, 0] + own[:, 2], 1)
                np.subtract.at(change, own[:, 0] + own[:, 1], 1)
                words = [words[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            kept.append(b" ".join(words).decode())
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
        yield pa.record_batch({
            "id": batch.column("id"), "n_words": pa.array(sizes),
            "runs": pa.array(all_runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
            "collapsed_text": pa.array(kept, pa.string())})


def without_periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and leave one period of each.

    Words end at ASCII white space and are compared as they are. A run is a
    stretch of at least ``min_words`` words and ``min_repeats`` (3 or more)
    periods that no neighbouring word extends. Returns one row per input row: ``id,
    n_words, runs, collapsed_text``; ``runs`` lists ``start`` (word number from
    0), ``length`` and smallest ``period`` by start, then period. The collapsed
    text lacks the words that some run holds beyond its first period, and has
    single spaces. NULL has no words; rows that repeat an id stay apart; other
    columns are ignored; no input, no rows. One task must hold a very long text,
    and the trees of its longest repetitive stretch take about 1 KB per word.
    """
    if min_repeats < 3:
        raise ValueError(f"min_repeats must be at least 3, not {min_repeats}")
    return (docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
            .mapInArrow(partial(_find, min_words=min_words, min_repeats=min_repeats),
                        "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"))
