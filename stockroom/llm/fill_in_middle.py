"""Fill-in-middle: move a middle part of a document to its end, so that a model learns to fill gaps.

Where the cuts go depends on how many units (words with the space before
them) a text has, so every text must be counted before it can be cut. Texts
share much of their content, so it is counted in chunks whose ends are set by
the content itself: a rolling hash over the last bytes ends a chunk wherever it
takes certain values, and what two texts share falls into the same chunks. A
chunk that was seen before is found in a cache by its bytes; the cache
says how many words begin in it and whether it begins and ends inside one.
From these, sums tell the units of a text, and in which chunk a cut lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, text_of
from stockroom.llm.rolling import BYTE_VALUES, RollingHash

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The rolling hash covers so many bytes and ends a chunk once in so many on average.
HASH_BYTES, CHUNK_BYTES = 16, 256
#: Bytes of chunks that a task remembers before it starts afresh.
MAX_REMEMBERED = 50_000_000

_SPACE = b" \t\n\v\f\r"
_word = re.compile(rb"[^ \t-\r]+")
_space = re.compile(rb"[ \t-\r]")


def chunk_ends(data: np.ndarray, begins: np.ndarray, hasher: RollingHash) -> np.ndarray:
    """Where the chunks of texts end that stand one after the other in ``data`` and begin at ``begins``."""
    hashes = hasher.sequences(BYTE_VALUES[data], HASH_BYTES)
    ends = np.flatnonzero(hashes % np.uint64(CHUNK_BYTES) == 0) + HASH_BYTES
    # Near a text's begin the hash would still cover the text before.
    ends = ends[ends - begins[np.searchsorted(begins, ends, side="left") - 1] >= HASH_BYTES]
    return np.unique(np.concatenate([ends, begins[1:], [len(data)]]))


def boundary_summary(chunk: bytes) -> int:
    """Words that begin in a chunk if a space stands before it, times four, plus two if it begins with a letter of a
    word, plus one if it ends with one."""
    return 4 * len(chunk.split()) + 2 * (chunk[0] not in _SPACE) + (chunk[-1] not in _SPACE)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the units of each text and cut those that aren't plain after the wanted numbers of units."""
    hasher, cache, remembered = RollingHash(), {}, 0
    for batch in in_pieces(batches, max_bytes=4_000_000):
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        whole = b"".join(texts)
        text_ends = np.cumsum(sizes)
        text_begins = text_ends - sizes
        ends = chunk_ends(np.frombuffer(whole, np.uint8), np.unique(text_begins), hasher) if whole else np.zeros(0, np.int64)
        begins = np.append(0, ends)[:len(ends)]
        found = np.empty(len(ends), np.int64)
        for i, (a, b) in enumerate(zip(begins.tolist(), ends.tolist())):
            chunk = whole[a:b]
            summary = cache.get(chunk)
            if summary is None:
                summary = cache[chunk] = boundary_summary(chunk)
                remembered += b - a
            found[i] = summary
        if remembered > MAX_REMEMBERED:
            cache, remembered = {}, 0
        goes_on = np.append(False, (found[:-1] & 1 == 1) & (found[1:] & 2 == 2))[:len(found)]
        goes_on &= ~np.isin(begins, text_begins)
        # Words that began before each chunk, counted through the whole batch.
        words = np.append(0, np.cumsum(found // 4 - goes_on))
        before = words[np.searchsorted(begins, text_begins)] if len(begins) else np.zeros(len(texts), np.int64)
        after = words[np.searchsorted(begins, text_ends)] if len(begins) else before
        n_words = after - before
        ends_in_space = np.array([t[-1:] != b"" and t[-1] in _SPACE for t in texts], bool)
        n_units = n_words + ends_in_space

        def place(i: int, units: int) -> int:
            """Where in the batch the first ``units`` units of text ``i`` end."""
            if units == 0:
                return int(text_begins[i])
            if units > n_words[i]:
                return int(text_ends[i])
            nth = int(before[i]) + units
            chunk = int(np.searchsorted(words, nth, side="left")) - 1
            skip = nth - int(words[chunk]) - 1 + int(goes_on[chunk])
            word = next(islice(_word.finditer(whole, int(begins[chunk]), int(ends[chunk])), skip, None))
            end = _space.search(whole, word.start(), int(text_ends[i]))
            return end.start() if end else int(text_ends[i])

        parts: list[list] = [[], [], []]
        for i, (plain, one, other) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("plain", "one", "other")))):
            if plain:
                cut = [None, None, None]
            else:
                n = int(n_units[i]) + 1
                a, b = (place(i, k) for k in sorted((one % n, other % n)))
                cut = [whole[text_begins[i]:a], whole[a:b], whole[b:text_ends[i]]]
            for column, part in zip(parts, cut):
                column.append(part)
        yield pa.record_batch({
            "id": batch.column("id"), "text": batch.column("text"), "n_units": pa.array(n_units, pa.int64()), "form": batch.column("form"),
            **{name: pa.array(column, pa.binary()).cast(pa.string()) for name, column in zip(("prefix", "middle", "suffix"), parts)}})


def fill_in_middle(docs: DataFrame, share: float = 0.5, suffix_first: float = 0.8, seed: int = 42, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Cut a ``share`` of the documents in three and put the middle last.

    A unit is a word with the white space before it, or white space at the end
    of a text; prefix and middle are whole numbers of units, each possibly
    none. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; the share ``suffix_first`` of those cut) or ``plain`` (unchanged).
    Returns one row per input row: ``id, n_units, form, prefix, middle, suffix,
    output``, the parts NULL where plain. Draws depend on ``seed`` and id only, so
    rows that repeat an id are treated alike, as are all without one. NULL
    counts as empty; empty texts and those that hold a marker stay plain. A very
    long text is one more row of chunks, but one task must hold it. No input, no rows.
    """
    text = text_of(text_column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("long").cast("string"), F.lit(""))), 256)

    def draw(n: int) -> Column:
        return F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")

    plain = (text == "") | (draw(2) % 100 >= round(100 * share))
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(draw(3) % 100 < round(100 * suffix_first), "spm").otherwise("psm")
    cut = (docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), form.alias("form"), plain.alias("plain"),
                       draw(0).alias("one"), draw(1).alias("other"))
           .mapInArrow(_split, "id long, text string, n_units long, form string, prefix string, middle string, suffix string"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    return cut.select("id", "n_units", "form", "prefix", "middle", "suffix", output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` has rearranged."""
    def between(first: str, second: str) -> Column:
        return F.substring_index(F.substring_index(output, second, 1), first, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
