"""Token counts by rank-synchronous merging of ragged arrays.

The distinct pre-tokens of a batch lie in one flat array of symbols. In each
round every sequence merges all places of its own lowest-ranked pair at once,
until no sequence has a pair left; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, text_of
from stockroom.llm.pretokens import is_latin1, pretokens

NO_PAIR = np.iinfo(np.int32).max
#: Counts of pre-tokens that a Python worker remembers before it starts afresh.
MAX_REMEMBERED = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """Merge ranks of a byte-level BPE ``tokenizer.json``, for arrays of symbols."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.byte_ids = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each (non-empty) piece."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbol = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        rank = np.full(len(symbol), NO_PAIR, np.int32)  # of the pair that begins at each symbol
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self.rank(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = lowest < NO_PAIR
            if not live.all():  # finished sequences leave
                symbol, owner, rank, lowest = symbol[live], owner[live], rank[live], lowest[live]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == lowest)
            # Of overlapping places (a symbol repeated) every second one merges, from the left.
            begin = np.append(True, np.diff(at) != 1)
            run = at[np.maximum.accumulate(np.where(begin, np.arange(len(at)), 0))]
            at = at[(at - run) % 2 == 0]
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbol, owner, rank = symbol[keep], owner[keep], rank[keep]
            stale = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
            rank[stale] = NO_PAIR
            stale = stale[stale + 1 < len(symbol)]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self.rank(symbol[stale], symbol[stale + 1])
        return counts

    def split(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of ``text`` and the number of special tokens in it."""
        parts = [text]
        for special in self.specials:
            parts = [piece for part in parts for piece in part.split(special)]
        pieces: list[str] = []
        for part in parts:
            pieces += pretokens(part) if is_latin1(part) else self.library_split(part)
        return pieces, len(parts) - 1

    @staticmethod
    def library_split(text: str) -> list[str]:
        """Split by the tokenizer library's own character classes, which lag behind in newly added scripts."""
        from tokenizers import pre_tokenizers

        found = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in found]

    def count_texts(self, texts: list[str]) -> np.ndarray:
        split = [self.split(t) for t in texts]
        known = self.known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        new = [w for w in {w for pieces, _ in split for w in pieces} if w not in known]
        if new:
            known.update(zip(new, self.count([w.encode("utf-8") for w in new]).tolist()))
        return np.array([sum(map(known.__getitem__, pieces)) + specials for pieces, specials in split], np.int64)


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Number of tokens of each text for a byte-level BPE ``tokenizer.json``.

    Returns one row per input row: ``id, n_bytes, n_tokens``. No tokens are
    added at the ends; the string of a special token inside a text counts as
    that one token. NULL counts as empty, which has no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        table = docs.sparkSession.sparkContext.broadcast(MergeTable(f.read()))  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, max_bytes=2_000_000):
            found = table.value.count_texts(batch.column("text").to_pylist())
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(found)})

    text = text_of(text_column)
    return (docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, "id long, n_bytes long, n_tokens long"))
