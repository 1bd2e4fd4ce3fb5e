"""Language identification by cross-parsing entropy.

A suffix automaton of sample text for each language knows every string that
occurs in the sample. A text is cut into phrases, each the longest match from
where the last one ended. The better a sample knows the language, the fewer
phrases (weighed by the logarithm of the sample's length) the text needs.

Automata are flat transition arrays, and the texts of a batch walk through
all of them side by side, one character per numpy step. Every text is parsed
as a whole, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, text_of

#: Letters in lower case; bytes beyond ASCII stay; everything else separates words.
_FOLD = bytes(b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
#: Texts are parsed side by side as long as this many go on; the longest are then finished one by one.
SIDE_BY_SIDE = 32


def folded(text: str) -> bytes:
    return b" ".join(text.encode("utf-8", "surrogatepass").translate(_FOLD).split())


def suffix_automaton(codes: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is its start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = twin
                    p = link[p]
        last = new
    return steps


@dataclass
class LanguageModel:
    """``table[state + code]`` is the next state (states are multiples of the alphabet's size), or, where the phrase
    ends, minus the state after the character begins the next one."""

    languages: list[str]
    code_of: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    log_length: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, bytes]) -> LanguageModel:
        """``samples`` holds folded text by language."""
        languages = sorted(samples)
        seen = sorted({b for s in samples.values() for b in s})
        code_of = np.zeros(256, np.uint8)  # 0: not in any sample
        code_of[seen] = np.arange(1, len(seen) + 1)
        size = len(seen) + 1
        tables, starts, offset = [np.zeros((1, size), np.int32)], [], 1
        for language in languages:
            steps = suffix_automaton(code_of[np.frombuffer(samples[language], np.uint8)].tobytes())
            begin = np.full(size, offset)
            for code, state in steps[0].items():
                begin[code] = offset + state
            table = np.tile(-begin, (len(steps), 1))
            for state, row in enumerate(steps[1:], 1):  # the start only begins phrases
                for code, target in row.items():
                    table[state, code] = offset + target
            tables.append(table)
            starts.append(offset * size)
            offset += len(steps)
        return cls(languages, code_of, (np.concatenate(tables) * size).astype(np.int32).ravel(),
                   np.array(starts, np.int32), np.log2([len(samples[x]) + 2 for x in languages]))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        codes = self.code_of[np.frombuffer(b"".join(texts), np.uint8)]
        begins = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        together = int(lengths[SIDE_BY_SIDE - 1]) if len(texts) >= SIDE_BY_SIDE else 0
        going_on = np.searchsorted(-lengths, -np.arange(together), side="left")  # texts longer than each position
        state = np.repeat(self.starts[:, None], len(texts), axis=1)
        count = np.zeros(state.shape, np.int64)
        for position, n in enumerate(going_on.tolist()):
            there = self.table[state[:, :n] + codes[begins[:n] + position]]
            count[:, :n] += there < 0
            state[:, :n] = np.abs(there)
        table = memoryview(self.table)
        for i in range(min(SIDE_BY_SIDE, len(texts))):
            rest = codes[begins[i] + together:begins[i] + lengths[i]].tobytes()
            for k in range(len(self.languages)):
                at, phrases = int(state[k, i]), 0
                for code in rest:
                    at = table[at + code]
                    if at < 0:
                        at = -at
                        phrases += 1
                count[k, i] += phrases
        result = np.empty((len(texts), len(self.languages)))
        result[order] = count.T
        return result

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each text; ``und`` and 0 without a letter."""
        cost = self.phrases([folded(t) for t in texts]) * self.log_length
        best = cost.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(cost.min(axis=1)[:, None] - cost, -60)).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return [self.languages[b] if ok else "und" for b, ok in zip(best, lettered)], np.where(lettered, score, 0.0)


def fit_languages(docs: DataFrame, documents_each: int = 50, bytes_each: int = 20_000, id_column: str = "doc_id",
                  text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from up to ``documents_each`` documents and ``bytes_each`` bytes of each language.

    Documents are chosen by a hash of their id and give equal parts. Rows
    without a language are left out.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (docs.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("lang"))
              .where("lang IS NOT NULL AND id IS NOT NULL")
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= documents_each)
              .select(F.col("id").alias("__id"), F.col("lang").alias("__lang")).distinct())
    rows = (docs.select(F.col(id_column).alias("__id"), F.col(language_column).cast("string").alias("__lang"),
                        F.substring(text_of(text_column), 1, bytes_each).alias("text"))
            .join(F.broadcast(chosen), ["__id", "__lang"]).select("__lang", "text").collect())
    texts: dict[str, list[bytes]] = {}
    for language, text in sorted(rows):
        texts.setdefault(language, []).append(folded(text))
    samples = {}
    for language, own in texts.items():
        sample, left = [], bytes_each
        for n, text in enumerate(sorted(own, key=len)):  # what short texts leave over goes to longer ones
            sample.append(text[:left // (len(own) - n)])
            left -= len(sample[-1])
        samples[language] = b" ".join(sample)
    return LanguageModel.fit(samples)


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row, from the whole text alone.

    ``und`` with score 0 where the text is NULL or has no letter, or where
    nothing was learned. Among equals the first language in order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the languages' sample size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = batch.column("text").to_pylist()
            names, score = shared.value.predict(texts) if shared.value.languages else (["und"] * len(texts), np.zeros(len(texts)))
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(score)})

    return (docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
            .mapInArrow(predict, "id long, lang_pred string, score double"))
