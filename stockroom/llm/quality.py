"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics cover the whole text and are made in the tasks. The trees grow
on a bounded sample of labelled documents and are then flattened into arrays,
so that a task scores a batch of documents with one numpy step per tree level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_pieces, text_of

FEATURES = ("log_length", "upper", "digits", "spaces", "not_ascii", "exclaim", "bars", "signs", "stops",
            "words_per_stop", "word_length", "distinct_words", "commonest_word", "line_length", "distinct_lines",
            "repeated_line_share", "short_lines", "capitalised_words", "longest_word")


def statistics(text: str) -> list[float]:
    """The numbers named by ``FEATURES``; shares are of all bytes, words or lines."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(FEATURES)
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = len(data)
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    counts = Counter(words)
    by_line = Counter(lines)
    stops = int(byte[[33, 46, 63]].sum())
    return [
        float(np.log1p(size)), byte[65:91].sum() / size, byte[48:58].sum() / size, byte[[9, 10, 13, 32]].sum() / size,
        byte[128:].sum() / size, byte[33] / size, byte[124] / size,
        byte[[35, 36, 37, 38, 42, 60, 61, 62, 64, 94, 95, 123, 125, 126]].sum() / size, byte[46] / size,
        len(words) / (1 + stops), sum(map(len, words)) / n_words, len(counts) / n_words,
        max(counts.values(), default=0) / n_words, float(np.log1p(size / n_lines)), len(by_line) / n_lines,
        sum(len(line) * (n - 1) for line, n in by_line.items()) / max(1, len(text)),
        sum(n for line, n in by_line.items() if len(line) < 30) / n_lines,
        sum(n for w, n in counts.items() if w[0].isupper()) / n_words, float(np.log1p(max(map(len, counts), default=0))),
    ]


@dataclass
class Trees:
    """All trees in flat arrays: node ``i`` sends a row to ``left[i]`` or the node after it; leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
              min_rows: int = 10, penalty: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; splits are sought between histogram bins."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    total = np.full(len(x), base)
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots = []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, np.inf, len(nodes), len(nodes), 0.0])
        level = {roots[-1]: np.arange(len(x))}
        for d in range(depth + 1):
            below = {}
            for node, rows in level.items():
                g, h = gradient[rows].sum(), weight[rows].sum()
                best, choice = 1e-6, None
                if d < depth and len(rows) >= 2 * min_rows:
                    for f in range(x.shape[1]):
                        if not len(edges[f]):
                            continue
                        b = binned[rows, f]
                        gl = np.bincount(b, gradient[rows], bins)[:-1].cumsum()
                        hl = np.bincount(b, weight[rows], bins)[:-1].cumsum()
                        nl = np.bincount(b, minlength=bins)[:-1].cumsum()
                        gain = (gl ** 2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g ** 2 / (h + penalty))
                        gain[(nl < min_rows) | (len(rows) - nl < min_rows)] = 0
                        if gain.max() > best:
                            best, choice = gain.max(), (f, int(gain.argmax()))
                if choice is None:
                    nodes[node][4] = rate * g / (h + penalty)
                    total[rows] += nodes[node][4]
                    continue
                f, cut = choice
                low = binned[rows, f] <= cut
                nodes[node][:4] = f, edges[f][cut], len(nodes), len(nodes) + 1
                for part in (rows[low], rows[~low]):
                    below[len(nodes)] = part
                    nodes.append([0, np.inf, len(nodes), len(nodes), 0.0])
            level = below
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes))
    return Trees(np.array(roots), feature, threshold, left, right, value, base, depth)


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        rows = [statistics(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch({"label": batch.column("label"), "x": pa.array(rows, pa.list_(pa.float64()))})


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> Trees:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels must be 0 or 1; NULL labels are left out. Without any labelled
    document every text scores 0.5.
    """
    chosen = (labels.where(F.col(label_column).isNotNull())
              .select(F.col(id_column).alias("__id"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("__id"), "__id", "label").limit(max_rows))
    found = (docs.select(F.col(id_column).alias("__id"), text_of(text_column).alias("text"))
             .join(F.broadcast(chosen), "__id").select("label", "text")
             .mapInArrow(_statistics_of, "label int, x array<double>").collect())
    found.sort(key=lambda r: (r.x, r.label))  # the trees don't depend on the order in which tasks end
    x = np.array([r.x for r in found], float).reshape(len(found), len(FEATURES))
    return fit_trees(x, np.array([r.label for r in found], float))


def quality_scores(docs: DataFrame, model: Trees, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better text, to every row; it replaces a column of that name.

    NULL counts as empty, and an empty text is scored like any other.
    """
    rows = docs.drop(score_column).withColumn("__text", text_of(text_column))
    kept = [c for c in rows.columns if c != "__text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "__text"):
            x = np.array([statistics(t) for t in batch.column("__text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(model.score(x))],
                                             [*kept, score_column])

    schema = rows.select(*(F.col(f"`{c}`") for c in kept), F.lit(0.0).cast("double").alias(score_column)).schema
    for field in schema:
        field.nullable = True
    return rows.mapInArrow(score, schema)


def id_fold(column: str, folds: int) -> Column:
    """A fixed fold for each id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds
