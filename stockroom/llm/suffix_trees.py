"""Suffix trees that tell in constant time how far two suffixes of a sequence agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 0, with an Euler tour for lowest common ancestors.

    ``rank`` holds the place of each suffix in order; the empty suffix at the
    end is one of them and the largest. The tour is kept where it turns from one
    leaf to the next: the shallowest node there is their lowest common ancestor.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self._leaves, turns = self._tour(*self._build(sequence))
        self.rank = np.empty(len(self._leaves), np.int64)
        self.rank[self._leaves] = np.arange(len(self._leaves))
        self._shallowest = [turns]  # over 1, 2, 4, ... turns
        width = 1
        while 2 * width <= len(turns):
            last = self._shallowest[-1]
            self._shallowest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    @staticmethod
    def _build(sequence: np.ndarray) -> tuple[dict[int, int], int, list[int], list[int]]:
        """Edges (by node and first symbol), the number of symbols, and where each node's label begins and ends."""
        size = int(sequence.max(initial=-1)) + 2
        text = [*sequence.tolist(), size - 1]  # closed by a symbol of its own, so that every suffix ends in a leaf
        n = len(text)
        edges: dict[int, int] = {}
        begin, end, link = [0], [0], [0]
        node = edge = depth = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            new = 0
            while waiting:
                if not depth:
                    edge = i
                at = node * size + text[edge]
                child = edges.get(at)
                if child is None:
                    edges[at] = len(begin)
                    begin.append(i)
                    end.append(n)
                    link.append(0)
                    if new:
                        link[new] = node
                        new = 0
                else:
                    start = begin[child]
                    length = end[child] - start
                    if depth >= length:
                        edge += length
                        depth -= length
                        node = child
                        continue
                    if text[start + depth] == symbol:
                        depth += 1
                        if new:
                            link[new] = node
                        break
                    middle = len(begin)  # the edge forks here
                    begin += (start, i)
                    end += (start + depth, n)
                    link += (0, 0)
                    edges[at] = middle
                    edges[middle * size + symbol] = middle + 1
                    begin[child] = start + depth
                    edges[middle * size + text[start + depth]] = child
                    if new:
                        link[new] = middle
                    new = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = i - waiting + 1
        return edges, size, begin, end

    @staticmethod
    def _tour(edges: dict[int, int], size: int, begin: list[int], end: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of their leaves, and the depth of the turn before each."""
        at, child = np.fromiter(edges, np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(-at)  # the first child is taken off the stack last pushed
        children: list[list[int]] = [[] for _ in begin]
        for parent, node in zip((at[order] // size).tolist(), child[order].tolist()):
            children[parent].append(node)
        n = end[edges[size - 1]]
        suffixes, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, above, turn = stack.pop()
            depth = above + end[node] - begin[node]
            below = children[node]
            if below:
                stack += [(c, depth, depth) for c in below[:-1]]
                stack.append((below[-1], depth, turn))  # reached without coming back here
            else:
                suffixes.append(n - depth)
                turns.append(turn)
        return np.array(suffixes), np.array(turns)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (never the same) have in common."""
        low, high = np.sort((self.rank[a], self.rank[b]), axis=0)
        low += 1
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        result = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            result[own] = np.minimum(self._shallowest[k][low[own]], self._shallowest[k][high[own] + 1 - (1 << k)])
        return result
