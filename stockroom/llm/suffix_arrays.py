"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one. The last suffix isn't, as the end comes before any symbol."""
    begins = np.append(0, np.flatnonzero(text[1:] != text[:-1]) + 1)
    symbols = text[begins]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(np.append(begins, len(text))))


def _induce_by_symbol(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort all suffixes from sorted ``seeds``, one symbol's suffixes at a time.

    A suffix that has its place gives the one before it the next place among
    the suffixes with the same first symbol: larger ones from the front, then
    smaller ones from the back.
    """
    order = np.empty(len(text), np.int32)
    begin = np.cumsum(counts) - counts
    n_smaller = np.bincount(text[smaller], minlength=len(counts))
    cuts = np.append(0, np.cumsum(np.bincount(text[seeds], minlength=len(counts))))

    def give_places(sorted_suffixes: np.ndarray, wanted: bool, free: np.ndarray, step: int) -> None:
        before = sorted_suffixes[sorted_suffixes > 0] - 1
        before = before[smaller[before] == wanted]
        symbols = text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        n = np.bincount(symbols, minlength=len(counts))
        nth = np.arange(len(before)) - np.repeat(np.cumsum(n) - n, n)
        order[np.repeat(free, n) + step * nth] = before[by_symbol]
        free += step * n

    present = np.flatnonzero(counts).tolist()
    free = begin.copy()
    give_places(np.array([len(text)]), False, free, 1)
    for symbol in present:
        done = begin[symbol]
        while done < free[symbol]:  # suffixes that begin with the symbol repeated add to their own list
            now, done = order[done:free[symbol]], int(free[symbol])
            give_places(now, False, free, 1)
        give_places(seeds[cuts[symbol]:cuts[symbol + 1]], False, free, 1)
    free = begin + counts - 1
    for symbol in reversed(present):
        done = begin[symbol] + counts[symbol] - 1
        while done > free[symbol]:
            now, done = order[free[symbol] + 1:done + 1][::-1], int(free[symbol])
            give_places(now, True, free, -1)
        give_places(order[begin[symbol]:begin[symbol] + counts[symbol] - n_smaller[symbol]][::-1], True, free, -1)
    return order


def _induce_one_by_one(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The same for many different symbols with few suffixes each."""
    order, ends = [-1] * len(text), np.cumsum(counts)
    last = ends.tolist()
    for i, symbol in zip(seeds[::-1].tolist(), text[seeds[::-1]].tolist()):
        last[symbol] -= 1
        order[last[symbol]] = i
    # The symbol before each suffix, where this pass gives the one before a place. The added end answers for free places.
    in_front = np.full((2, len(text) + 1), -1, np.int64)
    in_front[smaller[:-1].astype(np.int8), np.arange(1, len(text))] = text[:-1]
    of_larger, of_smaller = in_front.tolist()
    free = (ends - counts).tolist()
    order[free[text[-1]]] = len(text) - 1
    free[text[-1]] += 1
    for i in order:  # grows ahead of the loop
        symbol = of_larger[i]
        if symbol >= 0:
            order[free[symbol]] = i - 1
            free[symbol] += 1
    last = ends.tolist()
    for at in range(len(order) - 1, -1, -1):
        i = order[at]
        symbol = of_smaller[i]
        if symbol >= 0:
            last[symbol] -= 1
            order[last[symbol]] = i - 1
    return np.array(order, np.int32)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Begins of all suffixes of an array of small whole numbers, in order.

    Suffixes are smaller or larger than the one that follows. The leftmost of
    each row of smaller ones begin the substrings that are sorted first and
    replaced by their ranks. Sorting that shorter text, the same way, puts these
    suffixes in order, which induces the order of all others in linear time.
    """
    if not len(text):
        return np.zeros(0, np.int32)
    smaller = _is_smaller(text)
    counts = np.bincount(text)
    induce: Callable = _induce_by_symbol if len(counts) <= 256 else _induce_one_by_one
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = induce(text, smaller, by_symbol, counts)
    if len(leftmost) < 2:
        return order
    number = np.full(len(text), -1, np.int32)
    number[leftmost] = np.arange(len(leftmost))
    found = order[number[order] >= 0]
    rank = np.empty(len(leftmost), np.int64)
    rank[number[found]] = np.cumsum(np.append(0, ~_equal_neighbours(text, found, leftmost, number)))
    if rank[number[found[-1]]] + 1 < len(leftmost):
        found = leftmost[suffix_array(rank)]
    return induce(text, smaller, found, counts)


def _equal_neighbours(text: np.ndarray, found: np.ndarray, leftmost: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Whether each two neighbours among the sorted substrings are equal. A substring ends where the next one begins;
    the last one, which ends with the text, equals no other."""
    length = np.append(np.diff(leftmost) + 1, 0)[number[found]]
    equal = np.zeros(len(found) - 1, bool)
    open_ = np.flatnonzero((length[1:] == length[:-1]) & (length[1:] > 0))
    offset = 0
    while len(open_):
        open_ = open_[text[found[open_] + offset] == text[found[open_ + 1] + offset]]
        offset += 1
        ended = length[open_] == offset
        equal[open_[ended]] = True
        open_ = open_[~ended]
    return equal


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of a byte array, in the order of the text: the suffix sorted before it (-1: none) and how many
    bytes the two have in common.

    If the bytes in front of both are equal too, the number is one less than
    that of the suffix before, so only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    known = np.flatnonzero(before[1:] > 0) + 1
    fresh[known] = text[known - 1] != text[before[known] - 1]
    a = np.flatnonzero(fresh & (before >= 0))
    b = before[a]
    words = np.ndarray((n + 8,), "<u8", np.append(text, np.zeros(16, np.uint8)).tobytes(), strides=(1,))
    common = np.zeros(n, np.int64)
    at, same = np.arange(len(a)), np.zeros(len(a), np.int64)
    while len(at):
        left = np.minimum(a[at] + same[at], n), np.minimum(b[at] + same[at], n)
        differ = words[left[0]] ^ words[left[1]]
        stop = differ != 0
        lowest = differ[stop] & -differ[stop].astype(np.int64).astype(np.uint64)
        same[at[stop]] += np.log2(lowest).astype(np.int64) // 8
        at = at[~stop]
        same[at] += 8
        at = at[np.maximum(a[at], b[at]) + same[at] < n]
    common[a] = np.minimum(same, n - np.maximum(a, b))
    places = np.arange(n)
    source = np.maximum.accumulate(np.where(fresh, places, 0))
    return before, np.where(before >= 0, common[source] - (places - source), 0)
