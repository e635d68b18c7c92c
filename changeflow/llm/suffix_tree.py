"""Suffix trees over sequences of integers, for common extensions in constant time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _build(symbols: Sequence[int]) -> tuple[list, list[int], list[int]]:
    """Ukkonen's construction: each node's children by first symbol, its depth, and each leaf's suffix.

    ``symbols`` must end with a symbol that occurs nowhere else. A leaf's depth
    is not kept, an inner node has no suffix.
    """
    n = len(symbols)
    children: list[dict | None] = []
    begin: list[int] = []
    end: list[int] = []
    link: list[int] = []
    depth: list[int] = []
    suffix: list[int] = []

    def grow(below: dict | None, first: int, last: int, deep: int, whose: int) -> None:
        children.append(below)
        begin.append(first)
        end.append(last)
        link.append(0)
        depth.append(deep)
        suffix.append(whose)

    grow({}, 0, 0, 0, -1)
    node = at = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        made = 0  # the inner node that still needs its suffix link
        while waiting:
            if not length:
                at = i
            first = symbols[at]
            child = children[node].get(first)
            if child is None:
                children[node][first] = len(begin)
                grow(None, i, n, 0, i - waiting + 1)
                if made:
                    link[made] = node
                    made = 0
            else:
                size = end[child] - begin[child]
                if length >= size:
                    at += size
                    length -= size
                    node = child
                    continue
                middle = begin[child] + length
                if symbols[middle] == symbol:
                    if made:
                        link[made] = node
                    length += 1
                    break
                split = len(begin)
                children[node][first] = split
                grow({symbols[middle]: child, symbol: split + 1}, begin[child], middle, depth[node] + length, -1)
                begin[child] = middle
                grow(None, i, n, 0, i - waiting + 1)
                if made:
                    link[made] = split
                made = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - waiting + 1
    return children, depth, suffix


class SuffixTree:
    """``rank`` of every suffix in sorted order, and how far any two suffixes agree.

    The Euler tour is kept as the depth at which it turns between neighbouring
    leaves. The lowest common ancestor of two leaves is the shallowest turn
    between them, read off a table of minima over power-of-two ranges.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        """``symbols`` are not negative; an end symbol below all of them is added."""
        children, depth, suffix = _build([*symbols, -1])
        leaves, turns = [], []
        todo, turned = [0], [0]
        while todo:
            node, turn = todo.pop(), turned.pop()
            below = children[node]
            if below is None:
                leaves.append(suffix[node])
                turns.append(turn)
                continue
            ordered = sorted(below)
            for symbol in ordered[:0:-1]:
                todo.append(below[symbol])
                turned.append(depth[node])
            if ordered:
                todo.append(below[ordered[0]])
                turned.append(turn)
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._minima = [np.array(turns, np.int32)]
        span = 1
        while 2 * span <= len(leaves):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a`` and ``b``, which differ, pair by pair."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            those = level == k
            out[those] = np.minimum(self._minima[k][low[those]], self._minima[k][high[those] - (1 << int(k))])
        return out
