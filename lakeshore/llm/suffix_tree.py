"""Suffix trees of word sequences, for questions about how far two places agree."""

from __future__ import annotations

import numpy as np


def build_edges(text: list[int]) -> tuple[dict[int, int], int, list[int], list[int]]:
    """Build the tree from left to right, each new symbol extending all suffixes at once.

    ``text`` ends in a symbol that it has nowhere else. Returns the edges, as a map from
    ``node * width + first symbol`` to the child, then ``width``, and where the edge into
    each node begins and ends in the text. The root is node 0.
    """
    width, open_end = max(text) + 1, len(text)
    begin, end, link, edges = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        newest = 0  # a node split off for this symbol whose suffix link is still open
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i)
                end.append(open_end)
                link.append(0)
                if newest:
                    link[newest] = node
                    newest = 0
            else:
                first = begin[child]
                span = end[child] - first
                if length >= span:
                    node = child
                    edge += span
                    length -= span
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if newest:
                        link[newest] = node
                    break
                split = edges[key] = len(begin)
                begin += (first, i)
                end += (first + length, open_end)
                link += (0, 0)
                begin[child] = first + length
                edges[split * width + text[first + length]] = child
                edges[split * width + symbol] = split + 1
                if newest:
                    link[newest] = split
                newest = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, width, begin, end


class SuffixTree:
    """The suffixes of a sequence of positive integers, in the order of its suffix tree.

    ``rank`` is each suffix's place in dictionary order and ``downward``, made if ``both``, its
    place when larger symbols come first; either way a suffix comes after its own beginnings.
    ``common`` tells in constant time how many symbols two suffixes share: the depth of
    their leaves' lowest common ancestor, which is the least depth that a tour of the tree
    passes between the two leaves.
    """

    def __init__(self, symbols: np.ndarray, both: bool = False) -> None:
        self.size = len(symbols)
        edges, width, begin, end = build_edges([*symbols.tolist(), 0])  # 0 sorts before all symbols
        spans = (np.array(end) - np.array(begin)).tolist()
        keys, nodes = np.fromiter(edges.keys(), np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        del edges, begin, end
        up = np.argsort(keys)
        inner = np.zeros(len(spans) + 1, np.int64)
        np.add.at(inner, keys // width + 1, 1)
        first = np.cumsum(inner).tolist()
        leaves, between = self.tour(nodes[up].tolist(), first, spans)
        self.rank = self.places(leaves)
        if both:
            down = np.lexsort((np.where(keys % width, -keys, -width - keys), keys // width))
            self.downward = self.places(self.tour(nodes[down].tolist(), first, spans)[0])
        self.least = [np.array(between, np.int32)]
        while 2 << len(self.least) - 1 <= len(leaves):
            row, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-step], row[step:]))

    def places(self, leaves: list[int]) -> np.ndarray:
        """From the depths of the leaves in order to the order of the suffixes."""
        rank = np.empty(self.size + 1, np.int64)
        rank[self.size + 1 - np.array(leaves)] = np.arange(self.size + 1)
        return rank

    @staticmethod
    def tour(children: list[int], first: list[int], spans: list[int]) -> tuple[list[int], list[int]]:
        """The depth of every leaf, and the least depth passed between it and the leaf before.

        The children of node ``i`` are ``children[first[i]:first[i + 1]]``.
        """
        leaves, between, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, least = stack.pop()
            low, high = first[node], first[node + 1]
            if low == high:
                leaves.append(depth)
                between.append(least)
                continue
            for child in children[high - 1:low:-1]:
                stack.append((child, depth + spans[child], depth))
            child = children[low]
            stack.append((child, depth + spans[child], least))
        return leaves, between

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of symbols that the suffixes from ``i`` and from ``j`` share; i and j differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            on = level == k
            out[on] = np.minimum(self.least[k][low[on]], self.least[k][high[on] - (1 << k)])
        return out
