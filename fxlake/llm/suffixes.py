"""Ordering byte strings by deep-shallow sorting."""

from __future__ import annotations

import numpy as np

#: Bytes that sorting by words compares before blind tries take over.
SHALLOW = 64


class BlindTrie:
    """A trie over equally long strings that knows only where they branch.

    A string is first led down by the branching bytes alone, whatever lies
    between them; one comparison with the leaf it meets then shows where it
    really departs.
    """

    def __init__(self, rows: list[bytes]):
        self.rows, self.root = rows, None

    def add(self, index: int) -> None:
        text, node = self.rows[index], self.root
        if node is None:
            self.root = [index]
            return
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(text[depth]) or next(iter(children.values()))
        other = self.rows[node[0]]
        if other == text:
            node.append(index)
            return
        split = _common(text, other)
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < split:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == split:
            node[1][text[split]] = [index]
            return
        branch = (split, {other[split]: node, text[split]: [index]})
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch

    def ordered(self) -> list[int]:
        found, ahead = [], [self.root]
        while ahead:
            node = ahead.pop()
            if isinstance(node, tuple):
                ahead += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found += node
        return found


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two different strings share at their start."""
    low, high = 0, len(a)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def deep_shallow_order(table: np.ndarray) -> np.ndarray:
    """The row numbers of a byte matrix in lexicographic order of the rows.

    The rows are sorted by eight bytes at a time, each time within groups that
    agree so far.  Groups that still agree at :data:`SHALLOW` bytes have
    long common prefixes, which a blind trie skips.
    """
    count, width = table.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = table
    words = padded.view(">u8").astype(np.uint64)
    order, group = np.arange(count), np.zeros(count, np.int64)
    for k in range(min(SHALLOW // 8, words.shape[1])):
        key = words[order, k]
        order = order[np.lexsort((key, group))]
        key = words[order, k]
        group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
    if width > SHALLOW and count:
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        for start, stop in zip(starts, np.r_[starts[1:], count]):
            if stop - start > 1:
                trie = BlindTrie([table[i].tobytes() for i in order[start:stop]])
                for i in range(stop - start):
                    trie.add(i)
                order[start:stop] = order[start:stop][trie.ordered()]
    return order


def prefix_classes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in order, and how many bytes each shares with the one before it."""
    order = deep_shallow_order(table)
    rows = table[order]
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), table.shape[1]) if len(rows) > 1 else np.empty(0, np.int64)
    return order, np.r_[-1, shared][:len(rows)]
