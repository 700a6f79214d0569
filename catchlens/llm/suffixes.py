"""Deep-shallow sorting of suffixes, up to a given depth.

A few leading characters order most suffixes: a multikey sort compares eight
bytes at a time down to a shallow depth. Suffixes that still agree share a
long prefix, which a comparison sort would read again and again. A blind trie
orders those: it keeps only the positions at which its suffixes branch, so
placing one takes a walk over branching characters and a single comparison.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3


class BlindTrie:
    """Suffixes of ``data`` by their first ``depth`` bytes; equal ones share a leaf."""

    def __init__(self, data: memoryview, depth: int):
        self.data, self.depth, self.root = data, depth, None

    def add(self, start: int) -> None:
        if self.root is None:
            self.root = [start]
            return
        node = self.root
        while isinstance(node, tuple):
            branches = node[1]
            node = branches.get(self.data[start + node[0]]) or next(iter(branches.values()))
        shared = self._shared(start, node[0])
        if shared == self.depth:
            node.append(start)
            return
        parent, node = None, self.root
        while isinstance(node, tuple) and node[0] < shared:
            parent, node = node, node[1].get(self.data[start + node[0]])
        if isinstance(node, tuple) and node[0] == shared:
            node[1][self.data[start + shared]] = [start]
            return
        other = node
        while isinstance(other, tuple):
            other = next(iter(other[1].values()))
        fork = (shared, {self.data[other[0] + shared]: node, self.data[start + shared]: [start]})
        if parent is None:
            self.root = fork
        else:
            parent[1][self.data[start + parent[0]]] = fork

    def leaves(self) -> list[list[int]]:
        """The suffixes in ascending order; those equal to ``depth`` together."""
        found, left = [], [self.root] if self.root else []
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found.append(node)
        return found

    def _shared(self, a: int, b: int) -> int:
        x, y = self.data[a : a + self.depth], self.data[b : b + self.depth]
        if x == y:
            return self.depth
        apart = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
        return self.depth - (apart.bit_length() + 7) // 8


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in the order of their first ``depth`` bytes.

    Returns them with a flag for each that says whether it equals its
    predecessor to that depth. Every suffix must have ``depth`` bytes, and
    ``depth`` must be a multiple of eight above the shallow depth.
    """
    words = np.ndarray(len(data) - 7, dtype=">u8", buffer=np.ascontiguousarray(data), strides=(1,))
    keys = [words[starts + 8 * k].astype(np.uint64) for k in range(SHALLOW_WORDS)]
    order = np.lexsort(keys[::-1])
    starts = starts[order]
    same = np.zeros(len(starts), dtype=bool)
    same[1:] = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])
    first = np.flatnonzero(~same)
    size = np.diff(np.r_[first, len(starts)])
    pairs = first[size == 2]
    left, right = starts[pairs], starts[pairs + 1]
    undecided = np.arange(len(pairs))
    for k in range(SHALLOW_WORDS, depth // 8):
        a, b = words[left[undecided] + 8 * k], words[right[undecided] + 8 * k]
        apart = a != b
        swap = pairs[undecided[a > b]]
        starts[swap], starts[swap + 1] = starts[swap + 1], starts[swap].copy()
        same[pairs[undecided[apart]] + 1] = False
        undecided = undecided[~apart]
    text = memoryview(np.ascontiguousarray(data))
    for at, n in zip(first[size > 2].tolist(), size[size > 2].tolist(), strict=True):
        trie = BlindTrie(text, depth)
        for start in starts[at : at + n].tolist():
            trie.add(start)
        leaves = trie.leaves()
        starts[at : at + n] = [x for leaf in leaves for x in leaf]
        same[at : at + n] = [k > 0 for leaf in leaves for k in range(len(leaf))]
    return starts, same
