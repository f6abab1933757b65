"""Similar sets found with a tree of token bitmaps.

Every node of the tree holds the bitwise OR of its sets' token bitmaps and the
range of their sizes. Two nodes are compared before anything below them is:
when even the largest overlap their bitmaps allow is too small for their size
ranges, no pair of sets below them is looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_SETS = 32
BITS = 1 << 13


@dataclass
class Node:
    first: int
    last: int
    bits: np.ndarray
    smallest: int
    largest: int
    #: Tokens that a set of this node may have beyond its number of set bits.
    excess: int
    children: tuple[Node, ...] = ()


class SignatureTree:
    """A tree over sets of 64-bit tokens; ``sizes`` may count more tokens than a set lists.

    A set may leave out tokens that no other set has: they count in its size
    and never in an overlap.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        # Near copies mostly have the same smallest token, so they end up side by side.
        self.order = np.lexsort((sizes, [s.min() if len(s) else 0 for s in sets]))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.asarray(sizes, np.int64)[self.order]
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        nodes = [self._leaf(i, min(i + LEAF_SETS, len(sets))) for i in range(0, len(sets), LEAF_SETS)]
        while len(nodes) > 1:
            nodes = [self._join(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        self.root = nodes[0] if nodes else None

    def _leaf(self, first: int, last: int) -> Node:
        bits, excess = np.zeros(BITS, bool), 0
        for tokens in self.sets[first:last]:
            own = np.unique(tokens & np.uint64(BITS - 1)).astype(np.int64)
            bits[own] = True
            excess = max(excess, len(tokens) - len(own))
        sizes = self.sizes[first:last]
        return Node(first, last, bits, int(sizes.min()), int(sizes.max()), excess)

    @staticmethod
    def _join(nodes: list[Node]) -> Node:
        if len(nodes) == 1:
            return nodes[0]
        a, b = nodes
        return Node(
            a.first, b.last, a.bits | b.bits, min(a.smallest, b.smallest), max(a.largest, b.largest),
            max(a.excess, b.excess), (a, b),
        )

    def incidence(self, node: Node) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a leaf, and the set and the token of each of its entries.

        A table of sets by tokens would take many times the memory of the sets.
        """
        if node.first not in self._leaves:
            own = self.sets[node.first : node.last]
            tokens, column = np.unique(np.concatenate(own), return_inverse=True)
            row = np.repeat(np.arange(len(own), dtype=np.uint8), [len(s) for s in own])
            self._leaves[node.first] = tokens, row, column.astype(np.int32)
        return self._leaves[node.first]


def _sets_with(row: np.ndarray, column: np.ndarray, sets: int, tokens: int, chosen: np.ndarray) -> np.ndarray:
    """For each set of a leaf, which of the ``chosen`` of its ``tokens`` it has."""
    place = np.full(tokens, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    at = place[column]
    has = np.zeros((sets, len(chosen)), np.float32)
    has[row[at >= 0], at[at >= 0]] = 1
    return has


def _may_link(a: Node, b: Node, percent: int) -> bool:
    if 100 * a.largest < percent * b.smallest or 100 * b.largest < percent * a.smallest:
        return False
    most = int(np.count_nonzero(a.bits & b.bits)) + min(a.excess, b.excess)
    return (100 + percent) * most >= percent * (a.smallest + b.smallest)


def linking_pairs(left: SignatureTree, right: SignatureTree, percent: int, different_below: int = 0) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all sets of Jaccard similarity ``percent`` / 100 or more.

    Not every similar pair is returned, but any two similar sets are
    connected over returned pairs. ``left`` and ``right`` may be one tree. Sets of
    fewer tokens than ``different_below`` that seem equal are taken for different ones.
    """
    if left.root is None or right.root is None:
        return []
    same, shift = left is right, 0 if left is right else len(left.sets)
    group = np.arange(shift + len(right.sets))
    links, stack = [], [(left.root, right.root)]
    while stack:
        a, b = stack.pop()
        in_a, in_b = group[a.first : a.last], group[shift + b.first : shift + b.last]
        if (in_a == in_a[0]).all() and (in_b == in_a[0]).all() and (a is not b or len(in_a) == 1):
            continue
        if not _may_link(a, b, percent):
            continue
        if a.children and (not b.children or a.last - a.first >= b.last - b.first):
            if same and a is b:
                one, two = a.children
                stack += [(one, two), (one, one), (two, two)]
            else:
                stack += [(x, b) for x in a.children]
            continue
        if b.children:
            stack += [(a, x) for x in b.children]
            continue
        tokens_a, *entries_a = left.incidence(a)
        tokens_b, *entries_b = right.incidence(b)
        _, at_a, at_b = np.intersect1d(tokens_a, tokens_b, assume_unique=True, return_indices=True)
        has_a = _sets_with(*entries_a, a.last - a.first, len(tokens_a), at_a)
        has_b = _sets_with(*entries_b, b.last - b.first, len(tokens_b), at_b)
        overlap = np.rint(has_a @ has_b.T).astype(np.int64)
        total = left.sizes[a.first : a.last, None] + right.sizes[None, b.first : b.last]
        similar = ((100 + percent) * overlap >= percent * total) & ((2 * overlap < total) | (total >= 2 * different_below))
        while True:
            i, j = np.nonzero(similar & (group[a.first : a.last, None] != group[None, shift + b.first : shift + b.last]))
            if not len(i):
                break
            x, y = a.first + i[0], b.first + j[0]
            links.append((int(left.order[x]), int(right.order[y])))
            group[group == group[shift + y]] = group[x]
    return links
