"""Find linked pairs of similar sets with signature trees: the part of the similarity join that runs inside a task.

Each set has a bitmap of its hashed elements. A tree node combines the bitmaps of what is below it with OR and keeps
the range of set sizes. Two trees are traversed together from their roots; a pair of nodes is dropped if even the
largest overlap that its bitmaps and sizes allow is too small for any pair of sets below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 4096


class SignatureTree:
    """Levels of (bitmaps, least size, largest size, surplus); level 0 holds the sets themselves.

    A set's surplus is its size minus its set bits: so many of its elements may share a bit with another one.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        words = np.zeros((len(sets), bits // 64), np.uint64)
        for row, elements in enumerate(sets):
            place = elements.view(np.uint64) % np.uint64(bits)
            np.bitwise_or.at(words[row], (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        sizes = np.array([len(x) for x in sets], np.int64)
        surplus = sizes - np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        self.levels = [(words, sizes, sizes, surplus)]
        while len(self.levels[-1][0]) > 1:
            words, least, largest, surplus = self.levels[-1]
            starts = np.arange(0, len(words), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(words, starts), np.minimum.reduceat(least, starts),
                np.maximum.reduceat(largest, starts), np.maximum.reduceat(surplus, starts),
            ))


def may_link(one, i: np.ndarray, other, j: np.ndarray, threshold: float) -> np.ndarray:
    """Whether some pair of sets below the nodes can reach the threshold."""
    common = np.bitwise_count(one[0][i] & other[0][j]).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(common + np.minimum(one[3][i], other[3][j]), np.minimum(one[2][i], other[2][j]))
    # Jaccard >= t means overlap >= t / (1 + t) * (size + size); sizes themselves may differ by a factor of t.
    needed = (one[1][i] + other[1][j]) * (threshold / (1 + threshold))
    close = np.minimum(one[2][i], other[2][j]) >= threshold * np.maximum(one[1][i], other[1][j]) - 1e-6
    return (overlap >= needed - 1e-6) & close


def candidates(one: SignatureTree, other: SignatureTree, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets (positions in the two trees) that no node above them rules out, in batches.

    With one tree on both sides, each pair comes once, the smaller position first.
    """
    top = max(len(one.levels), len(other.levels)) - 1
    at = lambda tree, level: tree.levels[min(level, len(tree.levels) - 1)]
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > PAIRS_AT_ONCE:
            stack += [(level, i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]) for k in range(0, len(i), PAIRS_AT_ONCE)][::-1]
            continue
        keep = may_link(at(one, level), i, at(other, level), j, threshold)
        i, j = i[keep], j[keep]
        if level and len(i):
            i, j = children(one, level, i), children(other, level, j)
            a = np.repeat(i, j.shape[1], axis=1).ravel()
            b = np.tile(j, (1, i.shape[1])).ravel()
            real = (a < len(at(one, level - 1)[0])) & (b < len(at(other, level - 1)[0]))
            if one is other:
                real &= a <= b
            stack.append((level - 1, a[real], b[real]))
        elif len(i):
            yield (i[i < j], j[i < j]) if one is other else (i, j)


def children(tree: SignatureTree, level: int, nodes: np.ndarray) -> np.ndarray:
    """The nodes one level down, a row each; a tree that is lower than the other one waits at its root."""
    return nodes[:, None] * FANOUT + np.arange(FANOUT) if level < len(tree.levels) else nodes[:, None]


class Overlaps:
    """Exact sizes of intersections of one set with many; `names` are the numbers by which the sets are asked for."""

    def __init__(self, sets: list[np.ndarray], names: np.ndarray):
        lengths = np.array([len(x) for x in sets], np.int64)
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)
        self.places = dict(zip(names.tolist(), np.split(places, np.cumsum(lengths)[:-1])))
        self.sizes = np.zeros(int(names.max()) + 1, np.int64)
        self.sizes[names] = lengths

    def of(self, one: int, others: np.ndarray) -> np.ndarray:
        self.marked[self.places[one]] = True
        starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        found = np.add.reduceat(self.marked[np.concatenate([self.places[j] for j in others.tolist()])], starts, dtype=np.int64)
        self.marked[self.places[one]] = False
        return found


def spanning_links(sets: list[np.ndarray], right: np.ndarray, per_cent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets which chains of similar sets connect; pairs already connected are skipped.

    `sets` are sorted arrays of distinct hashes. `right` marks sets to compare with the unmarked ones only; with no
    mark, all are compared with each other. Sets of different `known` groups are never compared.
    """
    links, parent = [], np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for group in np.split(order := np.argsort(known, kind="stable"), np.flatnonzero(np.diff(known[order])) + 1):
        group = group[np.argsort([len(sets[i]) for i in group], kind="stable")]
        sides = [group[~right[group]], group[right[group]]] if right.any() else [group, group]
        if min(map(len, sides)) == 0 or len(group) < 2:
            continue
        bits = max(512, 1 << int(4 * max(len(sets[i]) for i in group) - 1).bit_length())
        one = SignatureTree([sets[i] for i in sides[0]], bits)
        other = SignatureTree([sets[i] for i in sides[1]], bits) if right.any() else one
        overlaps = Overlaps([sets[i] for i in group], group)
        for a, b in candidates(one, other, per_cent / 100):
            a, b = sides[0][a], sides[1][b]
            while not np.array_equal(parent, up := parent[parent]):
                parent[:] = up
            apart = parent[a] != parent[b]
            a, b = a[apart], b[apart]
            for i in np.unique(a).tolist():
                others = b[a == i]
                both = overlaps.of(i, others)
                close = 100 * both >= per_cent * (len(sets[i]) + overlaps.sizes[others] - both)
                for j in others[close].tolist():
                    if (x := root(i)) != (y := root(j)):
                        parent[max(x, y)] = min(x, y)
                        links.append((i, j))
    return links
