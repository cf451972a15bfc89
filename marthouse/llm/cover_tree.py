"""Pairs of near vectors by a dual traversal of two cover trees.

A tree has nested levels whose radii halve.  The vectors below a node lie within its covering radius,
so two nodes whose centres are further apart than the limit and both radii together hold no pair, and
nothing below them is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

RADII = (1.0, 0.5, 0.25, 0.125)
PAIRS = 1 << 15
#: Two nodes with so many pairs of children have them compared by one matrix product.
DENSE = 512


class CoverTree:
    """Levels of nodes over unit vectors; node k of a level has the children ``first[k]`` to ``first[k + 1]`` of the next."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        groups = [np.arange(len(vectors))]
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for radius in (*RADII, 0.0):
            parts, first = [], [0]
            for group in groups:
                parts += self._net(group, radius)
                first.append(len(parts))
            self.levels.append((np.array([g[0] for g in groups]), self._radii(groups), np.array(first)))
            groups = parts
        self.leaves = np.array([g[0] for g in groups])

    def _net(self, group: np.ndarray, radius: float) -> list[np.ndarray]:
        """Splits a group: the first vector left becomes a centre and takes all within ``radius``."""
        if radius == 0.0 or len(group) == 1:
            return [group[k:k + 1] for k in range(len(group))]
        own = self.vectors[group]
        near, left, out = own @ own.T >= 1 - radius * radius / 2, np.ones(len(group), bool), []
        for k in range(len(group)):
            if left[k]:
                near[k, k] = True
                out.append(group[near[k] & left])
                left &= ~near[k]
        return out

    def nodes(self, level: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centres and covering radii of nodes; below the last level come single vectors."""
        if level == len(self.levels):
            return self.vectors[self.leaves[which]], np.zeros(len(which))
        return self.vectors[self.levels[level][0][which]], self.levels[level][1][which]

    def _radii(self, groups: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(g) for g in groups])
        members, centres = np.concatenate(groups), np.repeat([g[0] for g in groups], sizes)
        far = _distances(self.vectors[members], self.vectors[centres])
        return np.maximum.reduceat(far, np.cumsum(sizes) - sizes)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", a, b)))


def near_pairs(a: CoverTree, b: CoverTree, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (index in ``a``, index in ``b``) of cosine similarity ``least`` or more, in portions.

    For a tree with itself each pair comes once and none of a vector with itself.
    """
    limit = np.sqrt(2 - 2 * least) + 1e-9
    open_ = [(0, np.zeros(1, int), np.zeros(1, int))]
    while open_:
        level, x, y = open_.pop()
        if len(x) > PAIRS:
            open_ += [(level, x[k:k + PAIRS], y[k:k + PAIRS]) for k in range(0, len(x), PAIRS)]
            continue
        if level == len(a.levels):
            i, j = a.leaves[x], b.leaves[y]
            good = np.einsum("ij,ij->i", a.vectors[i], b.vectors[j]) >= least
            if a is b:
                good &= i != j
            yield i[good], j[good]
            continue
        fa, fb = a.levels[level][2], b.levels[level][2]
        wide, high = fa[x + 1] - fa[x], fb[y + 1] - fb[y]
        dense = wide * high >= DENSE
        for k in np.flatnonzero(dense):
            q = np.arange(fb[y[k]], fb[y[k] + 1])
            step = max(1, 32 * PAIRS // len(q))
            for at in range(fa[x[k]], fa[x[k] + 1], step):
                p = np.arange(at, min(at + step, fa[x[k] + 1]))
                (ca, ra), (cb, rb) = a.nodes(level + 1, p), b.nodes(level + 1, q)
                reach = limit + ra[:, None] + rb
                r, c = np.nonzero((ca @ cb.T >= 1 - reach * reach / 2) & ((a is not b) | (p[:, None] <= q)))
                if len(r):
                    open_.append((level + 1, p[r], q[c]))
        x, y, w, h = x[~dense], y[~dense], wide[~dense], high[~dense]
        total = np.cumsum(w * h)
        at = 0
        while at < len(x):
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
            size = w[at:end] * h[at:end]
            pair = np.repeat(np.arange(at, end), size)
            within = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            p, q = fa[x[pair]] + within // h[pair], fb[y[pair]] + within % h[pair]
            (ca, ra), (cb, rb) = a.nodes(level + 1, p), b.nodes(level + 1, q)
            good = (_distances(ca, cb) <= limit + ra + rb) & ((a is not b) | (p <= q))
            if good.any():
                open_.append((level + 1, p[good], q[good]))
            at = end
