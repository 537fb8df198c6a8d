"""Metric trees over integer points, and exact nearest-entry assignment of whole balls.

A tree is built from the middle out. Anchors are spread first: each new one is the point
farthest from its anchor, and takes over the points that are nearer to it. Balls around
neighbouring anchors are then joined upwards to one root, and every anchor's own points are
divided the same way downwards. Each ball caches the number and the sum of its points.

To assign all points to their nearest entries, each ball inherits the candidate entries of the
ball above it and strikes off those that can't be nearest to any of its points. A ball with one
entry left is wholly owned: its cached sums count, its points aren't looked at.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

#: Points of a ball that is not divided further.
LEAF = 24


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all points and entries; exact for whole numbers."""
    gaps = points[:, None, :] - entries[None, :, :]
    return np.einsum("ijk,ijk->ij", gaps, gaps)


def spread_anchors(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of at most ``count`` anchors and, for every point, the number of its anchor."""
    anchors = [0]
    owner = np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) < count:
        far = int(distance.argmax())
        if distance[far] == 0:
            break  # only copies are left
        between = np.sqrt(((points[anchors] - points[far]) ** 2).sum(axis=1))
        # A point nearer to its anchor than half the way to the new one can't change sides.
        near = np.flatnonzero(distance > between[owner] / 2)
        new = np.sqrt(((points[near] - points[far]) ** 2).sum(axis=1))
        won = new < distance[near]
        owner[near[won]], distance[near[won]] = len(anchors), new[won]
        anchors.append(far)
    return np.array(anchors), owner


def _join_order(centres: np.ndarray, radii: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of balls to join until one is left, smallest joint ball first; it takes the first one's place."""
    centres, radii = centres.copy(), radii.copy()
    reach = np.sqrt(_squares(centres, centres)) + radii[:, None] + radii[None, :]
    np.fill_diagonal(reach, np.inf)
    alive = np.ones(len(centres), bool)
    pairs = []
    for _ in range(len(centres) - 1):
        a, b = divmod(int(reach.argmin()), len(centres))
        pairs.append((a, b))
        gap = np.sqrt(((centres[a] - centres[b]) ** 2).sum())
        radius = max((gap + radii[a] + radii[b]) / 2, radii[a], radii[b])
        if gap > 0:
            centres[a] += (centres[b] - centres[a]) * min((radius - radii[a]) / gap, 1)
        radii[a], alive[b] = radius, False
        row = np.where(alive, np.sqrt(((centres - centres[a]) ** 2).sum(axis=1)) + radii + radius, np.inf)
        row[a] = np.inf
        reach[a, :], reach[:, a] = row, row
        reach[b, :], reach[:, b] = np.inf, np.inf
    return pairs


@dataclass
class MetricTree:
    """Balls in arrays: node i holds ``points[start[i]:end[i]]``; its children are left[i] and right[i] (or -1)."""

    points: np.ndarray
    places: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> MetricTree:
        """A tree over the rows of a table of 64-bit whole numbers."""
        order: list[np.ndarray] = []
        nodes: list[list[int]] = []  # start, end, left, right
        filled = 0

        def leaf(places: np.ndarray) -> int:
            nonlocal filled
            order.append(places)
            nodes.append([filled, filled + len(places), -1, -1])
            filled += len(places)
            return len(nodes) - 1

        def divide(places: np.ndarray) -> int:
            if len(places) <= LEAF:
                return leaf(places)
            mine = points[places].astype(float)
            anchors, owner = spread_anchors(mine, max(2, int(len(places) ** 0.5)))
            if len(anchors) == 1:
                return leaf(places)
            distance = np.sqrt(((mine - mine[anchors[owner]]) ** 2).sum(axis=1))
            radii = np.zeros(len(anchors))
            np.maximum.at(radii, owner, distance)
            groups = np.split(places[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
            trees: dict[int, object] = dict(enumerate(groups))
            for a, b in _join_order(mine[anchors], radii):
                trees[a] = (trees[a], trees.pop(b))
            return build_joined(trees.popitem()[1])

        def build_joined(tree) -> int:
            """Lay the joined balls out depth first, so that each ball's points lie together."""
            todo, done = [(tree, False)], []
            while todo:
                item, joined = todo.pop()
                if not isinstance(item, tuple):
                    done.append(divide(item))
                elif joined:
                    right, left = done.pop(), done.pop()
                    nodes.append([nodes[left][0], nodes[right][1], left, right])
                    done.append(len(nodes) - 1)
                else:
                    todo += [(item, True), (item[1], False), (item[0], False)]
            return done[0]

        divide(np.arange(len(points)))
        places = np.concatenate(order)
        ordered = points[places]
        start, end, left, right = np.array(nodes, np.int64).T
        running = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(ordered, axis=0)))
        sums = running[end] - running[start]
        centre = sums / (end - start)[:, None]
        radius = np.array([np.sqrt(((ordered[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, end, centre)])
        return cls(ordered, places, start, end, left, right, sums, centre, radius)

    def owned(self, entries: np.ndarray):
        """Divide all points among their nearest entries (ties to the first one).

        Yields (entry, first, last, sum) for stretches of points, arrays of equal length: first whole
        balls with their cached sums, then the points of leaves that several entries share.
        """
        balls = np.array([len(self.start) - 1])
        places = entries.astype(float)
        apart = np.sqrt(_squares(places, places))
        # Of equal entries only the first can win.
        candidates = ~np.tril(apart == 0, -1).any(axis=1)[None, :]
        while len(balls):
            squares = np.where(candidates, _squares(self.centre[balls], places), np.inf)
            best = squares.argmin(axis=1)
            lead = squares - squares[np.arange(len(balls)), best][:, None]
            # For a point at distance r from the centre the lead of the best entry shrinks by at most
            # 2 r times the way between the entries. The margin covers rounding.
            reach = 2 * self.radius[balls][:, None] * apart[best]
            candidates = candidates & (lead <= reach + 1e-6 * (1 + reach + np.where(candidates, squares, 0)))
            single = candidates.sum(axis=1) == 1
            whole = balls[single]
            yield best[single], self.start[whole], self.end[whole], self.sums[whole]
            open_balls, open_candidates = balls[~single], candidates[~single]
            is_leaf = self.left[open_balls] < 0
            leaves = open_balls[is_leaf]
            if len(leaves):
                sizes = self.end[leaves] - self.start[leaves]
                rows = np.repeat(self.start[leaves] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                allowed = np.repeat(open_candidates[is_leaf], sizes, axis=0)
                exact = np.where(allowed, _squares(self.points[rows], entries), np.iinfo(np.int64).max)
                yield exact.argmin(axis=1), rows, rows + 1, self.points[rows]
            inner = open_balls[~is_leaf]
            balls = np.concatenate((self.left[inner], self.right[inner]))
            candidates = np.concatenate((open_candidates[~is_leaf],) * 2)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points that belong to each entry."""
        counts = np.zeros(len(entries), np.int64)
        sums = np.zeros(entries.shape, np.int64)
        for entry, first, last, total in self.owned(entries):
            np.add.at(counts, entry, last - first)
            np.add.at(sums, entry, total)
        return counts, sums

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every point in its first order, its entry and the squared distance to it."""
        ends = np.zeros(len(self.points) + 1, np.int64)
        for entry, first, last, _ in self.owned(entries):
            np.add.at(ends, first, entry)
            np.subtract.at(ends, last, entry)
        ordered = np.cumsum(ends[:-1])
        codes, errors = np.empty_like(ordered), np.empty_like(ordered)
        codes[self.places] = ordered
        errors[self.places] = ((self.points - entries[ordered]) ** 2).sum(axis=1)
        return codes, errors

    def to_bytes(self) -> bytes:
        """The tree for storage; numbers take no more bytes than they need."""
        out = io.BytesIO()
        np.savez(out, **{f.name: _narrow(getattr(self, f.name)) for f in fields(self) if f.name != "centre"})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> MetricTree:
        with np.load(io.BytesIO(data)) as stored:
            arrays = {k: v.astype(np.int64) if v.dtype.kind == "i" else v for k, v in stored.items()}
        return cls(**arrays, centre=arrays["sums"] / (arrays["end"] - arrays["start"])[:, None])


def _narrow(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i" or not values.size:
        return values
    return values.astype(np.promote_types(np.min_scalar_type(values.min()), np.result_type(np.min_scalar_type(values.max()), np.int8)))
