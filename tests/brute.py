"""Plain-Python versions of the fit, for checking the Spark operators."""

from __future__ import annotations

import numpy as np


def tdiv(a: int, b: int) -> int:
    """Integer division truncating toward zero."""
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def assign(points: np.ndarray, centroids: list[tuple[int, int, int]]) -> np.ndarray:
    """Cluster id of the nearest centroid per point, ties to the lowest id."""
    cents = sorted(centroids)
    cx = np.array([c[1] for c in cents], dtype=object)
    cy = np.array([c[2] for c in cents], dtype=object)
    ids = np.array([c[0] for c in cents])
    out = np.empty(len(points), dtype=np.int64)
    for i, (x, y) in enumerate(points.tolist()):
        d = (cx - x) ** 2 + (cy - y) ** 2
        out[i] = ids[int(np.argmin(d))]
    return out


def step(points: np.ndarray, centroids: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    owner = assign(points, centroids)
    new = []
    for cid, cx, cy in sorted(centroids):
        mine = points[owner == cid]
        if len(mine) == 0:
            new.append((cid, cx, cy))
        else:
            sx, sy = int(mine[:, 0].sum()), int(mine[:, 1].sum())
            new.append((cid, tdiv(sx, len(mine)), tdiv(sy, len(mine))))
    return new


def fit(points: np.ndarray, seeds, eta: float = 20.0, max_iter: int = 120, start_iter: int = 1):
    """Final centroids and the list of (iteration, total shift)."""
    means = sorted(seeds)
    i = start_iter
    history = []
    while True:
        new = step(points, means)
        total = sum((n[1] - o[1]) ** 2 + (n[2] - o[2]) ** 2 for o, n in zip(means, new))
        history.append((i, total))
        means = new
        if total < eta or i >= max_iter:
            return means, history
        i += 1


def median(values) -> int:
    v = sorted(values)
    n = len(v)
    return tdiv(v[(n + 1) // 2 - 1] + v[n // 2], 2)
