"""The nearest of many centroids by lookup.

For points with the same x, squared distances to the centroids differ only by a line
in y.  So the points that are nearest to one centroid form an interval of y, and a binary
search finds a point's interval, however many centroids there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

ROWS_PER_X = 300       # below so many points for each x, comparing all distances is cheaper
COMPARED = 1_000_000   # distances at once
KNOWN_X = 10_000       # remembered intervals


class NearestCentroids:
    """Looks up the nearest of ``centroids`` ``(cluster_id, cx, cy)``; ties go to the lowest id."""

    def __init__(self, centroids: Sequence[tuple[int, int, int]]):
        self.ids, self.cx, self.cy = (np.array(c, np.int64) for c in zip(*sorted(centroids)))
        self._intervals: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def intervals(self, x: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each interval of y starts for this ``x``, and the place of its centroid.

        Every distance is scaled by the number of centroids and raised by the
        centroid's place, so no two are equal for a whole y and ties need no care.
        """
        size = len(self.ids)
        lines = sorted((cy, size * ((x - cx) ** 2 + cy * cy) + place, place)
                       for place, (cx, cy) in enumerate(zip(self.cx.tolist(), self.cy.tolist())))
        best: list[tuple[int, int, int, int]] = []  # start of the interval, then the line
        for cy, height, place in lines:
            if best and best[-1][1] == cy:
                continue  # the same slope from higher up
            start = np.iinfo(np.int64).min
            while best:
                start = (height - best[-1][2]) // (2 * size * (cy - best[-1][1])) + 1
                if start > best[-1][0]:
                    break
                best.pop()
                start = np.iinfo(np.int64).min
            best.append((start, cy, height, place))
        return np.array([b[0] for b in best], np.int64), np.array([b[3] for b in best])

    def find(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each point's nearest centroid in id order, and the squared distance."""
        place = np.zeros(len(x), np.int64)
        values, own = np.unique(x, return_inverse=True)
        if len(values) * ROWS_PER_X > len(x):
            for row in range(0, len(x), rows := max(1, COMPARED // len(self.ids))):
                part = slice(row, row + rows)
                place[part] = ((x[part, None] - self.cx) ** 2 + (y[part, None] - self.cy) ** 2).argmin(1)
        else:
            order = np.argsort(own, kind="stable")
            for value, rows in zip(values.tolist(), np.split(order, np.cumsum(np.bincount(own))[:-1])):
                if value not in self._intervals:
                    if len(self._intervals) >= KNOWN_X:
                        self._intervals.clear()
                    self._intervals[value] = self.intervals(value)
                starts, centroids = self._intervals[value]
                place[rows] = centroids[np.searchsorted(starts, y[rows], "right") - 1]
        return place, (x - self.cx[place]) ** 2 + (y - self.cy[place]) ** 2


def nearest_lookup(centroids: Sequence[tuple[int, int, int]]):
    """A column function of ``(x, y)`` that gives the nearest centroid's ``cluster_id`` and ``dist``."""
    table = NearestCentroids(centroids)

    @F.pandas_udf("cluster_id int, dist long")
    def look_up(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        place, dist = table.find(x.to_numpy(np.int64), y.to_numpy(np.int64))
        return pd.DataFrame({"cluster_id": table.ids[place], "dist": dist})

    return look_up
