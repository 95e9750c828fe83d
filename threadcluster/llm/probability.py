"""Probabilities from decision values."""

from __future__ import annotations

import numpy as np


def logistic_line(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``value`` that fits the labels (0 or 1) best.

    Newton steps with a slight pull to zero, so a single label or value is no problem.
    """
    rows = np.column_stack([value, np.ones(len(value))])
    line = np.zeros(2)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slope = rows.T @ (weight * (label - likely)) - 1e-1 * line
        bend = (rows * (weight * likely * (1 - likely))[:, None]).T @ rows + 1e-1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        line = line + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return float(line[0]), float(line[1])
