"""Exact squared distances on 64-bit integers."""

from pyspark.sql import Column, functions as F


def squared_distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """``(x - cx)^2 + (y - cy)^2`` as bigint, with no square root."""
    dx = x.cast("bigint") - cx.cast("bigint")
    dy = y.cast("bigint") - cy.cast("bigint")
    return dx * dx + dy * dy
