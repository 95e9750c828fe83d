"""Mapping between tag text, label index and the x coordinate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from threadcluster.config import LABELS


def _label_array(labels: Sequence[str]) -> Column:
    return F.array(*[F.lit(label) for label in labels])


def label_index(tags: Column, labels: Sequence[str] = LABELS) -> Column:
    """0-based position of ``tags`` in ``labels``, null when absent.

    Whole-string equality: case, white space and code points all count, and a
    tag that merely contains a label does not match.
    """
    pos = F.array_position(_label_array(labels), tags)
    return F.when(pos > 0, (pos - 1).cast("int"))


def label_name(index: Column, labels: Sequence[str] = LABELS, strict: bool = True) -> Column:
    """Label at ``index``; fails the job (or gives null) when out of range."""
    inside = (index >= 0) & (index < len(labels))
    name = F.get(_label_array(labels), index.cast("int"))
    if not strict:
        return F.when(inside, name)
    return F.when(inside, name).otherwise(
        F.raise_error(F.concat(F.lit("label index outside the label list: "), index.cast("string"))))


def label_of_x(x: Column, spread: int, labels: Sequence[str] = LABELS, strict: bool = True) -> Column:
    """Decode an x coordinate back to its label (``x div spread``)."""
    return label_name(F.call_function("div", x, F.lit(spread)), labels, strict)
