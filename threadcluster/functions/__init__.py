"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from threadcluster.functions.hashing import seeded_hash
from threadcluster.functions.integers import strict_integer, tdiv
from threadcluster.functions.labels import label_index, label_name, label_of_x
from threadcluster.functions.geometry import squared_distance

__all__ = [
    "seeded_hash", "strict_integer", "tdiv", "label_index", "label_name",
    "label_of_x", "squared_distance",
]
