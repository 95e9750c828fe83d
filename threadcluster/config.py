"""Fixed parameters of the clustering job."""

from __future__ import annotations

from dataclasses import dataclass

# The 15 language labels, in index order; a label's position is its index.
LABELS: tuple[str, ...] = (
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
)

# Below this spread, seeding ignores labels and samples the whole table.
UNIFORM_SEEDING_BELOW = 500


@dataclass(frozen=True)
class ClusterConfig:
    """Parameters of the fit.

    ``spread`` scales a label index into the x coordinate of a point, ``k`` is
    the number of clusters (a multiple of the label count when seeding),
    ``eta`` the threshold on the summed squared centroid shift of one step,
    ``max_iter`` the iteration cap and ``seed`` the seed of the sampling hash.
    """

    labels: tuple[str, ...] = LABELS
    spread: int = 50000
    k: int = 45
    eta: float = 20.0
    max_iter: int = 120
    seed: int = 42

    def __post_init__(self) -> None:
        if self.spread <= 0:
            raise ValueError("spread must be positive, or labels cannot be recovered from x")
        if self.k <= 0:
            raise ValueError("k must be positive")
        if self.max_iter < 1:
            raise ValueError("max_iter must be at least 1")

    @property
    def uniform_seeding(self) -> bool:
        return self.spread < UNIFORM_SEEDING_BELOW


DEFAULT = ClusterConfig()
