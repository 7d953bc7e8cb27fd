"""Jaccard distance as a metric space: Voronoi cells around pivots, their windows, and the recursive join in a task.

If two sets lie within ``radius`` of each other but in different cells, the triangle inequality puts each at most
``2 * radius`` farther from the other's pivot than from its own. So a set is copied, as a guest, into every earlier
cell within that window, and each linked pair meets in the home cell of one of the two (Jacox and Samet, 2008; Das
Sarma, He and Chaudhuri, 2014).

Sets carry *marks*, and a pair that shares one is not joined here because it is joined elsewhere. The guests of one
split share a mark, which is why every link is counted exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm.jaccard.sets import Sets

NUM_PIVOTS = 16

_MAX_LEAF_SETS = 24
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts link if their sets of ``width``-word shingles share at least ``percent`` of their union."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need a width of at least 1 and a percentage from 1 to 100"
            )

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100

    def links(self, left: Sets, right: Sets) -> np.ndarray:
        """Which pairs link, decided in integers."""
        shared = left.overlaps(right)
        return 100 * shared >= self.percent * (
            left.sizes[:, None] + right.sizes - shared
        )


def jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    shared = sets.overlaps(pivots)
    return 1 - shared / (sets.sizes[:, None] + pivots.sizes - shared)


def choose_pivots(sample: Sets, radius: float) -> Sets:
    """Gather a sample into groups too far apart for one window, and return their centres, the largest group's first.

    A centre holds the values that most of its group hold. For copies with scattered edits that is their common
    original, which is about twice as close to each of them as they are to each other.
    """
    near = jaccard_distances(sample, sample) <= 2 * radius + _ROUNDING_TOLERANCE
    free, centres = np.ones(len(sample), bool), []
    while free.any():
        group = np.flatnonzero(near[np.argmax(free * (near & free).sum(axis=1))] & free)
        values, holders = np.unique(sample.take(group).values, return_counts=True)
        centres.append(values[holders >= min(len(group) // 2 + 1, holders.max())])
        free[group] = False
    return Sets.of(centres)


def place(to_pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each set's home cell, and a matrix of all the cells that it goes to."""
    home = to_pivots.argmin(axis=1)
    in_window = (
        to_pivots - to_pivots.min(axis=1, keepdims=True)
        <= 2 * radius + _ROUNDING_TOLERANCE
    )
    return home, in_window & (np.arange(to_pivots.shape[1]) <= home[:, None])


def is_in_core(to_pivot: np.ndarray, radius: float) -> np.ndarray:
    """Sets within half the radius of one pivot all link with each other, and need not be compared."""
    return to_pivot <= radius / 2 - _ROUNDING_TOLERANCE


def join_recursively(
    sets: Sets, marks: Sets, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The linked pairs that share no mark, each once, as arrays of positions in ``sets``.

    A cell is compared directly once it is small, or when its windows are so full that a split would save nothing.
    """
    pending = [(np.arange(len(sets)), np.zeros(len(sets), np.uint64), 0)]
    while pending:
        members, guest_levels, level = pending.pop()
        cell = sets.take(members)
        if len(members) > _MAX_LEAF_SETS and level < 64:
            sample = cell.take(np.linspace(0, len(cell) - 1, NUM_PIVOTS).astype(int))
            home, goes_to = place(
                jaccard_distances(cell, choose_pivots(sample, similarity.radius)),
                similarity.radius,
            )
            if should_split(len(members), (goes_to.sum(axis=0) ** 2).sum()):
                for number, inside in enumerate(goes_to.T):
                    levels = guest_levels | (home != number).astype(
                        np.uint64
                    ) << np.uint64(level)
                    pending.append((members[inside], levels[inside], level + 1))
                continue
        marked = marks.take(members)
        is_due = (marked.overlaps(marked) == 0) & (
            guest_levels[:, None] & guest_levels == 0
        )
        if (is_due := np.triu(is_due, 1)).any():
            left, right = np.nonzero(is_due & similarity.links(cell, cell))
            yield members[left], members[right]


def should_split(size, squared_cell_sizes):
    """Whether the cells hold clearly fewer pairs than their region. Takes numbers or columns."""
    return squared_cell_sizes <= 0.9 * size * size


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the lowest one that the edges connect it with."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
