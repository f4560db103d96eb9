"""Voronoi partitioning for the Jaccard similarity join, and the local join of a region that fits in one task.

Jaccard distance (one minus the similarity) is a metric, and two documents are linked if they are within
``radius`` of each other. Each member of a region is assigned to the cell of its nearest pivot. By the
triangle inequality:

* a member can link into another cell only if that pivot is at most two radii farther than its own, and
  only then is it replicated into the window between the two cells;
* the members within half a radius of a pivot (the cell's core) are all linked to each other;
* a member can link into a core only if it is within one and a half radii of that pivot.

Each cell has two zones: its core and the remainder. Each pair of zones forms a subregion, and every link
falls in exactly one subregion (based on Jacox and Samet, "Metric Space Similarity Joins", 2008).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillhouse.llm.links import BOTH, LEFT, RIGHT
from tillhouse.llm.tasks import run_slices, run_starts

PIVOT_CANDIDATES = 32

# Accept a split only if at most this fraction of the region's pairs remains to compare, so the recursion terminates.
SPLIT_COST_THRESHOLD = 0.5

_SMALL_REGION_PAIRS = 16
_COLUMNS_PER_MATMUL = 2048

# Tolerance so that floating-point error can only widen a window or shrink a core.
_EPSILON = 1e-9


def compute_overlap_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the sets indexed by ``rows`` and ``columns``."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((len(rows), len(columns)), np.int64)
    for block in run_slices(shingle_ids // _COLUMNS_PER_MATMUL):
        block_columns = shingle_ids[block] % _COLUMNS_PER_MATMUL
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[set_ids[block], block_columns] = 1
        intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    intersection = np.where(rows[:, None] == columns, sizes[columns], intersection)
    return intersection, sizes[rows, None] + sizes[columns] - intersection


class RegionSplit(NamedTuple):
    """Subregion assignments, one entry per ``member`` of each ``part``. All pairs in a ``certain`` part are linked."""

    member: np.ndarray
    part: np.ndarray
    side: np.ndarray
    certain: np.ndarray


def split_region(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    members: np.ndarray,
    candidates: np.ndarray,
    threshold: Fraction,
) -> RegionSplit:
    """Partition the members around pivots from ``candidates``, chosen most central first and over two radii apart."""
    radius = float(1 - threshold)
    intersection, union = compute_overlap_sizes(sets, np.arange(len(sets)), candidates)
    candidate_distances = 1 - intersection / union
    pivots = []
    for candidate in np.argsort(
        candidate_distances[candidates].sum(axis=1), kind="stable"
    ):
        if (candidate_distances[candidates[candidate], pivots] > 2 * radius).all():
            pivots.append(candidate)

    distances = candidate_distances[members][:, pivots]
    min_distances = distances.min(axis=1)
    zones = 2 * distances.argmin(axis=1) + (min_distances <= radius / 2 - _EPSILON)
    in_window = distances <= min_distances[:, None] + 2 * radius + _EPSILON
    can_link = np.stack(
        [in_window, in_window & (distances <= 1.5 * radius + _EPSILON)], axis=2
    )
    index, target_zone = np.nonzero(can_link.reshape(len(members), 2 * len(pivots)))
    member, source_zone = members[index], zones[index]
    side = np.where(
        sides[member] == BOTH, np.sign(source_zone - target_zone), sides[member]
    ).astype(np.int32)
    left_zone, right_zone = np.where(
        side == RIGHT, (target_zone, source_zone), (source_zone, target_zone)
    )
    return RegionSplit(
        member,
        left_zone * 2 * len(pivots) + right_zone,
        side,
        (source_zone == target_zone) & (source_zone % 2 == 1),
    )


def _pair_count(sides: np.ndarray) -> int:
    left_count, both_count, right_count = np.bincount(sides - LEFT, minlength=3)
    return left_count * right_count + both_count * (both_count - 1) // 2


def join_region(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    threshold: Fraction,
    all_linked: bool = False,
) -> Iterator[np.ndarray]:
    """Yield each link in a region exactly once, in arrays of member indices with shape ``(2, n)``."""
    if not all_linked and _pair_count(sides) > _SMALL_REGION_PAIRS:
        members = np.arange(len(sets))
        split = split_region(
            sets,
            sides,
            members,
            members[:: len(sets) // PIVOT_CANDIDATES + 2],
            threshold,
        )
        parts = [
            RegionSplit(*(column[split.part == part] for column in split))
            for part in np.unique(split.part)
        ]
        if sum(
            _pair_count(part.side[~part.certain]) for part in parts
        ) <= SPLIT_COST_THRESHOLD * _pair_count(sides):
            for part in (part for part in parts if _pair_count(part.side)):
                for links in join_region(
                    [sets[i] for i in part.member],
                    part.side,
                    threshold,
                    part.certain[0],
                ):
                    yield part.member[links]
            return

    left_members = np.flatnonzero(sides != RIGHT)
    right_members = np.flatnonzero(sides != LEFT)
    is_link = (sides[left_members, None] == LEFT) | (
        left_members[:, None] < right_members
    )
    if not all_linked:
        intersection, union = compute_overlap_sizes(sets, left_members, right_members)
        is_link &= intersection * threshold.denominator >= union * threshold.numerator
    left_indices, right_indices = np.nonzero(is_link)
    yield np.stack([left_members[left_indices], right_members[right_indices]])
