"""Group sliding windows over hash sequences by their minimum hash (minimizer)."""

from typing import NamedTuple

import numpy as np

from bookvalue.llm.arrays import sequence_ids_at, run_bounds

_UPPER_32_MASK = np.uint64(0xFFFF_FFFF_0000_0000)


class CompactWindows(NamedTuple):
    """Ranges ``left .. right`` in which every subsequence containing a centre has it as its minimum.

    A range has either one centre, or several with equal hashes from ``centre`` to ``last_centre``.
    """

    left: np.ndarray
    centre: np.ndarray
    last_centre: np.ndarray
    right: np.ndarray


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` 64-bit hashes.

    Only the upper 32 bits are compared, and ties go to the first position.
    """
    minima = hashes & _UPPER_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def find_minimizer_runs(
    argmin: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share a minimizer.

    Returns each run's sequence id, first and last window start, and minimizer position. Windows
    that cross a sequence boundary are excluded.
    """
    is_run_start = np.ones(len(argmin) + 1, bool)
    is_run_start[1:-1] = argmin[1:] != argmin[:-1]
    is_run_start[
        np.clip(np.concatenate([bounds, bounds - width + 1]), 0, len(argmin))
    ] = True
    runs = np.flatnonzero(is_run_start)
    sequence_ids = sequence_ids_at(bounds, runs[:-1])
    in_bounds = runs[:-1] + width <= bounds[sequence_ids + 1]
    first = runs[:-1][in_bounds]
    last = runs[1:][in_bounds] - 1
    return sequence_ids[in_bounds], first, last, argmin[first].astype(np.int64)


def find_compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> CompactWindows:
    """Find the nodes of each sequence's Cartesian tree whose subtree spans at least ``width`` hashes.

    These nodes form the top of the tree, about ``2 / width`` of it, and are exactly the minima of
    the windows of that width. The tree is therefore built over them alone: a node's subtree extends
    to the nearest node on either side that is not larger. Adjacent equal nodes are merged, so a
    repetitive sequence does not produce one node per element.
    """
    sequence_ids, _, _, positions = find_minimizer_runs(
        sliding_argmin(hashes, width), bounds, width
    )
    nodes = run_bounds(sequence_ids, hashes[positions])
    sequence_ids = sequence_ids[nodes[:-1]]
    centre = positions[nodes[:-1]]
    last_centre = positions[nodes[1:] - 1]
    values = hashes[centre] >> 32
    left_ancestor = _nearest_ancestor(values, sequence_ids, step=-1)
    right_ancestor = _nearest_ancestor(values, sequence_ids, step=1)
    left = np.where(
        left_ancestor >= 0, last_centre[left_ancestor] + 1, bounds[sequence_ids]
    )
    right = (
        np.where(right_ancestor >= 0, centre[right_ancestor], bounds[sequence_ids + 1])
        - 1
    )
    return CompactWindows(left, centre, last_centre, right)


def _nearest_ancestor(
    values: np.ndarray, sequence_ids: np.ndarray, step: int
) -> np.ndarray:
    """Return each node's nearest smaller node in direction ``step`` within its sequence, or -1.

    All nodes are searched at once by pointer jumping. Of two equal values, the left one counts as
    smaller.
    """
    nearest = np.arange(len(values)) + step
    nearest[
        np.pad(sequence_ids, 1, constant_values=-1)[nearest + 1] != sequence_ids
    ] = -1
    should_skip = np.greater if step < 0 else np.greater_equal
    active = np.arange(len(values))
    while len(active):
        candidates = nearest[active]
        active = active[
            (candidates >= 0) & should_skip(values[candidates], values[active])
        ]
        nearest[active] = nearest[nearest[active]]
    return nearest
