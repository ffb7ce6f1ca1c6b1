"""Suffix array construction, longest common prefix (LCP) arrays and pattern search for one shard."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bookvalue.llm.arrays import sliding_uint64_view, is_run_start


class Matches(NamedTuple):
    """Each of the ``patterns`` shares its first ``length`` symbols with ``suffix_array[low:high]``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(symbols: np.ndarray, depth: float = np.inf) -> np.ndarray:
    """Return the suffix start offsets, sorted by at least the first ``depth`` symbols of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that are tied so far form a group,
    ranked by its position in the array. Each pass sorts every group by the rank of the suffixes
    ``sorted_length`` symbols ahead. Singleton groups are skipped in later passes.
    """
    size = len(symbols)
    keys, sorted_length = _pack_prefixes(symbols)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    positions = suffixes = np.arange(size)
    while True:
        keys, sort_idx = _sort_with_indices(keys)
        suffix_array[positions] = suffixes = suffixes[sort_idx]
        is_group_start = is_run_start(keys)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if sorted_length >= depth or not len(tied):
            return suffix_array
        rank[suffixes] = group_rank = (
            np.maximum.accumulate(positions * is_group_start) + 1
        )
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_rank[tied] << size.bit_length() | rank.take(
            suffixes + sorted_length, mode="clip"
        )
        sorted_length *= 2


def build_lcp_array(data: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its predecessor, capped at ``limit``.

    As in Kasai et al. (2001), suffixes are processed in text order, so each can reuse the previous
    LCP minus one. To vectorize this, all runs in which the predecessor's offset also advances by
    one are processed at once, and bytes are only compared for the first suffix of each run.
    """
    size = len(data)
    symbols = np.frombuffer(data + b"\0", np.uint8)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessor) == 1) & (
        symbols[:-1] == symbols[predecessor]
    )[:-1]
    run_starts = np.flatnonzero(~is_reducible)
    run_lengths = np.diff(run_starts, append=size)
    max_lengths = np.minimum(
        size - np.maximum(run_starts, predecessor[run_starts]), run_lengths + limit
    )
    match_ends = run_starts + _common_prefix_lengths(
        data, run_starts, predecessor[run_starts], max_lengths
    )
    return np.minimum(np.repeat(match_ends, run_lengths) - np.arange(size), limit)[
        suffix_array
    ]


def iter_prefix_matches(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    ends: np.ndarray,
) -> Iterator[Matches]:
    """Binary-search for every pattern ``patterns[i : ends[i]]``, extending by one symbol per step.

    ``symbols`` must end with a sentinel that does not occur in any pattern.
    """
    active, length = np.arange(len(patterns)), 0
    low = np.zeros(len(active), np.int64)
    high = np.full(len(active), len(suffix_array))
    while len(active):
        targets = patterns[active + length]
        shifted_symbols = symbols[length:]
        low = _lower_bound(shifted_symbols, suffix_array, low, high, targets)
        high = _lower_bound(shifted_symbols, suffix_array, low, high, targets + 1)
        length += 1
        found = low < high
        yield Matches(length, active[found], low[found], high[found])
        can_extend = found & (active + length < ends[active])
        active = active[can_extend]
        low = low[can_extend]
        high = high[can_extend]


def _pack_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into a sort key; return keys and prefix length."""
    size = len(symbols)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max((63 - size.bit_length()) // bits, 1)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + size]
    return keys, prefix_length


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    If it fits, each index is packed into its key's low bits, as sort is much faster than argsort.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << bits | np.arange(len(keys))
    packed.sort()
    return packed >> bits, packed & ((1 << bits) - 1)


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    uint64_view = sliding_uint64_view(data).copy()
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = (
            uint64_view[left[active] + offset] ^ uint64_view[right[active] + offset]
        )
        equal_bits = np.bitwise_count(~difference & (difference - 1)).astype(np.int64)
        lengths[active] = offset + (equal_bits >> 3)
        offset += 8
        active = active[(difference == 0) & (offset < limits[active])]
    return np.minimum(lengths, limits)


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each ``suffix_array`` range whose symbol is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below = symbols[suffix_array[middle]] < targets[active]
        low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        active = active[low[active] < high[active]]
    return low
