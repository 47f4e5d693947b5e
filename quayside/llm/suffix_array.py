"""Find duplicate windows in a block of bytes using its Burrows-Wheeler transform (BWT).

The block is treated as cyclic, so it needs no sentinel and may contain any byte values.
"""

import numpy as np

from quayside.llm.batches import concat_ranges

# Two ranks and a position have to fit into one 64-bit sort key.
MAX_BLOCK_BYTES = 2**21 - 1
_INITIAL_DEPTH = 5


def first_occurrences(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the first occurrences among the windows at ascending offsets ``starts``."""
    order = suffix_array(data, length)
    is_group_start = compute_lcp_array(data[order - 1], length) < length
    group_ids = np.empty(len(data), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    group_ids = group_ids[starts]
    first_starts = np.full(len(data), len(data))
    np.minimum.at(first_starts, group_ids, starts)
    return first_starts[group_ids] == starts


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    size, bits = len(data), len(data).bit_length()
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = positions = np.arange(size)
    keys = np.zeros(size, np.int64)
    for step in range(_INITIAL_DEPTH):
        keys = keys << 8 | np.roll(data, -step)
    sorted_depth = _INITIAL_DEPTH
    while True:
        packed = np.sort(keys << bits | positions)
        keys = packed >> bits
        positions = packed & (2**bits - 1)
        order[slots] = positions
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if sorted_depth >= depth or not len(tied):
            return order
        ranks[positions] = np.maximum.accumulate(slots * is_group_start)
        slots, positions = slots[tied], positions[tied]
        keys = ranks[positions] << bits | ranks.take(
            positions + sorted_depth, mode="wrap"
        )
        sorted_depth *= 2


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at ``limit``.

    Each entry is the number of leading bytes a sorted suffix shares with its predecessor.
    Suffixes with a common prefix form an interval, and a backward search step on the BWT gives
    the intervals for that prefix with one byte prepended. In a breadth-first traversal, the depth
    at which an interval first ends at an index is the LCP value at that index.
    Only those intervals are extended, and never beyond ``limit``. See Beller, Gog, Ohlebusch and
    Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
    transform" (2013).
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    same_byte = np.diff(bwt[order]) == 0
    lf_map, prev_pos, next_pos = (np.empty(size, np.int32) for _ in range(3))
    lf_map[order] = np.arange(size)
    prev_pos[order] = np.append(-1, np.where(same_byte, order[:-1], -1))
    next_pos[order] = np.append(np.where(same_byte, order[1:], size), size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        # LF-mapping a byte's first and last occurrence in an interval gives the new bounds.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        starts = np.sort(
            lf_map[rows.compress(prev_pos[rows] < np.repeat(starts, widths))]
        )
        ends = (
            np.sort(lf_map[rows.compress(next_pos[rows] >= np.repeat(ends, widths))])
            + 1
        )
        unset = np.flatnonzero(lcp[ends] == limit)
        if not len(unset):
            break
        starts, ends = starts[unset], ends[unset]
        lcp[ends] = length
    return lcp[:size]
