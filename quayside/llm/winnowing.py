"""Winnowing: fingerprint each window of a sequence with its minimum k-gram hash.

Identical windows get the same fingerprint regardless of position, and adjacent windows usually
share one, so a few fingerprints cover all windows. See Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

import numpy as np

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, odd and with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into one hash per position."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for values in arrays:
        hashes += values
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    windows = sliding_uint64(data)
    masks = np.array([256**n - 1 for n in range(9)], np.uint64)[np.minimum(lengths, 8)]
    suffixes = windows[starts + np.maximum(lengths - 8, 0)]
    return combine_hashes(
        [windows[starts] & masks, suffixes & masks, lengths.astype(np.uint64)]
    )


def winnow(
    hashes: np.ndarray, gram_size: int, window_size: int, offsets: np.ndarray
) -> np.ndarray:
    """Find runs of consecutive windows that have the same fingerprint.

    ``hashes`` holds the hash of the ``gram_size`` items starting at each position, for concatenated
    sequences delimited by ``offsets``. Returns four rows: each run's fingerprint, its sequence
    index, the offset of its first window in that sequence, and its number of windows.
    """
    min_hashes, span = hashes.view(np.int64), 1
    while (step := min(span, window_size - gram_size + 1 - span)) > 0:
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    is_start = np.ones(len(min_hashes), bool)
    np.not_equal(min_hashes[1:], min_hashes[:-1], out=is_start[1:])
    is_start[
        offsets[np.searchsorted(offsets, 0) : np.searchsorted(offsets, len(min_hashes))]
    ] = True
    starts = np.flatnonzero(is_start)
    seq_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(min_hashes))[1:], offsets[seq_ids + 1] - window_size + 1
    )
    runs = np.array(
        [min_hashes[starts], seq_ids, starts - offsets[seq_ids], ends - starts]
    )
    return runs[:, ends > starts]
