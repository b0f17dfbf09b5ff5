"""NumPy helpers for hashing, searching and segmented arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine `hashes` element-wise with arbitrary integer `values` into order-sensitive hashes."""
    return mix64(hashes * GOLDEN_RATIO_64 + values.astype(np.uint64, copy=False))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for every `(start, size)` pair."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def interpolation_search(sorted_hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in the non-empty `sorted_hashes`, or an arbitrary index if absent.

    Hashes are uniformly distributed, so a few interpolation steps get close to a key with far fewer
    memory reads than a binary search. The rare misses fall back to binary search.
    """
    last_idx = len(sorted_hashes) - 1
    float_keys = keys.astype(np.float64)
    density = last_idx / (float(sorted_hashes[last_idx] - sorted_hashes[0]) + 1)
    idx = np.zeros(len(keys), np.int64)
    for _ in range(4):
        idx = (
            (idx + 0.5 + (float_keys - sorted_hashes.take(idx)) * density)
            .clip(0, last_idx)
            .astype(np.int64)
        )
    idx = np.maximum(idx - 8, 0)
    for step in (8, 4, 2, 1):
        idx += step * (sorted_hashes.take(idx + step, mode="clip") <= keys)
    missed = (sorted_hashes.take(idx, mode="clip") > keys) | (
        sorted_hashes.take(idx + 1, mode="clip") <= keys
    )
    idx[missed] = np.searchsorted(sorted_hashes, keys[missed])
    return np.minimum(idx, last_idx)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
