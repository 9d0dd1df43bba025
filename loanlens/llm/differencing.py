"""Bin-pack items into windows by length using the Karmarkar-Karp differencing method."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import chain

import numpy as np


def balance_windows(lengths: Sequence[int], n_windows: int) -> np.ndarray:
    """Return a window index for each item, chosen so that window totals are nearly equal.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between window totals are repeatedly merged until one remains. Each merge pairs the largest
    windows with the smallest, so that the imbalances cancel.
    """
    # A partition lists its non-empty windows in ascending order as (total, representative item).
    heap = [(-length, item, [(length, item)]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(0, len(left) + len(right) - n_windows)
        merged = left[overlap:] + right[overlap:]
        for (total, root), (child_total, child) in zip(
            left[:overlap], reversed(right[:overlap])
        ):
            merged.append((total + child_total, root))
            merges.append((root, child))
        merged.sort()
        min_total = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_total - merged[-1][0], partition_id, merged))

    windows = [0] * len(lengths)
    for window, (_, root) in enumerate(heap[0][2] if heap else []):
        windows[root] = window
    for root, child in reversed(merges):
        windows[child] = windows[root]
    return np.array(windows, np.int64)


def fit_windows(lengths: np.ndarray, capacity: int, max_windows: int) -> np.ndarray:
    """Assign items to windows, adding more up to ``max_windows`` while any exceeds ``capacity``."""
    is_full = lengths == capacity
    n_full = np.count_nonzero(is_full)
    partial_lengths = lengths[~is_full]
    windows = np.cumsum(is_full) - 1
    n_shared = int(-(-partial_lengths.sum() // capacity))
    while len(partial_lengths):
        windows[~is_full] = n_full + balance_windows(partial_lengths.tolist(), n_shared)
        overflow = int(np.bincount(windows, lengths).max()) - capacity
        n_spare = int(max_windows - n_full - n_shared)
        if overflow <= 0 or n_spare <= 0:
            break
        # Add half the windows needed if all overflowed this much, to limit retries and overshoot.
        n_shared += min(max(1, n_shared * overflow // (2 * capacity)), n_spare)
    return windows


def split_and_fit(
    lengths: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, exceeding the minimum window count by at most the fraction ``max_padding``.

    Returns the chunk lengths, in input order, and their window indices. Items are only split once
    the window limit is reached: a window that is still over capacity moves the tail of its longest
    item to the least-filled windows.
    """
    min_windows = -(-lengths.sum() // capacity)
    windows = fit_windows(lengths, capacity, int(min_windows * (1 + max_padding)))
    totals = np.bincount(windows, lengths).astype(np.int64)
    chunks = [[chunk] for chunk in zip(lengths, windows)]
    overfull = np.flatnonzero(totals[windows] > capacity)
    for item in overfull[np.lexsort((-lengths[overfull], -totals[windows[overfull]]))]:
        overflow = min(totals[windows[item]] - capacity, lengths[item])
        totals[windows[item]] -= overflow
        chunks[item] = [(lengths[item] - overflow, windows[item])]
        while overflow:
            target_window = totals.argmin()
            chunk_length = min(overflow, capacity - totals[target_window])
            chunks[item].append((chunk_length, target_window))
            totals[target_window] += chunk_length
            overflow -= chunk_length
    chunk_lengths, chunk_windows = np.array(list(chain.from_iterable(chunks))).T
    return chunk_lengths[chunk_lengths > 0], chunk_windows[chunk_lengths > 0]
