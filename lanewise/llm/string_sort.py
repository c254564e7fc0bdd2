"""Multikey quicksort of byte strings (Bentley and Sedgewick, 1997), treating eight bytes as one character."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lanewise.llm.batches import lengths, concat_ranges

# Number of strings converted or compared per batch, so the sort keys are the only full copy in memory.
_STEP = 1 << 13


def sort_strings(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and each sorted string's longest common prefix (LCP) with its predecessor, in bytes."""
    sizes = lengths(strings)
    keys = np.empty((len(sizes), int(sizes.max(initial=0)) // 8 + 2), ">u8")
    key_bytes = keys.view(np.uint8)
    for start in range(0, len(sizes), _STEP):
        key_bytes.view(f"S{key_bytes.shape[1]}")[start : start + _STEP, 0] = strings[
            start : start + _STEP
        ].to_numpy(False)
    # The last character is always padding. Store the length there to distinguish padding from real zero bytes.
    keys[:, -1] = sizes
    order = multikey_quicksort(keys)

    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _STEP):
        indices = order[start - 1 : start + _STEP]
        mismatches = key_bytes[indices[1:]] != key_bytes[indices[:-1]]
        mismatches[:, -1] = True
        lcp[start : start + _STEP] = np.minimum.reduce(
            [mismatches.argmax(axis=1), sizes[indices[1:]], sizes[indices[:-1]]]
        )
    return order, lcp


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys` lexicographically.

    Each partition is split three ways around a pivot character, and only rows equal to the pivot advance to the next
    character. All partitions at the same recursion level are split in one vectorized pass.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        indices = order[concat_ranges(starts, sizes)]
        characters = keys[indices, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        children = []
        for mask, depth_increment in (
            (characters < pivots, 0),
            (characters == pivots, 1),
            (characters > pivots, 0),
        ):
            counts = np.bincount(partition_ids[mask], minlength=len(sizes))
            order[concat_ranges(starts, counts)] = indices[mask]
            children.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*children))
    return order
