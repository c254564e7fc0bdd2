"""Content-defined suffix sampling for a sparse suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position whose fixed-length
*prefix* has the smallest hash (Schleimer et al., "Winnowing", 2003). Identical windows have anchors at the same
offset, so only suffixes that start at anchors need to be compared. Adjacent windows usually share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Keep blocks small enough for the arrays to fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, byte offset, prefix hash, and the range its windows cover."""

    text: np.ndarray
    place: np.ndarray
    lead_hash: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, selector: np.ndarray) -> Anchors:
        """Return the anchors selected by a boolean mask or index array."""
        return self._make(column[selector] for column in self)


def anchor_prefix_length(window: int) -> int:
    """Return the prefix length in bytes: a power of two near `window / 3`. Longer prefixes would need more anchors."""
    return 1 << (max(window // 3, 1).bit_length() - 1)


def find_anchors(buffer: bytes, text_lengths: np.ndarray, window: int) -> Anchors:
    """Find the anchors of the texts concatenated in `buffer`, by offset. Each text must be at least `window` bytes."""
    data = np.frombuffer(buffer, np.uint8)
    n_windows = len(data) - window + 1
    blocks = [
        _find_block_anchors(data, block_start, window)
        for block_start in range(0, n_windows, _WINDOWS_PER_BLOCK)
    ]
    first_window, offsets, prefix_hashes = map(np.concatenate, zip(*blocks))
    is_new_anchor = np.diff(offsets, prepend=-1) != 0
    first_window = first_window[is_new_anchor]
    offsets = offsets[is_new_anchor]
    prefix_hashes = prefix_hashes[is_new_anchor]

    text_ends = np.cumsum(text_lengths)
    text_indices = np.searchsorted(text_ends, offsets, side="right")
    starts = np.maximum(first_window, (text_ends - text_lengths)[text_indices])
    ends = np.minimum(
        np.append(first_window[1:], n_windows) + window - 1, text_ends[text_indices]
    )
    return Anchors(text_indices, offsets, prefix_hashes, starts, ends).where(
        ends - starts >= window
    )


def _find_block_anchors(
    data: np.ndarray, block_start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, byte offset and prefix hash of each anchor in the block starting at `block_start`."""
    prefix_length = anchor_prefix_length(window)
    hashes = data[
        block_start : block_start + _WINDOWS_PER_BLOCK + window - 1
    ] * np.uint64(_HASH_MULTIPLIER)
    for level in range(prefix_length.bit_length() - 1):
        stride = 1 << level
        hashes = (
            hashes[:-stride] * np.uint64(pow(_HASH_MULTIPLIER, stride, 1 << 64))
            + hashes[stride:]
        )

    # Pack the offset into the low bits so that each window's minimum hash also encodes its position.
    offset_mask = np.uint64((1 << (_WINDOWS_PER_BLOCK + window).bit_length()) - 1)
    min_hashes = hashes & ~offset_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    target_width = window - prefix_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    first_window = np.append(0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1)
    offsets = (min_hashes[first_window] & offset_mask).astype(np.int64)
    return (
        block_start + first_window,
        block_start + offsets,
        hashes[offsets].view(np.int64),
    )
