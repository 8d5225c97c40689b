"""Content-defined chunking: boundaries depend on the bytes, so a shared passage is chunked alike at any offset."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

WINDOW_BYTES = 16
MIN_CHUNK_BYTES = 256
MEAN_GAP_BYTES = 1024
MAX_CHUNK_BYTES = 8192

_WINDOWS_PER_BATCH = 2**16
# Odd multipliers for the two halves of the window.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def collapse_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of ASCII whitespace within a text with a single space."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = is_whitespace[1:] & is_whitespace[:-1]
    is_repeat[offsets] = False
    normalized = data.copy()
    normalized[np.flatnonzero(is_whitespace & (data != 0x20))] = 0x20
    return normalized[~is_repeat[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeat), offsets
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the chunk offsets into ``data`` and each text's offsets into those chunks. Empty texts have no chunks."""
    candidates = [*_candidate_boundaries(data), len(data) + MAX_CHUNK_BYTES]
    chunk_offsets, text_offsets = [0], [0]
    for position, end in pairwise(offsets.tolist()):
        while position < end:
            position = min(
                candidates[bisect_left(candidates, position + MIN_CHUNK_BYTES)],
                position + MAX_CHUNK_BYTES,
                end,
            )
            chunk_offsets.append(position)
        text_offsets.append(len(chunk_offsets) - 1)
    return chunk_offsets, text_offsets


def _candidate_boundaries(data: np.ndarray) -> Iterator[int]:
    """Yield the positions where the hash of the preceding window is below the boundary threshold."""
    for start in range(0, len(data) - WINDOW_BYTES + 1, _WINDOWS_PER_BATCH):
        batch = data[start : start + _WINDOWS_PER_BATCH + WINDOW_BYTES - 1]
        uint64_view = np.ndarray(len(batch) - 7, "<u8", batch, strides=(1,))
        hashes = uint64_view[:-8] * _HASH_MULTIPLIERS[0]
        hashes += uint64_view[8:]
        hashes *= _HASH_MULTIPLIERS[1]
        yield from (
            np.flatnonzero(hashes < 2**64 // MEAN_GAP_BYTES) + start + WINDOW_BYTES
        ).tolist()
