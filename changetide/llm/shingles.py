"""Compute the set of word shingles for each text in a batch, as sorted 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from changetide.llm.arrays import TokenizedTexts, lengths_to_offsets

# SplitMix64 multipliers.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    starts = words.bounds + np.arange(len(words.bounds)) * width
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners() * width] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= _STEP
        hashes += padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)

    word_counts = np.diff(words.bounds)
    ends = starts[:-1] + np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hash_sets = [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate(hash_sets), lengths_to_offsets(
        [len(hash_set) for hash_set in hash_sets]
    )


def split_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [hashes[start:end] for start, end in pairwise(offsets.tolist())]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
