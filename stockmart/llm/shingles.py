"""Converts text to sets of hashed shingles (word n-grams)."""

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(data: bytes, shingle_size: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the sorted, distinct 64-bit fingerprints of all ``shingle_size``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_size`` words yields a single shingle, and text with no words yields an empty array.
    """
    words = data.lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_size + 1, 1)
    fingerprints = word_hashes[:n_shingles].copy()
    for offset in range(1, min(shingle_size, len(words))):
        fingerprints *= _MULTIPLIER
        fingerprints += word_hashes[offset : offset + n_shingles]
    shingles = np.sort(fingerprints.view(np.int64))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
