"""Word shingles as sorted arrays of 64-bit hashes, and their min-hash signatures."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

SHINGLE_WORDS = 5

# Distinct words whose hashes one Python worker keeps between documents.
_WORDS_KEPT = 500_000


class _WordHashes(dict):
    """64-bit hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


@functools.cache
def _odd_multipliers(n: int, seed: int, dtype) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, np.iinfo(dtype).max, n, dtype=dtype) | dtype(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    Words are runs without ASCII white space, compared after lower-casing A-Z.
    A shorter text is one shingle; a text without words has none.
    """
    # bytes.lower and bytes.split know ASCII letters and white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k, factor in enumerate(_odd_multipliers(size, 7, np.uint64)[:width]):
        total += hashes[k:k + n] * factor
    return np.unique(mix64(total))


def signature(shingles: np.ndarray, n_hashes: int) -> np.ndarray:
    """Minimum of each of ``n_hashes`` universal hash functions over the set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = _odd_multipliers(n_hashes, 11, np.uint32)
    shifts = _odd_multipliers(n_hashes, 13, np.uint32)
    out = np.full(n_hashes, np.iinfo(np.uint32).max, np.uint32)
    room = np.empty((n_hashes, 128), np.uint32)
    for start in range(0, len(high), 128):  # small blocks stay in the processor's cache
        part = high[start:start + 128]
        values = np.multiply(factors[:, None], part, out=room[:, :len(part)])
        values += shifts[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b| for two sorted distinct arrays."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
