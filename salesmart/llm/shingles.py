"""Word shingles of a text as 64-bit hashes, and their MinHash signatures.

Words are runs of letters, digits and combining marks, in lower case. All
steps are array operations over the code points of a whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    import unicodedata

    return np.array([chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended as texts get longer."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, _BASE), np.full(size, _INVERSE)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up[:n], cls.down[:n]


@lru_cache(maxsize=1)
def _spaces() -> np.ndarray:
    return np.array([chr(c).isspace() for c in range(0x110000)])


def word_hashes(text: str, signs: bool = False) -> np.ndarray:
    """One hash for each word of the text, in order; with ``signs``, also for each run of other visible characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _word_characters()[codes].astype(np.int8)
    if signs:
        kind += 2 * ~(_spaces()[codes] | (kind > 0))
    kind = np.concatenate(([0], kind, [0]))
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    inside = kind[edges[:-1] + 1] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _Powers.get(len(codes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None, size: int = 5, signs: bool = False) -> np.ndarray:
    """The hashes of all runs of ``size`` words, in text order; with ``signs``, runs of signs are words too.

    A text of fewer words has one shingle, all its words; a text without
    words has none.
    """
    words = word_hashes(text or "", signs)
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : len(words) - size + 1 + i]
    return mix(out)


def hash_family(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``count`` permutations of the 64-bit numbers."""
    draw = np.random.default_rng(seed).integers(0, 1 << 63, (2, count), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1] * np.uint64(2)


def minhash(values: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest permuted value under each permutation of the family, in 32 bits."""
    factors, offsets = (part.astype(np.uint32) for part in family)
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 256):
        block = factors[:, None] * short[at : at + 256]
        block += offsets[:, None]
        least = np.minimum(least, block.min(axis=1))
    return least.astype(np.uint64)


def choose_bands(similarity: float, recall: float, most: int = 400) -> tuple[int, int]:
    """Band count and rows per band that find pairs of ``similarity`` with at least ``recall``.

    Longer bands let fewer dissimilar pairs through, so the longest ones that
    still reach the recall with at most ``most`` hashes are taken.
    """
    best = None
    for rows in range(1, most + 1):
        hit = similarity**rows
        bands = 1 if hit >= 1 else int(np.ceil(np.log1p(-recall) / np.log1p(-hit))) if hit > 1e-12 else most + 1
        if bands * rows <= most:
            best = bands, rows
    if best is None:
        raise ValueError("no bands of so few hashes reach this recall")
    return best
