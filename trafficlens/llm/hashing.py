"""Vectorised 64-bit hashes of words and word shingles."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = BYTE_VALUES[:SHINGLE_WORDS]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    parts = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts])
    blank = (data == 32) | (data - np.uint8(9) < 5)
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = np.where(blank, np.uint64(0), BYTE_VALUES[data])[starts[0]:] * powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), counts


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles; of a shorter text, of all its words."""
    words, counts = word_hashes(texts)
    length = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(length, np.uint64)
    for k, place in enumerate(_PLACES):
        shingles += words[k:k + length] * place
    shingles, sets, start = mix(shingles), [], 0
    for n in counts.tolist():
        if 0 < n < SHINGLE_WORDS:
            sets.append(mix((words[start:start + n] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.unique(shingles[start:start + max(0, n - SHINGLE_WORDS + 1)]))
        start += n
    return sets
