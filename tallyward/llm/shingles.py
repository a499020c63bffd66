"""Hashed word shingles of whole texts, computed with numpy over the text's bytes."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
"""Bytes that separate words: ASCII white space."""
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
"""Odd, so it has an inverse modulo 2**64 and word hashes do not depend on the word's place."""
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str, separators: np.ndarray = SPACE) -> np.ndarray:
    """A 64-bit hash of every word in order: runs free of separator bytes, A-Z lower-cased."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    solid = np.append(np.insert(~separators[data], 0, False), False)
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    values = _LOWER[data] + np.uint64(1)
    reach = len(data) if len(data) <= BLOCK else BLOCK
    up = np.resize(_UP[:reach], len(data))
    if len(data) > BLOCK:  # powers of later blocks, by one more factor each
        blocks = -(-len(data) // BLOCK)
        factors = _powers(pow(BASE, BLOCK, 1 << 64), blocks)
        up *= np.repeat(factors, BLOCK)[:len(data)]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    down = _DOWN[starts % BLOCK]
    if len(data) > BLOCK:
        down = down * _powers(pow(INVERSE, BLOCK, 1 << 64), blocks)[starts // BLOCK]
    return mix((sums[ends] - sums[starts]) * down)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    A text with fewer words is one shingle; null texts and texts without a word have none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    rolled = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        rolled = mix(rolled * np.uint64(3) + hashes[k:k + count])
    return np.unique(rolled)
