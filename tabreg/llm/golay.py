"""Keys from the binary Golay code (23, 12) under which nearby 23-bit words meet.

Every 23-bit word lies within three bits of exactly one codeword.  A word's keys
are the codewords within four bits of it: one if it lies within two bits of its
codeword, six if it lies at three.  Two words that differ in at most two bits
share a key: the word midway between them is within three bits of some codeword,
which is then within four of both.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator polynomial of the code.
_GENERATOR = 0xC75
MOST_KEYS = 6


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each word modulo the generator polynomial: which errors separate it from a codeword."""
    rest = words.astype(np.int64).copy()
    for bit in range(WORD_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """For each of the 2,048 remainders, the error patterns of up to four bits that leave it; -1 fills up."""
    table = np.full((2048, MOST_KEYS), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(WORD_BITS), weight)])
        for pattern, rest in zip(patterns.tolist(), _remainders(patterns).tolist(), strict=True):
            table[rest, used[rest]] = pattern
            used[rest] += 1
    return table


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """A row of up to six 12-bit codeword numbers for each 23-bit word; -1 fills up."""
    words = words.astype(np.int64)
    errors = _errors()[_remainders(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
