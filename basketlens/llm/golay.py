"""Fuzzy keys from the binary Golay code of length 23.

The code is perfect: each 23-bit word lies within three bits of exactly one of its 4,096
codewords.  Decoding a word and each of its one-bit neighbours gives at most six codewords,
and two words that differ in at most two bits always have one of them in common: the word
halfway between them is a neighbour of both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
LENGTH = 23
MOST_KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_HIGH = np.array([_remainder(i << 11) for i in range(4096)], np.uint32)
_ERROR = np.zeros(2048, np.uint32)
for _weight in (1, 2, 3):
    for _bits in combinations(range(LENGTH), _weight):
        _word = sum(1 << b for b in _bits)
        _ERROR[_remainder(_word)] = _word


def decode(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _ERROR[_HIGH[words >> 11] ^ (words & 2047)]) >> 11


def nearby(words: np.ndarray, bits: int) -> np.ndarray:
    """Up to six codeword numbers for each word of ``bits`` bits, one row each, -1 where there are fewer."""
    flips = np.array([0] + [1 << b for b in range(bits)], np.uint32)
    found = np.sort(decode(words.astype(np.uint32)[:, None] ^ flips), axis=1).astype(np.int64)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    out = np.full((len(found), MOST_KEYS), -1, np.int64)
    row, column = np.nonzero(new)
    out[row, new.cumsum(axis=1)[row, column] - 1] = found[row, column]
    return out
