"""The binary Golay code of length 23, used as a hash that forgives bit errors.

Each 23-bit word lies within 3 bits of exactly one of the 4,096 codewords. The
keys of a word are the indices of all codewords within 4 bits of it: one or
six. Two words that differ in at most 2 bits have a word between them that is
at most 1 bit from either; its nearest codeword is within 4 bits of both, so
they always share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, DATA = 23, 12
PARITY = LENGTH - DATA
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GENERATOR = 0b101011100011
REACH = 4
NO_KEY = -1


@cache
def _parity() -> np.ndarray:
    """For each value of the data bits the parity bits that complete a codeword."""
    words = np.arange(1 << DATA, dtype=np.int64) << PARITY
    for bit in range(LENGTH - 1, PARITY - 1, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - PARITY)), words)
    return words


@cache
def _corrections() -> np.ndarray:
    """For each syndrome the bit patterns of weight 4 or less that lead to a codeword; rows are filled with -1."""
    found: list[list[int]] = [[] for _ in range(1 << PARITY)]
    parity = _parity()
    for weight in range(REACH + 1):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << b for b in bits)
            found[parity[error >> PARITY] ^ (error & (1 << PARITY) - 1)].append(error)
    table = np.full((len(found), max(map(len, found))), NO_KEY, dtype=np.int64)
    for syndrome, errors in enumerate(found):
        table[syndrome, : len(errors)] = errors
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """A row of keys (12 bits each) for every 23-bit word; unused places hold -1."""
    words = np.asarray(words, dtype=np.int64)
    errors = _corrections()[_parity()[words >> PARITY] ^ (words & (1 << PARITY) - 1)]
    return np.where(errors == NO_KEY, NO_KEY, (words[:, None] ^ errors) >> PARITY)
