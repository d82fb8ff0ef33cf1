"""Keys from the binary Golay code, for finding bit strings that differ in a few places.

The code's 4096 codewords of 23 bits lie so that every 23-bit string is within
three bits of exactly one of them. If two strings differ in at most one bit, the
codeword nearest to one is within four bits of the other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator polynomial: 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    return rest


def _patterns(weight: int) -> np.ndarray:
    return np.array([sum(1 << i for i in places) for places in combinations(range(LENGTH), weight)], np.int64)


def _corrections() -> np.ndarray:
    """For each syndrome, the bits to flip to reach every codeword within four bits.

    The first column leads to the nearest codeword. Where that is three bits away,
    five others are four bits away; elsewhere the first is repeated.
    """
    table = np.zeros((2048, 6), np.int64)
    for weight in (1, 2, 3):
        errors = _patterns(weight)
        table[syndrome(errors)] = errors[:, None]
    errors = _patterns(4)
    groups = errors[np.argsort(syndrome(errors), kind="stable")].reshape(-1, 5)
    table[syndrome(groups[:, 0]), 1:] = groups
    return table


_CORRECTIONS = _corrections()


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys (0 to 4095) that any two words differing in at most one bit have in common.

    Returns six columns and whether each is in use. The first is the nearest codeword.
    Two such words with different nearest codewords are three bits from their own and four
    from the other's; these codewords are seven bits apart, so just one has an even
    number of ones. It is enough that words take that one, beside their own.
    """
    codewords = words[:, None] ^ _CORRECTIONS[syndrome(words)]
    used = (codewords != codewords[:, :1]) & (np.bitwise_count(codewords) % 2 == 0)
    used[:, 0] = True
    return codewords >> 11, used
