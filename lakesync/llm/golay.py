"""The binary Golay code of length 23: every word is within 3 bits of exactly one of its 4096 codewords."""

from __future__ import annotations

import numpy as np

LENGTH, MESSAGE_BITS, RADIUS = 23, 12, 3
CHECK_BITS = LENGTH - MESSAGE_BITS
#: Coefficients of the generator polynomial, highest first.
GENERATOR = 0b101011100011


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each word by the generator; 0 for codewords."""
    words = np.array(words, np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - CHECK_BITS)), words)
    return words


def errors_by_syndrome(extra: int) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of ``RADIUS + extra`` bits exactly (all up to ``RADIUS`` for 0), sorted by syndrome, and where each syndrome starts.

    A word plus such a pattern of its own syndrome is a codeword that far away.
    """
    every = np.arange(1 << LENGTH, dtype=np.uint32)
    weight = np.bitwise_count(every)
    patterns = every[weight <= RADIUS] if extra == 0 else every[weight == RADIUS + extra]
    found = syndromes(patterns)
    order = np.argsort(found, kind="stable")
    return patterns[order].astype(np.int64), np.searchsorted(found[order], np.arange((1 << CHECK_BITS) + 1))
