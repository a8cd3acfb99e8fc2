"""The perfect binary Golay code: each 23-bit word is within 3 bits of one of 4096 codewords."""

from __future__ import annotations

from itertools import combinations

import numpy as np

_LENGTH, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_RADIUS, _MOST_CODEWORDS = 4, 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    remainders = words.astype(np.int64)
    for shift in reversed(range(_LENGTH - _CHECK_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    error_positions = (
        c for n in range(_RADIUS + 1) for c in combinations(range(_LENGTH), n)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for syndrome, pattern in zip(
        compute_syndromes(patterns).tolist(), patterns.tolist()
    ):
        table[syndrome].append(pattern)
    return np.array(
        [row + [-1] * (_MOST_CODEWORDS - len(row)) for row in table], np.int32
    )


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codeword_indexes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the 12-bit indexes of the one or six codewords within Hamming distance 4 of each word.

    Returns parallel arrays of word positions and codeword indexes. Two words that differ in at
    most two bits share an index: that of the codeword to which a word halfway between them decodes.
    """
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    word_indexes, pattern_indexes = np.nonzero(errors >= 0)
    return (
        word_indexes,
        (words[word_indexes] ^ errors[word_indexes, pattern_indexes]) >> _CHECK_BITS,
    )
