"""Fuzzy hashing of 64-bit fingerprints using the binary Golay code (Berkovich and El-Qawasmeh 2000).

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word and its
one-bit neighbours decode to either one or six codewords. Two words within distance 2 share a neighbour, and therefore
share one of those codewords.
"""

import math
from itertools import combinations, pairwise, product

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
BIT_MASKS = [1 << bit for bit in range(WORD_BITS)]
MAX_NEARBY_CODEWORDS = 6
SEGMENTS = list(pairwise((0, 22, 43, 64)))
# With three bit errors in every segment, no segment is guaranteed to have a matching codeword.
MAX_HAMMING_DISTANCE = 3 * len(SEGMENTS) - 1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS)) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_patterns = np.array(
        [
            sum(bits)
            for n_errors in range(4)
            for bits in combinations(BIT_MASKS, n_errors)
        ]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


ERROR_PATTERNS = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ ERROR_PATTERNS[_compute_syndromes(words)]) >> CHECK_BITS


# The code is linear, so the XOR deltas between a word's codeword and its neighbours' depend only on its syndrome.
NEARBY_INDEX_DELTAS = np.array(
    [
        np.resize(np.unique(row), MAX_NEARBY_CODEWORDS)
        for row in decode(ERROR_PATTERNS[:, None] ^ BIT_MASKS)
    ]
)


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return one row per word: its codeword index, then the five other indices that its one-bit neighbours decode to.

    If all neighbours decode to the word's own codeword, that index is repeated instead.
    """
    return decode(words)[:, None] ^ NEARBY_INDEX_DELTAS[_compute_syndromes(words)]


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return one row of keys per fingerprint. Fingerprints within Hamming distance ``max_distance`` always share a key.

    By the pigeonhole principle, at most ``max_distance // 3`` segments differ by more than two bits, so each key
    concatenates one codeword index from each of the other segments. The total error in those segments is also bounded,
    and each fingerprint only has to cover half of it, which limits how many segments need a neighbour's index.
    For distances up to 2, this produces at most 16 keys of 36 bits.
    """
    n_key_segments = len(SEGMENTS) - max_distance // 3
    max_perturbed = math.ceil(max_distance * n_key_segments // len(SEGMENTS) / 2)
    probes = [
        probe
        for probe in product(range(MAX_NEARBY_CODEWORDS), repeat=n_key_segments)
        if np.count_nonzero(probe) <= max_perturbed
    ]
    segments = [
        nearby_indices((fingerprints >> start) & ((1 << (end - start)) - 1))
        for start, end in SEGMENTS
    ]
    keys = []
    for combination_id, key_segments in enumerate(
        combinations(segments, n_key_segments)
    ):
        packed_keys = combination_id
        for indices, columns in zip(key_segments, np.transpose(probes)):
            packed_keys = packed_keys << INDEX_BITS | indices[:, columns]
        keys.append(packed_keys)
    return np.hstack(keys)
