"""LSH bands and odd sketches built from MinHash signatures (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash value flips one bit in a small bitmap. Values shared by two sets cancel out when their
bitmaps are XORed, so the popcount measures only the symmetric difference. The estimate is most
accurate for highly similar sets, which is what matters for near-duplicate detection.
"""

from __future__ import annotations

import math

import numpy as np

NUM_PERMUTATIONS = 256
_BIT_WIDTH = 9
SKETCH_BITS = 1 << _BIT_WIDTH
# Allowed false negative rate for pairs exactly at the threshold, applied separately to bands and sketches.
_FALSE_NEGATIVE_RATE = 5e-6
_SHINGLE_BATCH_SIZE = 1024

_rng = np.random.RandomState(2014)
_HASH_MULTIPLIERS = _rng.randint(0, 1 << 32, NUM_PERMUTATIONS, np.uint32) | np.uint32(1)
_FACTORS, _TERMS = _rng.randint(
    0, 1 << 64, (2, NUM_PERMUTATIONS), np.uint64
) | np.uint64(1)


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature of a set of 64-bit hashes, rehashing each minimum to 64 bits per permutation."""
    values = shingles.astype(np.uint32) | 1
    minima = np.full(NUM_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * _HASH_MULTIPLIERS
        minima = np.minimum(minima, permuted.min(axis=0))
    return minima * _FACTORS + _TERMS


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size that stays within the allowed false negative rate at the threshold."""
    valid_sizes = (
        r
        for r in range(1, 33)
        if (1 - threshold**r) ** (NUM_PERMUTATIONS // r) <= _FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one key per LSH band for each signature."""
    num_bands = NUM_PERMUTATIONS // rows_per_band
    return (
        signatures[:, : num_bands * rows_per_band]
        .reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return the odd sketch of each signature, packed into 64-bit words."""
    bit_indices = (signatures >> np.uint64(64 - _BIT_WIDTH)).astype(np.int64)
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    )
    return (
        np.packbits(flip_counts % 2 == 1)
        .view(np.uint64)
        .reshape(len(signatures), SKETCH_BITS // 64)
    )


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard similarity between the left and right sketches."""
    hamming_distances = np.zeros((len(left), len(right)), np.uint16)
    for word in range(left.shape[1]):
        hamming_distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
    return _JACCARD_LOOKUP[hamming_distances]


def similarity_lower_bound(threshold: float) -> float:
    """Return a lower bound on the estimate for pairs at the threshold, given the allowed false negative rate."""
    # Probability distribution of the number of set bits, updated after each bit flip.
    popcount_probs = np.eye(1, SKETCH_BITS + 1)[0]
    set_fraction = np.linspace(0, 1, SKETCH_BITS + 1)
    marginal = np.zeros_like(popcount_probs)
    for mismatches in range(NUM_PERMUTATIONS + 1):
        binom = math.comb(NUM_PERMUTATIONS, mismatches)
        marginal += popcount_probs * (
            binom
            * (1 - threshold) ** mismatches
            * threshold ** (NUM_PERMUTATIONS - mismatches)
        )
        for _ in range(2):
            popcount_probs = np.roll(popcount_probs * set_fraction, -1) + np.roll(
                popcount_probs * (1 - set_fraction), 1
            )
    return float(
        _JACCARD_LOOKUP[np.searchsorted(np.cumsum(marginal), 1 - _FALSE_NEGATIVE_RATE)]
    )


def _build_jaccard_lookup() -> np.ndarray:
    parity_bias = np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1e-9)
    return np.maximum(
        1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0
    ).astype(np.float32)


_JACCARD_LOOKUP = _build_jaccard_lookup()
