"""Random-hyperplane locality-sensitive hashing (LSH) for vectors.

A random hyperplane separates two vectors at an angle θ with probability θ / π.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np

SKETCH_BITS = 256
# Comparing a vector with this many unrelated ones costs less than shuffling it once more.
_BUCKET_SIZE = 128
_MIN_BITS = 8
# Fraction of the false-negative budget allocated to sketch filtering; the hash tables get the rest.
_SKETCH_SHARE = 0.001


@dataclass(frozen=True)
class SignHashing:
    """LSH parameters: table count, bits per key and maximum Hamming distance between sketches."""

    tables: int
    bits: int
    sketch_distance: int

    @classmethod
    def for_recall(
        cls, vector_count: int, threshold: float, recall: float
    ) -> SignHashing:
        """Choose parameters that keep buckets small and reach `recall` at the cosine `threshold`."""
        flip_prob = math.acos(threshold) / math.pi
        bits = max(_MIN_BITS, (vector_count // _BUCKET_SIZE).bit_length())
        tables = math.log(
            (1 - recall) * (1 - _SKETCH_SHARE), 1 - (1 - flip_prob) ** bits
        )
        distance_cdf = accumulate(
            math.comb(SKETCH_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (SKETCH_BITS - n)
            for n in range(SKETCH_BITS)
        )
        max_distance = sum(
            1 - prob > (1 - recall) * _SKETCH_SHARE for prob in distance_cdf
        )
        return cls(math.ceil(tables), bits, max_distance)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector, containing its bucket key for each hash table."""
        signs = (
            vectors
            @ _generate_hyperplanes(vectors.shape[1], self.tables * self.bits, seed=0)
            > 0
        )
        return signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector, with `SKETCH_BITS` extra sign bits packed in 64-bit words."""
        signs = (
            vectors @ _generate_hyperplanes(vectors.shape[1], SKETCH_BITS, seed=1) > 0
        )
        return np.packbits(signs, axis=1).view(np.int64)

    def has_partner(self, sketches: np.ndarray) -> np.ndarray:
        """Return a mask of the sketches in a bucket that have another within `sketch_distance`."""
        distances = np.zeros((len(sketches), len(sketches)), np.uint16)
        for word in sketches.view(np.uint64).T:
            distances += np.bitwise_count(word ^ word[:, None])
        return (distances <= self.sketch_distance).sum(axis=1) > 1


@lru_cache(maxsize=8)
def _generate_hyperplanes(dim: int, count: int, seed: int) -> np.ndarray:
    return np.random.RandomState([seed, dim]).standard_normal((dim, count))
