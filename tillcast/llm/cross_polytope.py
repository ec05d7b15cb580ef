"""Cross-polytope locality-sensitive hashing (LSH) with fast rotations and multiprobe (Andoni et al., 2015).

Each hash rotates a vector and returns the nearest signed axis. Three rounds of random sign flips and Hadamard
transforms approximate the rotation in O(d log d). Each table concatenates several hashes into a bucket key. Besides its
own bucket, a vector probes the next most likely buckets, found by substituting runner-up axes.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillcast.llm.batches import splitmix64

# Number of rotated coordinates per hash. Each hash has twice as many possible values.
AXES = 64

_CHOICES_PER_HASH = 3
_BUCKETS_PER_VECTOR = 1024
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class HashFamily:
    """An LSH family with ``tables`` hash tables, ``hashes`` hashes per table and ``probes`` buckets probed per table."""

    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, cosine: float, miss_rate: float, probes: int, seed: int
    ) -> "HashFamily":
        """Choose enough hashes to make chance collisions rare, and enough tables to meet ``miss_rate`` at ``cosine``.

        Rotated pairs behave like correlated Gaussian noise for any data, so the per-table hit rate is simulated on that.
        """
        hashes = math.ceil(
            math.log(max(num_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * AXES)
        )
        samples, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, 1, hashes, AXES), np.float32
        )
        left_keys, right_keys = (
            _select_probe_buckets(side, probes)
            for side in (samples, cosine * samples + math.sqrt(1 - cosine**2) * noise)
        )
        hits = np.any(
            left_keys[:, :, None] == right_keys[:, None, :], axis=(1, 2)
        ).sum()
        hit_rate = (hits + 1) / (_TRIAL_PAIRS + 2)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-hit_rate)), hashes, probes, seed
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``tables * probes`` signed 64-bit keys per vector. Vectors of different dimensions never share keys."""
        num_vectors, dim = vectors.shape
        padded_dim = max(AXES, 1 << (dim - 1).bit_length())
        num_coordinates = self.tables * self.hashes * AXES
        rotated = np.pad(vectors.T.astype(np.float32), ((0, padded_dim - dim), (0, 0)))
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (3, -(-num_coordinates // padded_dim), padded_dim, 1)
        ):
            rotated = hadamard(signs * rotated)
        coordinates = rotated.reshape(-1, num_vectors)[:num_coordinates].T.reshape(
            num_vectors, self.tables, self.hashes, AXES
        )
        return splitmix64(
            _select_probe_buckets(coordinates, self.probes) + np.uint64(dim)
        ).view(np.int64)


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform along axis 1 of a 3D array."""
    values = np.array(values, order="C")
    num_blocks, dim, num_vectors = values.shape
    for level in range(dim.bit_length() - 1):
        upper, lower = values.reshape(
            num_blocks, -1, 2, num_vectors << level
        ).transpose(2, 0, 1, 3)
        upper[...], lower[...] = upper + lower, upper - lower
    return values


def _select_probe_buckets(coordinates: np.ndarray, probes: int) -> np.ndarray:
    """Select the most likely buckets per vector and table from coordinates of shape (vectors, tables, hashes, axes).

    An axis costs the squared gap between its magnitude and the largest one. A beam search over the hashes keeps the
    buckets with the lowest total cost.
    """
    num_vectors, tables, hashes, _ = coordinates.shape
    top_axes = np.argpartition(-np.abs(coordinates), _CHOICES_PER_HASH)[
        ..., :_CHOICES_PER_HASH
    ]
    top_values = np.take_along_axis(coordinates, top_axes, -1)
    squared_gaps = (
        np.abs(top_values).max(axis=-1, keepdims=True) - np.abs(top_values)
    ) ** 2
    vertices = (2 * top_axes + (top_values < 0)).astype(np.uint64)

    keys = np.tile(np.arange(tables, dtype=np.uint64)[:, None], (num_vectors, 1, 1))
    costs = np.zeros((num_vectors, tables, 1))
    for hash_index in range(hashes):
        keys = (
            keys[..., None] * np.uint64(2 * AXES) + vertices[:, :, hash_index, None]
        ).reshape(num_vectors, tables, -1)
        costs = (costs[..., None] + squared_gaps[:, :, hash_index, None]).reshape(
            num_vectors, tables, -1
        )
        beam_indices = np.argsort(costs, kind="stable")[..., :probes]
        keys = np.take_along_axis(keys, beam_indices, -1)
        costs = np.take_along_axis(costs, beam_indices, -1)
    return splitmix64(keys.reshape(num_vectors, -1))
