"""Multiprobe cross-polytope LSH (Andoni et al., 2015), for use on executors."""

from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
# Shorter vectors are padded, since sign flips in few dimensions give too few distinct rotations.
_MIN_ROTATION_DIMENSIONS = 64
# An odd multiplier that combines the vertices of one table into a 32-bit bucket code.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH whose hash functions randomly rotate a vector and return the nearest signed axis.

    A bucket code combines `hashes` such functions. In each of `tables` tables, a vector is indexed
    in its home bucket and also probes the next most likely ones, `probes` buckets in total. More
    hashes give smaller buckets for larger datasets; more tables and probes recover the lost recall.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 6
    seed: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by vector, table and probe. Probe 0 is the home bucket."""
        num_vectors, dimensions = vectors.shape
        padded_dimensions = (
            1
            << (max(dimensions, self.probes, _MIN_ROTATION_DIMENSIONS) - 1).bit_length()
        )
        padded = np.zeros((padded_dimensions, num_vectors), np.float32)
        padded[:dimensions] = vectors.T
        shape = (self.tables, self.hashes, _ROTATION_STEPS, padded_dimensions, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        codes_by_table = [
            self._likeliest([rotate(padded, flips) for flips in table])
            for table in signs
        ]
        return np.stack(codes_by_table, axis=1).view(np.int32)

    def _likeliest(self, rotations: list[np.ndarray]) -> np.ndarray:
        """Return the buckets that minimize the summed squared gaps to each rotation's top coordinate."""
        num_vectors = rotations[0].shape[1]
        codes, costs = np.zeros((num_vectors, 1), np.uint32), np.zeros(
            (num_vectors, 1), np.float32
        )
        for rotated in rotations:
            axes = _smallest_k_indices(-np.abs(rotated.T), self.probes)
            coordinates = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (coordinates < 0)).astype(np.uint32)
            gaps = np.abs(coordinates[:, :1]) - np.abs(coordinates)
            codes = (
                codes[:, :, None] * np.uint32(_HASH_MULTIPLIER) + vertices[:, None]
            ).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best = _smallest_k_indices(costs, self.probes)
            codes, costs = (
                np.take_along_axis(values, best, axis=1) for values in (codes, costs)
            )
        return codes


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by a sign flip and a fast Hadamard transform per row of `signs`."""
    dimensions = len(columns)
    for flips in signs:
        columns = columns * (flips / np.sqrt(dimensions, dtype=columns.dtype))
        for level in range(dimensions.bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            difference = halves[:, 0] - halves[:, 1]
            halves[:, 0] += halves[:, 1]
            halves[:, 1] = difference
    return columns


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` smallest values, smallest value first."""
    values, rows, columns = values.copy(order="C"), np.arange(len(values)), []
    for _ in range(k):
        columns.append(values.argmin(axis=1))
        values[rows, columns[-1]] = np.inf
    return np.stack(columns, axis=1)
