"""Locality-sensitive hashing (LSH) on the unit sphere: similar vectors very likely share a bucket.

Uses cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015): a vector's bucket
is given by its nearest random direction in each of a few sets. For the same recall and bucket size,
it needs a fraction of the hash tables that hyperplane LSH does.
"""

import math
from dataclasses import dataclass

import numpy as np

from touchline.runtime import runs_in_tasks

MIN_CELLS = 16
MAX_DIRECTIONS = 1024
TRIAL_PAIRS = 20_000
_SIGNS = np.float32([-1, 1])


def _nearest_direction(projections: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest signed axis, given its projections onto the axes."""
    return np.concatenate([projections, -projections], axis=1).argmax(axis=1)


@runs_in_tasks
@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``copies`` independent hash tables of ``directions ** sets`` buckets each."""

    sets: int
    directions: int
    copies: int

    def axes(self, dim: int) -> np.ndarray:
        """Generate projection axes, once per task. A fixed seed keeps them identical across tasks."""
        return np.random.default_rng(0).standard_normal(
            (dim, self.directions // 2), np.float32
        )

    def of(self, vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every hash table.

        All sets share ``axes``, but each applies its own coordinate permutation and sign flips.
        """
        rng, dim = np.random.default_rng(3), len(axes)
        buckets = np.tile(np.arange(self.copies), (len(vectors), 1))
        for table in range(self.copies):
            for _ in range(self.sets):
                rotated = vectors[:, rng.permutation(dim)] * rng.choice(_SIGNS, dim)
                projections = rotated @ axes
                buckets[:, table] = buckets[
                    :, table
                ] * self.directions + _nearest_direction(projections)
        return buckets


def plan_lsh(
    num_vectors: int, bucket_size: int, similarity: float, recall: float
) -> CrossPolytopeLSH:
    """Choose LSH parameters that achieve ``recall`` for pairs at the given ``similarity``.

    Buckets hold at most ``bucket_size`` vectors on average. The probability that such a pair hashes
    to the same direction has no closed form, so it is estimated by Monte Carlo simulation.
    """
    num_buckets = max(MIN_CELLS, num_vectors / bucket_size)
    num_sets = math.ceil(math.log(num_buckets, MAX_DIRECTIONS))
    num_axes = math.ceil(num_buckets ** (1 / num_sets) / 2)
    samples, noise = np.random.default_rng(1).standard_normal(
        (2, TRIAL_PAIRS, num_axes), dtype=np.float32
    )
    perturbed = similarity * samples + math.sqrt(1 - similarity**2) * noise
    collision_prob = np.sum(
        _nearest_direction(samples) == _nearest_direction(perturbed)
    ) / (TRIAL_PAIRS + 1)
    return CrossPolytopeLSH(
        num_sets,
        2 * num_axes,
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob**num_sets)),
    )
