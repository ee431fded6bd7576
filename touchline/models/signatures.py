"""Random-hyperplane LSH signatures (SimHash) for filtering candidate pairs of similar vectors.

Each bit records which side of a random hyperplane a vector lies on. The probability that two
vectors differ in a given bit is their angle divided by pi (Charikar, 2002).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from touchline.runtime import runs_in_tasks

SIGNATURE_BITS = 512


@runs_in_tasks
@dataclass(frozen=True)
class Signatures:
    """Compute and cluster signatures, which match within a Hamming distance of ``tolerance``."""

    tolerance: int

    def of(self, vectors: np.ndarray) -> list[bytes]:
        """Return each vector's signature. A fixed seed gives every task the same hyperplanes."""
        normals = np.random.default_rng(2).standard_normal(
            (vectors.shape[1], SIGNATURE_BITS), np.float32
        )
        return [bits.tobytes() for bits in np.packbits(vectors @ normals > 0, axis=1)]

    def clumps(
        self, signatures: list[bytes], group_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Label each signature with the lowest index in its connected component, or -1 if isolated.

        Signatures with the same value in ``group_ids`` are never matched directly.
        """
        bits = np.unpackbits(np.frombuffer(b"".join(signatures), np.uint8)).reshape(
            -1, SIGNATURE_BITS
        )
        signs = 2 * bits.astype(np.float32) - 1
        adjacency = signs @ signs.T >= SIGNATURE_BITS - 2 * self.tolerance
        if group_ids is not None:
            adjacency &= group_ids[:, None] != group_ids
            np.fill_diagonal(adjacency, True)
        labels = np.full(len(adjacency), -1)
        for start in np.flatnonzero(adjacency.sum(axis=1) > 1):
            frontier = [start] if labels[start] < 0 else []
            while len(frontier):
                labels[frontier] = start
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels


def plan_signatures(similarity: float, recall: float) -> Signatures:
    """Choose the smallest tolerance that achieves ``recall`` at the given cosine similarity."""
    p_mismatch = math.acos(similarity) / math.pi
    pmf = (
        math.comb(SIGNATURE_BITS, n)
        * p_mismatch**n
        * (1 - p_mismatch) ** (SIGNATURE_BITS - n)
        for n in range(SIGNATURE_BITS)
    )
    return Signatures(sum(cdf < recall for cdf in accumulate(pmf)))
