"""Helpers for vectors, which are serialized as float32 bytes between tasks."""

import numpy as np
import pyarrow as pa

from touchline.runtime import runs_in_tasks


@runs_in_tasks
def unpacked(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize one or more packed vectors into a matrix with one row per vector."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(
        len(packed), -1
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
