"""Isolation forest (Liu, Ting and Zhou, 2008) for features in the range [0, 1]."""

import math
from dataclasses import dataclass

import numpy as np

# Split thresholds may fall this far outside a node's value range. Otherwise a feature that is
# constant in training (e.g. no symbols in clean texts) could never isolate an outlier.
MARGIN = 0.25
DEPTH = 20


def average_path_length(num_samples: int) -> float:
    """Return the expected leaf depth in a fully grown random tree of ``num_samples`` samples."""
    if num_samples <= 2:
        return max(num_samples - 1, 0)
    return (
        2 * (math.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


@dataclass(frozen=True)
class IsolationForest:
    """Trees stored as flat node arrays. The right child is ``left + 1``; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    path: np.ndarray
    scale: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Rows isolated in fewer splits score higher."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total_path_length = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(DEPTH):
                node = self.left[node] + (
                    values[row_offsets + self.feature[node]] > self.cut[node]
                )
            total_path_length += self.path[node]
        return 2 ** (-total_path_length / len(self.roots) / self.scale)


def fit_forest(
    rows: np.ndarray, num_trees: int = 64, max_samples: int = 256
) -> IsolationForest:
    """Fit each tree on a random subsample with a fixed seed. Empty input gives uniform scores."""
    rng = np.random.default_rng(0)
    nodes: list = [None] * num_trees
    pending = [
        (root, rng.permutation(rows)[:max_samples], 0) for root in range(num_trees)
    ]
    while pending:
        node, samples, depth = pending.pop()
        if depth == DEPTH or len(samples) < min(len(rows), 2) or not len(rows):
            nodes[node] = (
                0,
                np.inf,
                node,
                (depth or DEPTH) + average_path_length(len(samples)),
            )
            continue
        feature_draw, threshold_draw = rng.random(2)
        values = samples[:, (feature := int(feature_draw * rows.shape[1]))]
        low = max(values.min() - MARGIN, 0)
        high = min(values.max() + MARGIN, 1)
        is_right = values > (threshold := low + threshold_draw * (high - low))
        nodes[node] = (feature, threshold, len(nodes), 0.0)
        pending += [
            (len(nodes), samples[~is_right], depth + 1),
            (len(nodes) + 1, samples[is_right], depth + 1),
        ]
        nodes += [None, None]
    return IsolationForest(
        np.arange(num_trees),
        *map(np.array, zip(*nodes)),
        average_path_length(max_samples),
    )
