"""A conditional random field over a page's DOM tree.

Each node is *frame* (the layout around the article), *content* or *clutter* (boilerplate). Its
features determine its unary potentials, and a parent-child potential propagates states down the
tree: frame may contain any state, content may contain clutter, and clutter contains only clutter.
As a result, a two-word paragraph inside the article is content, while a long, well-written comment
is not. An upward and a downward pass of sum-product message passing give exact marginals. The trees
of many pages are processed as a batch, one level at a time.
"""

from dataclasses import dataclass

import numpy as np

from touchline.llm.dom import FEATURES, NAME_FEATURES, Node, extract_features

FRAME, CONTENT, CLUTTER = range(3)

# Training starts from these log-potentials and is regularized towards them, so features absent from
# the labelled pages keep their prior weights. The columns are frame, content and clutter.
PRIOR_VOTES = {
    "article_markup": (0, 4, 0),
    "content_name": (0, 2, 0),
    "clutter_markup": (0, 0, 20),
    "insert_name": (0, 0, 12),
    "furniture_name": (0, 0, 4),
    "furniture_word": (0, 0, 4),
    "titled_section": (0, 0, -1),
    "core": (0, 12, -8),
    "around_core": (0, -10, -20),
    "outside_article": (0, -4, 0),
    "other_article": (0, 0, 1),
    "link_list": (0, 0, 8),
    "headline": (0, 5, 0),
    "prose": (-1, 0, 0),
    "bulk": (0, 0, -0.5),
}
PRIOR_TRANSITIONS = ((0, -3, -4), (-30, 0, -6), (-30, -30, 0))
PRIOR_VARIANCE = 16.0
# Tighter prior for the transitions, which define the states, and for the name token features.
NARROW_VARIANCE = 0.5


class Forest:
    """The DOM trees of a batch of pages, stored as flat arrays."""

    def __init__(self, pages: list[list[Node]]):
        nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        offsets = np.cumsum([0, *sizes])[:-1]
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.parent = np.array([node.parent for node in nodes]) + offsets[self.page]
        self.texts = [node.text for node in nodes]
        self.leaves = np.flatnonzero([text is not None for text in self.texts])
        features = [
            np.array(extract_features(page), int).reshape(-1, 2) for page in pages
        ]
        self.node, self.feature = np.concatenate(
            [pairs + (offset, 0) for pairs, offset in zip(features, offsets)]
        ).T
        depth = np.array([node.depth for node in nodes])
        self.levels = np.split(np.argsort(depth), np.cumsum(np.bincount(depth))[:-1])


def sum_product(
    parent: np.ndarray,
    levels: list[np.ndarray],
    evidence: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's marginals and the expected count of each parent-child state pair.

    ``evidence`` holds the node log-potentials and ``transitions`` the edge potentials. The roots,
    in ``levels[0]``, are treated as children of a virtual frame node.
    """
    subtree_scores = evidence.copy()
    likelihood = np.empty_like(evidence)
    for depth, level in reversed(list(enumerate(levels))):
        likelihood[level] = np.exp(
            subtree_scores[level] - subtree_scores[level].max(axis=1, keepdims=True)
        )
        if depth:
            np.add.at(
                subtree_scores, parent[level], np.log(likelihood[level] @ transitions.T)
            )

    upward = likelihood @ transitions.T
    marginals = np.empty_like(evidence)
    downward = np.empty_like(evidence)
    for depth, level in enumerate(levels):
        downward[level] = (
            marginals[parent[level]] if depth else np.eye(3)[FRAME]
        ) / upward[level]
        marginals[level] = (downward[level] @ transitions) * likelihood[level]
    return marginals, transitions * (downward.T @ likelihood)


@dataclass(frozen=True)
class ContentModel:
    """CRF log-potentials: three rows of parent-to-child transitions, then one row per feature."""

    weights: np.ndarray

    @classmethod
    def prior(cls) -> "ContentModel":
        """Return an untrained model initialized with the prior weights."""
        feature_weights = [PRIOR_VOTES[name] for name in FEATURES]
        return cls(
            np.vstack(
                [PRIOR_TRANSITIONS, feature_weights, np.zeros((NAME_FEATURES, 3))]
            )
        )

    @property
    def transitions(self) -> np.ndarray:
        """The transition matrix, row-normalized so that subtree size alone favours no state."""
        potentials = np.exp(self.weights[:3])
        return potentials / potentials.sum(axis=1, keepdims=True)

    def content(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is content."""
        return self._infer(forest, self._evidence(forest))[0][:, CONTENT]

    def gradient(self, forest: Forest, is_content: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient for the leaf labels. Non-leaf states are latent."""
        evidence = self._evidence(forest)
        free, free_pairs = self._infer(forest, evidence)
        allowed = (np.arange(3) == CONTENT) == is_content[:, None]
        evidence[forest.leaves] += np.where(allowed, 0, -np.inf)
        clamped, clamped_pairs = self._infer(forest, evidence)
        pair_diff = clamped_pairs - free_pairs
        gradient = np.zeros_like(self.weights)
        gradient[:3] = pair_diff - self.transitions * pair_diff.sum(
            axis=1, keepdims=True
        )
        np.add.at(gradient[3:], forest.feature, (clamped - free)[forest.node])
        return gradient

    def _evidence(self, forest: Forest) -> np.ndarray:
        evidence = np.zeros((len(forest.parent), 3))
        np.add.at(evidence, forest.node, self.weights[3:][forest.feature])
        return evidence

    def _infer(
        self, forest: Forest, evidence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_product(forest.parent, forest.levels, evidence, self.transitions)


def train(forest: Forest, is_content: np.ndarray, iterations: int = 60) -> ContentModel:
    """Fit the maximum a posteriori model to the leaf labels by resilient gradient ascent (Rprop).

    The weights in ``PRIOR_VOTES`` may grow or shrink to zero, but never change sign. Otherwise even
    a tiny penalty on prose would accumulate and drop articles longer than any in the training set.
    """
    model = prior = ContentModel.prior()
    step = np.full(prior.weights.shape, 0.1)
    prev_direction = 0
    variance = np.full(prior.weights.shape, PRIOR_VARIANCE)
    variance[:3] = variance[-NAME_FEATURES:] = NARROW_VARIANCE
    signs = np.sign(prior.weights[3:-NAME_FEATURES])
    for _ in range(iterations):
        prior_gradient = (prior.weights - model.weights) / variance
        direction = np.sign(
            np.round(model.gradient(forest, is_content) + prior_gradient, 6)
        )
        sign_agreement = direction * prev_direction
        step = np.minimum(
            step * np.select([sign_agreement > 0, sign_agreement < 0], [1.3, 0.5], 1), 1
        )
        prev_direction = np.where(sign_agreement < 0, 0, direction)
        weights = model.weights + step * prev_direction
        weights[3:-NAME_FEATURES] = signs * np.maximum(
            signs * weights[3:-NAME_FEATURES], 0
        )
        model = ContentModel(weights)
    return model
