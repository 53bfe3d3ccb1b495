"""A tree-structured conditional random field (CRF) with one binary label per node.

The log potential of a labelling sums the feature weights of each positive node. Each edge with a
positive parent also adds a ``parent_weight``, plus a ``pair_weight`` if the child is positive too.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_LEARNING_RATE = 0.25
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class Trees:
    """A forest stored as per-node arrays of parent index, depth and feature values.

    Roots have depth 0. A node's first feature is also the type of the edge to its parent.
    """

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])[1:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one weight row per feature, then parent and pair weights by edge type."""

    weights: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact P(node = 1) and P(node = 1, parent = 1) by sum-product message passing."""
        parent_weight, pair_weight = self.weights[-2:, trees.features[:, 0]]
        logits = sum(row[values] for row, values in zip(self.weights, trees.features.T))
        # Upward pass: accumulate the evidence from each node's subtree into its logit.
        for nodes in reversed(trees.levels):
            positive_message = parent_weight[nodes] + np.logaddexp(
                0, logits[nodes] + pair_weight[nodes]
            )
            np.add.at(
                logits,
                trees.parents[nodes],
                positive_message - np.logaddexp(0, logits[nodes]),
            )
        # Downward pass: the parent's marginal supplies the evidence from the rest of the tree.
        node_probs = _sigmoid(logits)
        joint_probs = np.zeros(len(logits))
        for nodes in trees.levels:
            parent_probs = node_probs[trees.parents[nodes]]
            joint_probs[nodes] = parent_probs * _sigmoid(
                logits[nodes] + pair_weight[nodes]
            )
            node_probs[nodes] = (
                joint_probs[nodes] + (1 - parent_probs) * node_probs[nodes]
            )
        return node_probs, joint_probs

    @classmethod
    def fit(
        cls,
        trees: Trees,
        labels: np.ndarray,
        n_values: int,
        steps: int = 150,
        l2_penalty: float = 0.5,
    ) -> "TreeModel":
        """Fit the model by maximizing the L2-regularized log-likelihood with Adam.

        The log-likelihood gradient is the observed feature counts minus the expected counts.
        """
        has_parent = trees.depths > 0
        parents = trees.parents
        columns = list(np.ascontiguousarray(trees.features.T, np.intp))
        model = cls(np.zeros((len(columns) + 2, n_values)))
        first_moment = second_moment = np.zeros_like(model.weights)
        for step in range(1, steps + 1):
            node_probs, joint_probs = model.marginals(trees)
            residuals = [labels - node_probs] * len(columns)
            residuals += [
                has_parent * residuals[0][parents],
                has_parent * (labels * labels[parents] - joint_probs),
            ]
            sums = map(
                np.bincount,
                [*columns, *columns[:1] * 2],
                residuals,
                [n_values] * len(residuals),
            )
            gradient = np.array(list(sums)) - l2_penalty * model.weights
            first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
            second_moment = _SMOOTHING * second_moment + (1 - _SMOOTHING) * gradient**2
            scale = (1 - _MOMENTUM**step) * np.sqrt(
                second_moment / (1 - _SMOOTHING**step)
            ) + 1e-9
            model = cls(model.weights + _LEARNING_RATE * first_moment / scale)
        return model
