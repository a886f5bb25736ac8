"""Gradient-boosted trees, trained on a bounded sample and scored with built-in Spark functions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.expressions import nested_literal, let
from footfall.llm.logistic import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees in heap order: the root is node 1, and node n has children 2n and 2n + 1.

    A sample goes to the right child if its feature value exceeds the node's threshold. Each array has one row per tree.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.leaves.shape[1].bit_length() - 1

    def logits(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.ones(len(samples), int)
            for _ in range(self.depth):
                node = 2 * node + (
                    samples[np.arange(len(samples)), features[node]] > thresholds[node]
                )
            scores += leaves[node - len(leaves)]
        return scores

    def logit_column(self, feature_vector: Column) -> Column:
        """Predict the log-odds for a feature array column, embedding the trees as a single literal."""
        tree_params = zip(
            self.features.tolist(),
            self.thresholds.tolist(),
            self.leaves.tolist(),
            strict=True,
        )
        trees = nested_literal(
            [
                {"features": features, "cuts": thresholds, "leaves": leaves}
                for features, thresholds, leaves in tree_params
            ],
            "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>",
        )

        def score_tree(tree: Column, values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return 2 * node + (values[tree.features[node]] > tree.cuts[node]).cast(
                    "int"
                )

            return tree.leaves[
                F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), F.lit(1), select_child
                )
                - 2**self.depth
            ]

        return let(
            feature_vector,
            lambda values: F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + score_tree(tree, values)
            ),
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by second-order boosting on log loss, choosing splits from quantile-binned feature histograms."""
    num_samples, num_features = samples.shape
    bin_edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bins = np.column_stack(
        [
            np.searchsorted(bin_edges[feature], samples[:, feature])
            for feature in range(num_features)
        ]
    )
    shape = (num_trees, 2**depth)
    model = BoostedTrees(np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
    logits = np.zeros(num_samples)

    for tree in range(num_trees):
        probabilities = sigmoid(logits)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        node = np.zeros(num_samples, int)
        for num_nodes in (2**level for level in range(depth)):
            hist_index = (
                (node[:, None] * num_features + np.arange(num_features)) * _BINS + bins
            ).ravel()
            grad, hess = (
                np.bincount(
                    hist_index,
                    np.repeat(values, num_features),
                    num_nodes * num_features * _BINS,
                )
                .reshape(num_nodes, num_features, -1)
                .cumsum(2)
                for values in derivatives
            )
            gain = grad**2 / (hess + l2_reg) + (grad[..., -1:] - grad) ** 2 / (
                hess[..., -1:] - hess + l2_reg
            )
            feature, split_bin = np.divmod(gain.reshape(num_nodes, -1).argmax(1), _BINS)
            model.features[tree, num_nodes : 2 * num_nodes] = feature
            model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (
                bins[np.arange(num_samples), feature[node]] > split_bin[node]
            )
        grad, hess = (np.bincount(node, values, 2**depth) for values in derivatives)
        model.leaves[tree] = learning_rate * grad / (hess + l2_reg)
        logits += model.leaves[tree, node]
    return model
