"""Gradient-boosted trees for binary classification, trained on a bounded sample and scored as a column expression."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.corpus import nested_literal
from skyledger.llm.gated_attention import sigmoid

_TREES_SCHEMA = (
    "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A complete binary decision tree, with split thresholds in ``limits``.

    Node n routes a row to child 2n + 2 if its feature exceeds the threshold, otherwise to child 2n + 1.
    """

    features: list[int]
    limits: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees of equal ``depth`` whose predictions sum to the log odds."""

    trees: tuple[Tree, ...]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for an array of integer features."""

        def predict_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["features"][node]] > tree["limits"][node]).cast("int")
                )

            leaf_node = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.lit(0), descend
            )
            return tree["leaves"][leaf_node - F.size(tree["limits"])]

        def predict_log_odds(row: Column) -> Column:
            trees = nested_literal([asdict(tree) for tree in self.trees], _TREES_SCHEMA)
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
            )

        return 1 / (1 + F.exp(-evaluate_once(features, predict_log_odds)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.4,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss. Each level's splits are chosen from 32 quantiles per feature."""
    quantiles = np.quantile(
        features, np.linspace(0, 1, 32, endpoint=False), axis=0, method="lower"
    )
    splits = np.array(
        [
            (feature, value)
            for feature, values in enumerate(quantiles.T)
            for value in np.unique(values)
        ]
    )
    right_mask = (features[:, splits[:, 0]] > splits[:, 1]).astype(float)
    log_odds = np.zeros(len(labels))
    trees = []
    row_indices = np.arange(len(labels))
    for _ in range(num_trees):
        probability = sigmoid(log_odds)
        residual = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), int)
        split_indices = []
        for level in range(depth):
            node_mask = node == np.arange(2**level)[:, None]
            grad_stats = np.stack([node_mask * residual, node_mask * hessian])
            right = grad_stats @ right_mask
            left = grad_stats.sum(axis=2, keepdims=True) - right
            best_splits = (
                left[0] ** 2 / (left[1] + l2_reg) + right[0] ** 2 / (right[1] + l2_reg)
            ).argmax(axis=1)
            split_indices.extend(best_splits)
            node = 2 * node + right_mask[row_indices, best_splits[node]].astype(int)
        leaves = (
            learning_rate
            * np.bincount(node, residual, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + l2_reg)
        )
        log_odds += leaves[node]
        trees.append(Tree(*splits[split_indices].T.tolist(), leaves.round(4).tolist()))
    return BoostedTrees(tuple(trees), depth)
