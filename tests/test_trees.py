"""Compare vectorized tree evaluation with row-by-row traversal, using synthetic trees and data."""

from unittest.mock import patch

import numpy as np
import pytest

from starcast.operators import trees
from starcast.operators.trees import LEAF_MARKER, Tree

NUM_FEATURES = 5
FEATURE_VECTORS = (
    np.random.default_rng(0).integers(0, 8, (300, NUM_FEATURES)).astype(float).tolist()
)


def make_full_tree(depth):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = nodes < 2**depth - 1
    return Tree(
        drawn=np.arange(NUM_FEATURES),
        feature=np.where(
            is_split, rng.integers(0, NUM_FEATURES - 1, len(nodes)), LEAF_MARKER
        ),
        threshold=rng.integers(1, 7, len(nodes)).astype(float),
        left=is_split * (2 * nodes + 1),
        gain=is_split * 1.0,
        value=~is_split * rng.normal(size=len(nodes)),
        rows=2 ** (depth - np.log2(nodes + 1).astype(int)),
    )


def traverse_forest(forest, vector):
    prediction = 0.0
    contributions = [0.0] * NUM_FEATURES
    for tree, node_means in forest:
        node = 0
        while (feature := tree.feature[node]) != LEAF_MARKER:
            child = tree.left[node] + (vector[feature] > tree.threshold[node])
            contributions[feature] += node_means[child] - node_means[node]
            node = child
        prediction += tree.value[node]
    return prediction, contributions


def collect_actual_and_expected(table, build_column):
    """Return (actual value, expected prediction, expected contributions) for each row.

    Fail if any tree but the largest traverses row index lists via ``Tree.steps``.
    """
    forest = [*map(make_full_tree, (0, 1, 4, 7, 8))]
    original_steps = Tree.steps

    def guarded_steps(tree, *args):
        if len(tree.feature) < 256:
            raise RuntimeError("A small tree followed lists of rows.")
        return original_steps(tree, *args)

    with patch.object(Tree, "steps", guarded_steps):
        features_df = table(zip(FEATURE_VECTORS), "features array<double>")
        rows = features_df.select("features", build_column(forest)).collect()
    forest_with_means = [(tree, tree.mean_outputs()) for tree in forest]
    return [
        (actual, *traverse_forest(forest_with_means, vector)) for vector, actual in rows
    ]


def test_contributions_are_looked_up_by_leaf(table):
    rows = collect_actual_and_expected(
        table, lambda forest: trees.contributions(forest, "features", NUM_FEATURES)
    )
    for actual, _, expected in rows:
        assert actual == pytest.approx(expected, abs=1e-12) and actual[-1] == 0


def test_small_trees_use_vectorized_prediction(table):
    for actual, expected, _ in collect_actual_and_expected(
        table, lambda forest: trees.prediction(forest, "features")
    ):
        assert actual == expected
