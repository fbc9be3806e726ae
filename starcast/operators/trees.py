"""Array-backed regression trees, with ensemble predictions and feature contributions."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

LEAF_MARKER = -1
NODE_SCHEMA = (
    "tree_no int, node_no int, feature_index int, threshold double, left_node int, "
    "right_node int, leaf_value double, row_count bigint, drawn_features array<int>"
)

# Looks up one feature value per row: (row indices, feature indices) -> values.
FeatureValues = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A regression tree: its sampled features (``drawn``) and its nodes, parents before children.

    A split routes a row to ``left`` if its ``feature`` is at most ``threshold``, and otherwise to
    ``left + 1``. ``rows`` counts the sampled training rows that reached each node.
    """

    drawn: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def to_lists(self) -> dict[str, list]:
        """Convert the tree to a JSON-serializable dict of lists."""
        return {name: column.tolist() for name, column in vars(self).items()}

    @classmethod
    def from_lists(cls, columns: dict[str, list]) -> "Tree":
        """Deserialize a tree from the output of ``to_lists``."""
        return cls(**{name: np.array(column) for name, column in columns.items()})

    def steps(
        self, values: FeatureValues, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Advance ``nodes`` in place, yielding the active rows and their parent nodes per level."""
        active_rows = np.flatnonzero(self.feature[nodes] != LEAF_MARKER)
        while len(active_rows):
            parents = nodes[active_rows]
            children = self.left[parents] + (
                values(active_rows, self.feature[parents]) > self.threshold[parents]
            )
            nodes[active_rows] = children
            yield active_rows, parents
            active_rows = active_rows[self.feature[children] != LEAF_MARKER]

    def descend(self, values: FeatureValues, nodes: np.ndarray) -> np.ndarray:
        """Advance ``nodes`` to their leaves, in place."""
        for _ in self.steps(values, nodes):
            pass
        return nodes

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given an array of shape (features, rows).

        When node indices fit in a byte, comparing whole columns is faster than indexing by row.
        """
        if not columns.size or np.min_scalar_type(len(self.feature)) != np.uint8:
            roots = np.zeros(columns.shape[1], np.intp)
            return self.descend(lambda rows, features: columns[features, rows], roots)
        current_nodes = np.zeros(columns.shape[1], np.uint8)
        for node in np.flatnonzero(self.feature != LEAF_MARKER).tolist():
            goes_right = columns[self.feature[node]] > self.threshold[node]
            current_nodes += (current_nodes == node) * (
                np.uint8(self.left[node] - node) + goes_right
            )
        return current_nodes.astype(np.intp)

    def moves(self) -> dict[int, np.ndarray]:
        """Map each split feature to its cumulative contribution to the mean output at each node."""
        splits = np.flatnonzero(self.feature != LEAF_MARKER)
        means = self.mean_outputs()
        split_features, positions = np.unique(self.feature[splits], return_inverse=True)
        contribs = np.zeros((len(split_features), len(means)))
        for node, position in zip(splits, positions, strict=True):
            for child in (self.left[node], self.left[node] + 1):
                contribs[:, child] = contribs[:, node]
                contribs[position, child] += means[child] - means[node]
        return dict(zip(split_features.tolist(), contribs, strict=True))

    def mean_outputs(self) -> np.ndarray:
        """Return the mean leaf value of each node's subtree, weighted by row count."""
        totals = self.value * self.rows
        for node in np.flatnonzero(self.feature != LEAF_MARKER)[::-1]:
            totals[node] = totals[self.left[node]] + totals[self.left[node] + 1]
        return np.where(
            self.feature == LEAF_MARKER, self.value, totals / np.maximum(self.rows, 1)
        )


def prediction(trees: Sequence[Tree], features: Column | str) -> Column:
    """Predict from a feature array column by summing the leaf value from each tree."""

    @arrow_udf("double")
    def sum_leaf_values(vectors: pa.Array) -> pa.Array:
        columns = _to_column_major(vectors)
        predictions = np.zeros(len(vectors))
        for tree in trees:
            predictions += tree.value.take(tree.leaves(columns))
        return pa.array(predictions)

    return sum_leaf_values(features)


def base_value(trees: Sequence[Tree]) -> float:
    """Return the ensemble's expected prediction before any feature contributions."""
    return float(sum(tree.mean_outputs()[0] for tree in trees))


def contributions(trees: Sequence[Tree], features: Column | str, width: int) -> Column:
    """Compute each feature's contribution to the prediction, relative to ``base_value``."""
    lookups = [tree.moves() for tree in trees]

    @arrow_udf("array<double>")
    def sum_contributions(vectors: pa.Array) -> pa.Array:
        columns = _to_column_major(vectors)
        contribs = np.zeros((width, len(vectors)))
        for tree, lookup in zip(trees, lookups, strict=True):
            leaves = tree.leaves(columns)
            for feature, node_contribs in lookup.items():
                contribs[feature] += node_contribs.take(leaves)
        row_contribs = pa.FixedSizeListArray.from_arrays(contribs.T.ravel(), width)
        return row_contribs.cast(pa.list_(pa.float64()))

    return sum_contributions(features)


def compute_feature_importances(trees: Sequence[Tree], width: int) -> list[float]:
    """Return each feature's fraction of the total split gain; all zeros if there are no splits."""
    gains = np.zeros(width)
    for tree in trees:
        is_split = tree.feature != LEAF_MARKER
        gains += np.bincount(tree.feature[is_split], tree.gain[is_split], width)
    return (gains / (gains.sum() or 1)).tolist()


def iter_node_rows(trees: Sequence[Tree]) -> Iterator[tuple]:
    """Yield every node as a row matching ``NODE_SCHEMA``."""
    for tree_no, tree in enumerate(trees):
        sampled_features = tree.drawn.tolist()
        columns = tree.feature, tree.threshold, tree.left, tree.value, tree.rows
        nodes = zip(*(column.tolist() for column in columns), strict=True)
        for node_no, (feature, threshold, left, value, row_count) in enumerate(nodes):
            if feature == LEAF_MARKER:
                yield tree_no, node_no, None, None, None, None, value, row_count, sampled_features
            else:
                yield tree_no, node_no, feature, threshold, left, left + 1, None, row_count, sampled_features


def _to_column_major(vectors: pa.Array) -> np.ndarray:
    flat_values = vectors.flatten().to_numpy()
    width = len(vectors[0]) if len(vectors) else 0
    return np.ascontiguousarray(flat_values.reshape(len(vectors), width).T)
