"""The arithmetic of scoring one batch of rows with one forest, inside a task.

Each split divides all the rows that reach it at once, so the work per row is array arithmetic.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwood.functions.vectors import TIE_TOLERANCE
from reelwood.operators.batches import as_lists, flatten_lists


def _argmax_with_ties(totals: np.ndarray) -> np.ndarray:
    """Along the last axis, the lowest class whose total ties with the highest."""
    return (totals >= totals.max(axis=-1, keepdims=True) - TIE_TOLERANCE).argmax(
        axis=-1
    )


def _column_to_numpy(nodes: pa.Table, name: str) -> np.ndarray:
    return nodes[name].fill_null(0).to_numpy()


def _class_probabilities(stats: pa.ChunkedArray) -> np.ndarray:
    """By node and class, the counts divided by their total; a class that a node does not list has 0."""
    node, count = flatten_lists(stats)
    class_index = np.arange(len(node)) - np.searchsorted(node, node)
    shares = np.zeros((len(stats), class_index.max() + 1))
    shares[node, class_index] = count / np.bincount(node, count)[node]
    return shares


class Forest:
    """A forest as arrays with one element per node, in which nodes refer to each other by position.

    It is made from the forest's rows of the node table, where categoric splits list raw values and
    roots carry the labels.
    """

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.model_id = nodes["model_id"][0]
        self.movie_id = nodes["movie_id"][0]
        self.tree_no = _column_to_numpy(nodes, "tree_no")
        self.node_no = _column_to_numpy(nodes, "node_no")
        self.roots = np.flatnonzero(self.node_no == 0)
        self._left, self._right = (
            self._positions(_column_to_numpy(nodes, side))
            for side in ("left_no", "right_no")
        )
        self._kind = nodes["kind"].to_numpy()
        self._split_values = nodes["split_values"].to_numpy()
        self.feature_ids, self._feature = np.unique(
            _column_to_numpy(nodes, "feature_id"), return_inverse=True
        )
        self.prediction = _column_to_numpy(nodes, "prediction")
        self.shares = _class_probabilities(nodes["stats"])
        self.labels = np.array(
            nodes["labels"][0].as_py() or range(self.shares.shape[1]), dtype=float
        )
        self.cells_per_row = len(self.feature_ids) + len(self.roots) * len(self.labels)

    def _positions(self, node_nos: np.ndarray) -> list[int]:
        """For each node, where the node with the given number in the same tree stands."""
        tree = np.cumsum(self.node_no == 0) << 32
        return np.searchsorted(tree + self.node_no, tree + node_nos).tolist()

    def _goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        if self._kind[node] == "numeric":
            return values <= self._split_values[node][0]
        return (values == self._split_values[node][:, None]).any(axis=0)

    def descend(self, features: np.ndarray) -> np.ndarray:
        """The leaf reached, by tree and row; ``features`` holds the rows' values of each of the feature_ids."""
        all_rows = np.arange(features.shape[1])
        leaves = np.empty((len(self.roots), len(all_rows)), dtype=np.intp)
        for reached, root in zip(leaves, self.roots):
            pending = [(root, all_rows)]
            while pending:
                node, rows = pending.pop()
                if self._kind[node] == "leaf":
                    reached[rows] = node
                elif rows.size:
                    left = self._goes_left(
                        node, features[self._feature[node]].take(rows)
                    )
                    pending += [
                        (self._left[node], rows.compress(left)),
                        (self._right[node], rows.compress(~left)),
                    ]
        return leaves


class ForestTraversal:
    """A batch of sparse vectors sent through a forest. Each method gives one kind of answer."""

    def __init__(self, forest: Forest, batch: pa.RecordBatch) -> None:
        self._forest, self._count = forest, len(batch)
        self._rows, self._ids = flatten_lists(batch["feature_ids"])
        self._values = batch["feature_values"].flatten().to_numpy()
        # The entries that no split reads all land in one spare feature.
        spare = len(forest.feature_ids)
        feature = (
            pc.index_in(self._ids, pa.array(forest.feature_ids))
            .fill_null(spare)
            .to_numpy()
        )
        features = np.zeros((spare + 1, len(batch)))
        features[feature, self._rows] = self._values
        self._leaves = forest.descend(features)

    @cached_property
    def _totals(self) -> np.ndarray:
        return sum(self._forest.shares.take(leaves, axis=0) for leaves in self._leaves)

    @cached_property
    def _votes(self) -> np.ndarray:
        classes = len(self._forest.labels)
        ballots = np.arange(self._count) * classes + self._forest.prediction[
            self._leaves
        ].astype(int)
        return np.bincount(ballots.ravel(), minlength=self._count * classes).reshape(
            -1, classes
        )

    def model_id(self) -> pa.Array:
        return pa.repeat(self._forest.model_id, self._count)

    def movie_id(self) -> pa.Array:
        return pa.repeat(self._forest.movie_id, self._count)

    def trees(self) -> np.ndarray:
        return np.full(self._count, len(self._leaves))

    def leaves(self) -> pa.Array:
        leaves = self._leaves.T.ravel()
        places = {
            "tree_no": self._forest.tree_no[leaves],
            "node_no": self._forest.node_no[leaves],
        }
        offsets = np.arange(self._count + 1) * len(self._leaves)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(places).to_struct_array()
        )

    def class_index(self) -> np.ndarray:
        return _argmax_with_ties(self._totals)

    def predicted_label(self) -> np.ndarray:
        return self._forest.labels[self.class_index()]

    def probabilities(self) -> pa.Array:
        return as_lists(self._totals / len(self._leaves))

    def expected_label(self) -> np.ndarray:
        return (self._totals / len(self._leaves) * self._forest.labels).sum(axis=1)

    def labels_by_tree_count(self) -> pa.Array:
        return as_lists(
            self._forest.labels[
                _argmax_with_ties(self._forest.shares[self._leaves].cumsum(axis=0)).T
            ]
        )

    def majority_class(self) -> np.ndarray:
        return self._votes.argmax(axis=1)

    def majority_label(self) -> np.ndarray:
        return self._forest.labels[self.majority_class()]

    def majority_votes(self) -> np.ndarray:
        return self._votes.max(axis=1)

    def own_rating(self) -> pa.Array:
        own = self._ids == self._forest.movie_id.as_py()
        ratings = np.full(self._count, np.nan)
        ratings[self._rows[own]] = self._values[own]
        return pa.array(ratings, from_pandas=True)
