"""Regression trees stored as flat arrays, for vectorized evaluation on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Sized so that a block of rows and one tree stay in a core's cache during traversal.
ROWS_PER_BLOCK = 2048


def iter_blocks(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield non-empty slices of at most ``ROWS_PER_BLOCK`` rows, the fastest size to traverse."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            yield batch.slice(start, ROWS_PER_BLOCK)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at flat indices known to be valid. Wrap mode has the cheapest bounds check."""
    return values.take(indices, mode="wrap")


class TreeArrays:
    """The nodes of a tree ensemble, traversed to ``depth`` (by default, to the deepest leaf).

    Roots are stored first, and each right child directly follows its left sibling. A leaf is its
    own left child, so rows that reach a leaf early remain there.
    """

    def __init__(self, nodes: pa.Table, depth: int | None = None):
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        tree, node, left, right = (
            nodes[c].to_numpy() for c in ("tree", "node", "left", "right")
        )
        roots = np.flatnonzero(node == 0)
        splits = np.flatnonzero(left >= 0)
        siblings = roots[tree[splits], None] + np.column_stack(
            [left[splits], right[splits]]
        )
        order = np.append(roots, siblings)
        left_rows = roots[tree] + np.where(left < 0, node, left)
        self.roots = np.arange(len(roots))
        self.left = np.argsort(order)[left_rows[order]]
        self.value = nodes["value"].to_numpy()[order]
        self.feature = nodes["feature"].to_numpy().astype(int)[order]
        self.threshold = nodes["threshold"].fill_null(np.inf).to_numpy()[order]
        self.depth = self._deepest_leaf() if depth is None else depth

    def _deepest_leaf(self) -> int:
        depth, level = 0, self.roots
        while (left_children := self.left[level][self.left[level] != level]).size:
            depth = depth + 1
            level = np.append(left_children, left_children + 1)
        return depth

    def _child(self, nodes: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        return _take_unchecked(self.left, nodes) + (
            feature_values > _take_unchecked(self.threshold, nodes)
        )

    def _levels(self, features: np.ndarray, root: int):
        """Yield, per level, each row's node, its split's flat index in ``features`` and its child."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        nodes = np.full(len(features), root)
        for _ in range(max(self.depth, 1)):
            flat_indices = row_offsets + _take_unchecked(self.feature, nodes)
            children = self._child(nodes, _take_unchecked(features, flat_indices))
            yield nodes, flat_indices, children
            nodes = children

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's score, with one column per tree."""
        values = np.empty((len(self.roots), len(features)))
        for root in self.roots:
            for _, _, children in self._levels(features, root):
                leaves = children
            values[root] = _take_unchecked(self.value, leaves)
        return values.T

    def credit(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the base score before any split, and each feature's contribution for each row."""
        contributions = np.zeros(features.size)
        for root in self.roots:
            parent_value = self.value[root]
            for _, flat_indices, children in self._levels(features, root):
                child_value = _take_unchecked(self.value, children)
                contributions[flat_indices] = _take_unchecked(
                    contributions, flat_indices
                ) + (child_value - parent_value)
                parent_value = child_value
        return self.value[self.roots].sum(), contributions.reshape(features.shape)

    def swap_effects(
        self, own: np.ndarray, donor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's score and its change when each feature in turn is taken from ``donor``.

        A swap affects a tree only from the first split at which it sends the row down the other
        branch. Only those diverging paths are traversed: a few per row, not one per feature.
        """
        n_features = own.shape[1]
        stacked = np.stack([own, donor])
        own, donor = stacked
        score = np.zeros(len(own))
        deltas = np.zeros(own.size)
        for root in self.roots:
            has_diverged = np.zeros(own.size, dtype=bool)
            swapped_indices = row_offsets = alt_nodes = np.zeros(0, dtype=int)
            for nodes, flat_indices, children in self._levels(own, root):
                alt_indices = row_offsets + _take_unchecked(self.feature, alt_nodes)
                alt_nodes = self._child(
                    alt_nodes,
                    _take_unchecked(
                        stacked,
                        alt_indices + own.size * (alt_indices == swapped_indices),
                    ),
                )
                donor_children = self._child(
                    nodes, _take_unchecked(donor, flat_indices)
                )
                diverging_rows = np.flatnonzero(
                    (donor_children != children)
                    & ~_take_unchecked(has_diverged, flat_indices)
                )
                has_diverged[flat_indices[diverging_rows]] = True
                swapped_indices = np.append(
                    swapped_indices, flat_indices[diverging_rows]
                )
                row_offsets = np.append(row_offsets, diverging_rows * n_features)
                alt_nodes = np.append(alt_nodes, donor_children[diverging_rows])
            leaf_values = _take_unchecked(self.value, children)
            score += leaf_values
            deltas[swapped_indices] += _take_unchecked(
                self.value, alt_nodes
            ) - _take_unchecked(leaf_values, row_offsets // n_features)
        return score, deltas.reshape(own.shape)
