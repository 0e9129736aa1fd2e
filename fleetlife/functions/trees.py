"""A fitted tree ensemble stored as flat arrays for vectorized batch inference."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.errors import ModelError


class TreeEnsemble:
    """Weighted regression trees, built from a table matching `schema.MODEL_NODES_SCHEMA`.

    Methods take a matrix of shape (features, rows) in the order of `features`, with NaN for missing values.
    """

    def __init__(self, nodes: pa.Table, features: Sequence[str]) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        self.features = tuple(features)
        self.is_leaf = columns["is_leaf"]
        self.threshold = columns["threshold"]
        self.missing_left = columns["missing_left"]
        self.leaf_value = columns["leaf_value"]
        self.cover = columns["cover"]
        self.roots = np.flatnonzero(columns["node_no"] == 0)
        self.tree_numbers = columns["tree_no"][self.roots]
        self.weights = columns["tree_weight"][self.roots]

        if unknown_features := sorted(
            set(columns["feature"][~self.is_leaf]) - set(features)
        ):
            raise ModelError(
                f"the model needs unknown features: {', '.join(unknown_features)}"
            )
        feature_indices = pc.index_in(nodes["feature"], pa.array(self.features))
        self.feature_no = feature_indices.fill_null(0).to_numpy().astype(np.intp)
        self.children = _child_positions(columns)

    def _depth(self, root: int) -> int:
        depth, level = 0, np.array([root])
        while not self.is_leaf[level].all():
            depth = depth + 1
            level = self.children[level[~self.is_leaf[level]]].ravel()
        return depth

    def leaf_values(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's unweighted leaf value, one array per tree."""
        n_rows = values.shape[1]
        # Fill missing values with +inf and -inf. Each node reads the copy matching its default direction.
        is_missing = np.isnan(values)
        flat_values = np.concatenate(
            [np.where(is_missing, fill, values).ravel() for fill in (np.inf, -np.inf)]
        )
        offsets = self.feature_no * n_rows + self.missing_left * values.size
        row_indices = np.arange(n_rows)
        children = self.children.ravel()
        for root in self.roots:
            node = np.full(n_rows, root)
            for _ in range(self._depth(root)):
                node = children[
                    2 * node
                    + (flat_values[offsets[node] + row_indices] > self.threshold[node])
                ]
            yield self.leaf_value[node]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of leaf values for each row."""
        return sum(
            weight * leaves
            for weight, leaves in zip(self.weights, self.leaf_values(values))
        )


def _child_positions(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Return the array indices of each node's left and right child. Leaves point to themselves."""
    keys = zip(columns["tree_no"].tolist(), columns["node_no"].tolist())
    index_by_key = {key: index for index, key in enumerate(keys)}
    is_internal = ~columns["is_leaf"]
    children = np.repeat(np.arange(len(is_internal))[:, None], 2, axis=1)
    for side, name in enumerate(("left_no", "right_no")):
        child_keys = zip(
            columns["tree_no"][is_internal].tolist(),
            columns[name][is_internal].tolist(),
        )
        children[is_internal, side] = [index_by_key.get(key, -1) for key in child_keys]
    if (children < 0).any():
        raise ModelError("a node of the model points at a child that does not exist")
    referenced_nodes = np.concatenate(
        [np.flatnonzero(columns["node_no"] == 0), children[is_internal].ravel()]
    )
    if not np.array_equal(np.sort(referenced_nodes), np.arange(len(is_internal))):
        raise ModelError(
            "the model's nodes are not trees: each must be a root or the child of one node"
        )
    return children
