import math
from random import Random

import numpy as np
import pytest

from fleetlife.errors import ModelError
from fleetlife.functions.trees import TreeEnsemble
from fleetlife.schema import MODEL_NODES_SCHEMA
from fleetlife.sources import models
from tests.support import make_arrow_table, make_df


def make_leaf(node_id, value, cover, tree=0, weight=1.0):
    return dict(
        zip(
            MODEL_NODES_SCHEMA.names,
            ("m", tree, node_id, weight, True, "", 0.0, -1, -1, False, value, cover),
        )
    )


def split(
    node_id,
    feature,
    threshold,
    left_id,
    right_id,
    cover,
    missing_left=False,
    **tree_kwargs
):
    fields = {
        "feature": feature,
        "threshold": threshold,
        "left_no": left_id,
        "right_no": right_id,
    }
    return {
        **make_leaf(node_id, 0.0, cover, **tree_kwargs),
        **fields,
        "is_leaf": False,
        "missing_left": missing_left,
    }


def make_ensemble(nodes, features="abc"):
    return TreeEnsemble(make_arrow_table(MODEL_NODES_SCHEMA, nodes), list(features))


SMALL_TREE = [
    split(0, "a", 0.5, 1, 2, 8),
    split(1, "b", 0.5, 3, 4, 4),
    make_leaf(2, 20, 4),
    make_leaf(3, 0, 2),
    make_leaf(4, 10, 2),
]


def make_random_tree(rng, tree, depth):
    """Build a random tree with non-contiguous node IDs. Features may repeat along a path and leaves may be unreachable."""
    nodes = {}
    tree_kwargs = {"tree": tree, "weight": rng.uniform(-1, 1)}

    def build_subtree(node_id, remaining_depth):
        if not remaining_depth or rng.random() < 0.15:
            nodes[node_id] = make_leaf(
                node_id, rng.uniform(-50, 50), rng.randint(1, 1000), **tree_kwargs
            )
        else:
            left_id, right_id = rng.sample([10 * node_id + 3, 10 * node_id + 7], 2)
            cover = build_subtree(left_id, remaining_depth - 1) + build_subtree(
                right_id, remaining_depth - 1
            )
            split_args = (
                rng.choice("abcde"),
                rng.randint(0, 3),
                left_id,
                right_id,
                cover,
                rng.random() < 0.5,
            )
            nodes[node_id] = split(node_id, *split_args, **tree_kwargs)
        return nodes[node_id]["cover"]

    build_subtree(0, depth)
    return nodes


def compute_coalition_value(nodes, known_features, node_id=0):
    node = nodes[node_id]
    if node["is_leaf"]:
        return node["tree_weight"] * node["leaf_value"]
    children = (node["left_no"], node["right_no"])
    if node["feature"] not in known_features:
        return (
            sum(
                compute_coalition_value(nodes, known_features, child)
                * nodes[child]["cover"]
                for child in children
            )
            / node["cover"]
        )
    value = known_features[node["feature"]]
    goes_left = (
        node["missing_left"] if math.isnan(value) else value <= node["threshold"]
    )
    return compute_coalition_value(nodes, known_features, children[not goes_left])


def test_rejects_malformed_models():
    with pytest.raises(ModelError, match="unknown features: b"):
        make_ensemble(SMALL_TREE, "a")
    with pytest.raises(ModelError, match="child that does not exist"):
        make_ensemble(SMALL_TREE[:-1])
    with pytest.raises(ModelError, match="not trees"):
        make_ensemble([split(0, "a", 0.5, 0, 1, 2), make_leaf(1, 0, 1)])


def test_rejects_missing_or_oversized_model(spark, monkeypatch):
    nodes = make_df(spark, MODEL_NODES_SCHEMA, SMALL_TREE)
    with pytest.raises(ModelError, match="no model named 'other'"):
        models.fetch_model_nodes(nodes, "other")
    monkeypatch.setattr(models, "MAX_MODEL_NODES", 4)
    with pytest.raises(ModelError, match="more than 4 nodes"):
        models.fetch_model_nodes(nodes, "m")
