"""Persistence for tree models, stored as node tables with the metadata needed for scoring."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.errors import ModelError, UsageError
from fleetlife.functions.trees import TreeEnsemble
from fleetlife.schema import MODEL_NODES_SCHEMA, FeatureSpec
from fleetlife.sources.outputs import OutputVersion

# Models are sent to every task, so their size is checked on load. This limit is about 100 MB.
MAX_MODEL_NODES = 2_000_000

_MODEL_CARD_SCHEMA = pa.schema(
    {
        "model_name": pa.string(),
        "features": pa.list_(pa.string()),
        "settings": pa.list_(pa.string()),
        "sensors": pa.list_(pa.string()),
        "window": pa.int64(),
        "rul_cap": pa.int64(),
    }
)


def validate_ensemble_size(n_trees: int, max_depth: int, n_bins: int) -> None:
    """Fail fast, before training, if the ensemble would be empty or could be too large to load."""
    if min(n_trees, max_depth, n_bins - 1) < 1:
        raise UsageError(
            "n_trees and max_depth must be at least 1, and n_bins at least 2"
        )
    if n_trees * (2 ** (max_depth + 1) - 1) > MAX_MODEL_NODES:
        raise UsageError(
            f"{n_trees} trees of depth {max_depth} could have more than {MAX_MODEL_NODES} nodes"
        )


def fetch_model_nodes(nodes_df: DataFrame, model_name: str) -> pa.Table:
    """Collect a model's nodes as an Arrow table. Raise `ModelError` if the model is missing or too large."""
    model_df = nodes_df.filter(F.col("model_name") == model_name).select(
        *MODEL_NODES_SCHEMA.names[1:]
    )
    nodes = model_df.limit(MAX_MODEL_NODES + 1).toArrow()
    if nodes.num_rows == 0:
        raise ModelError(f"there is no model named {model_name!r}")
    if nodes.num_rows > MAX_MODEL_NODES:
        raise ModelError(f"model {model_name!r} has more than {MAX_MODEL_NODES} nodes")
    return nodes


@dataclass(frozen=True)
class RulModel:
    """A tree ensemble trained on rolling features, with the feature spec and RUL cap used in training."""

    nodes: pa.Table
    features: FeatureSpec
    cap: int | None
    name: str = "boosted_trees"

    @cached_property
    def trees(self) -> TreeEnsemble:
        """The nodes as a `TreeEnsemble`, for scoring and feature attribution."""
        return TreeEnsemble(self.nodes, self.features.names)

    @property
    def n_rows(self) -> int:
        """Number of training rows."""
        return int(self.trees.cover[self.trees.roots[0]])

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to a `model_nodes` table and a `model_card` metadata table."""
        model_card = {
            "model_name": self.name,
            "features": self.features.names,
            "settings": self.features.settings,
            "sensors": self.features.sensors,
            "window": self.features.window,
            "rul_cap": self.cap,
        }
        nodes = self.nodes.add_column(
            0, "model_name", pa.repeat(self.name, self.nodes.num_rows)
        )
        return {
            "model_nodes": spark.createDataFrame(nodes),
            "model_card": spark.createDataFrame(
                pa.Table.from_pylist([model_card], _MODEL_CARD_SCHEMA)
            ),
        }

    @classmethod
    def load(cls, version: OutputVersion) -> "RulModel":
        """Load a model from a job's published output version."""
        model_card = version.read("model_card").first()
        feature_spec = FeatureSpec(
            model_card.window, tuple(model_card.sensors), tuple(model_card.settings)
        )
        nodes = fetch_model_nodes(version.read("model_nodes"), model_card.model_name)
        return cls(nodes, feature_spec, model_card.rul_cap, model_card.model_name)
