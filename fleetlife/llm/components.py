"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of edges never grows,
chains converge in a logarithmic number of rounds, and each round's result is written to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.joins import salted_join
from fleetlife.llm.runtime import checkpoint_and_cleanup, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, its component's smallest id. Roots are omitted."""
    src, dst = map(F.col, edges.columns)
    oriented = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = checkpoint_and_cleanup(oriented.distinct())
    while not _is_star_forest(current_edges):
        current_edges = written(
            _small_star(checkpoint_and_cleanup(_large_star(current_edges)))
        )
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("n_links")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return salted_join(edges, minima, "root", "node", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), "node", "root", count="n_links")
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(is_upper) = 1 and count(*) > 1 as relays"))
        .filter("relays")
        .isEmpty()
    )
