"""Connected components by alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes converges in O(log n) passes.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.storage import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node; the root is its component's smallest node.

    ``edges`` must have two columns of the same type and may contain duplicates and self-loops.
    """
    endpoint_cols = edges.columns
    checkpoint = IterationCheckpoint()
    links = checkpoint.replace(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
    passes = cycle([_small_star, _large_star])
    unchanged_passes = 0
    while unchanged_passes < 2:
        updated_links = (
            next(passes)(links)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        links = checkpoint.replace(updated_links)
        unchanged_passes = (
            0 if links.agg(F.max("moved")).first()[0] else unchanged_passes + 1
        )
    return links.select("node", "root")


def _with_min_neighbour(adjacency: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each ``hub`` and all of its ``neighbour`` values.

    The minimum is partially aggregated before the shuffle. The grouping key is wrapped in a struct
    to force the join to reshuffle both sides, which Spark requires in order to split a skewed
    hub's edges across tasks.
    """
    min_neighbours = (
        adjacency.groupBy(F.struct("hub").alias("key"))
        .agg(F.min(F.least("hub", "neighbour")).alias("least"))
        .select("key.hub", "least")
    )
    return adjacency.join(min_neighbours, "hub")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = links.selectExpr("stack(2, node, root, root, node) AS (hub, neighbour)")
    return (
        _with_min_neighbour(adjacency)
        .filter("neighbour > hub")
        .selectExpr("neighbour AS node", "least AS root", "least != hub AS moved")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    adjacency = links.selectExpr("node AS hub", "root AS neighbour")
    return _with_min_neighbour(adjacency).selectExpr(
        "if(neighbour = least, hub, neighbour) AS node",
        "least AS root",
        "neighbour != least AS moved",
    )
