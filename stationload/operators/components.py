"""Connected components of a graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from stationload.operators.joins import Lookup
from stationload.operators.lineage import materialize_with_metrics
from stationload.tasks.links import to_stars

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots have no output row.

    `edges` must have two non-null bigint columns. Alternates the small-star and large-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so paths shrink
    geometrically and the edge count never grows. The small-star step merges connected nodes within
    each partition. It also runs before the shuffle, so a high-degree node emits one edge per task.
    The partition count is chosen to give each task about `edges_per_task` edges.
    """
    src, dst = edges.columns
    graph = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    graph, metrics = materialize_with_metrics(graph, n_links=count("*"))
    while metrics["n_links"]:
        n_tasks = math.ceil(metrics["n_links"] / edges_per_task)
        by_node = graph.mapInArrow(to_stars, EDGE_SCHEMA).repartition(n_tasks, "node")
        graph, metrics = materialize_with_metrics(
            by_node.mapInArrow(to_stars, EDGE_SCHEMA), n_links=count("*")
        )
        adjacency = graph.selectExpr(
            "stack(2, node, parent, parent, node) AS (parent, neighbour)"
        )
        neighbour_stats = adjacency.groupBy("parent").agg(
            F.min("neighbour").alias("lowest"), count("*").alias("n")
        )
        # At convergence, every non-root node has a single edge, which points to the root.
        internal_nodes = Lookup(
            neighbour_stats.filter("lowest < parent AND n > 1").drop("n")
        )
        if not internal_nodes.n_rows:
            break
        graph = internal_nodes.join(graph, ["parent"])
        graph = graph.select("node", coalesce("lowest", "parent").alias("parent"))
    return graph.withColumnRenamed("parent", "root")
