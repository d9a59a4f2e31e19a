"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The iteration count is logarithmic in component size, even for long chains. Adjacency lists are never collected:
each node's minimum neighbour is aggregated, materialized and joined back, so Spark can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.tables import materialize_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its connected component.

    Root nodes have no row of their own in the result.
    """
    edges = (
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while True:
        edges = materialize_table(edges.distinct(), "edges")
        by_node = edges.union(edges.select("other", "node")).groupBy("node")
        min_ids = materialize_table(
            by_node.agg(F.min("other").alias("lowest"), F.count("*").alias("degree")),
            "lowest",
        )
        if min_ids.where("lowest < node AND degree > 1").count() == 0:
            return edges.withColumnRenamed("other", "root")

        # Link each node's larger neighbours (large-star), then smaller ones (small-star), to its neighbourhood minimum.
        large_star = edges.join(min_ids.withColumnRenamed("node", "other"), "other")
        large_star = materialize_table(
            large_star.select("node", F.least("other", "lowest").alias("other")),
            "handed",
        )
        min_ids = materialize_table(
            large_star.groupBy("node").agg(F.min("other").alias("lowest")), "lowest"
        )
        small_star = (
            large_star.join(min_ids, "node")
            .where("other != lowest")
            .select("other", "lowest")
        )
        edges = min_ids.union(small_star).toDF("node", "other")
