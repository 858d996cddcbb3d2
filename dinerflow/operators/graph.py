"""Connected components of large graphs, as DataFrame jobs.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014).  Each step is a grouped ``min`` and a join on
the node id, so a node of very high degree (a popular product) is handled by
map-side partial aggregation and adaptive skew-join splitting, never as one
collected group.  The aggregate is written out before the join: Spark splits a
skewed join only where both sides come straight from a shuffle.  The edge set shrinks to one star per component, centred on
its smallest node; it converges in O(log^2 n) rounds.  Every round's edges are
written to the shared checkpoint folder, so the lineage stays short and a lost
executor recomputes only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerflow.session import materialize

MAX_ROUNDS = 200


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every ``src`` has exactly one ``dst`` and no ``dst`` is also a
    ``src``: then each connected piece is one star around its smallest node,
    which is the fixed point of the algorithm.  One grouped count, one scalar
    to the driver."""
    roles = edges.select(F.col("src").alias("node"), F.lit(1).alias("as_src"), F.lit(0).alias("as_dst")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("as_src"), F.lit(1).alias("as_dst"))
    )
    per_node = roles.groupBy("node").agg(F.sum("as_src").alias("s"), F.sum("as_dst").alias("d"))
    return per_node.where((F.col("s") > 1) | ((F.col("s") > 0) & (F.col("d") > 0))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = materialize(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low")), "components")
    return (
        both.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    low = materialize(oriented.groupBy("src").agg(F.min("dst").alias("low")), "components")
    moved = oriented.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    centre = low.select("src", F.col("low").alias("dst"))
    return moved.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (undirected; repeats and self-loops are fine).  Returns
    ``node, component``.
    """
    current = (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    current = materialize(current, "components")
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(current):
            break
        current = materialize(_small_star(_large_star(current)), "components")
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )
