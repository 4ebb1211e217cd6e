"""Connected components of the keyword graph (keywords linked by a shared dictionary entry).

Components are found with the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a few hash
aggregates and joins over the edge list, the number of rounds grows with the logarithm of
the graph size rather than its diameter, and each round's edges are checkpointed to the
cluster's checkpoint folder so the lineage stays short however long the chains are. The smallest
neighbours are stored too: they are broadcast while they are few, and Spark can split the
neighbours of a busy node otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.keywords import keyword_set
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node of its neighbourhood."""
    directed = _both_ways(edges)
    least, _ = broadcast_if_small(
        directed.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    )
    return (
        directed.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    directed = _both_ways(edges).where(F.col("dst") < F.col("src"))
    least, _ = broadcast_if_small(directed.groupBy("src").agg(F.min("dst").alias("m")))
    neighbours = (
        directed.join(least, "src")
        .where(F.col("dst") != F.col("m"))
        .select(F.col("dst").alias("a"), F.col("m").alias("b"))
    )
    centres = least.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return neighbours.unionByName(centres).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_rounds: int = 100
) -> DataFrame:
    """Label every node with the smallest node of its component: ``node, component``.

    ``nodes`` has a ``node`` column; ``edges`` has columns ``a``, ``b`` (undirected). Rounds
    stop once a large-star and small-star pass leaves the edge set unchanged.
    """
    current = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    current = materialize(current)
    for _ in range(max_rounds):
        following = materialize(_small_star(_large_star(current)))
        changed = following.join(current, ["a", "b"], "left_anti").limit(1).count()
        if changed == 0 and following.count() == current.count():
            current = following
            break
        current = following
    else:
        raise RuntimeError("connected components did not converge")
    labels = _both_ways(current).groupBy("src").agg(
        F.least(F.min("dst"), F.col("src")).alias("component")
    )
    return nodes.join(labels.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("component", F.col("node")).alias("component")
    )


def keyword_components(tags: DataFrame) -> DataFrame:
    """Keywords of the tag dictionary grouped into components: keyword, component, size.

    Each entry links its keywords to the entry's smallest keyword (a star per entry), which
    connects the same keywords as linking every pair, with one edge per keyword.
    """
    sets = tags.select(keyword_set(F.col("keywords")).alias("_set")).where(F.size("_set") > 0)
    nodes = sets.select(F.explode("_set").alias("node")).distinct()
    edges = sets.where(F.size("_set") > 1).select(
        F.explode(F.slice("_set", 2, 1 << 30)).alias("a"), F.col("_set")[0].alias("b")
    )
    labelled = connected_components(nodes, edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias("keyword"), "component", "size"
    )
