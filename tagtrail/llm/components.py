"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.tables import keep


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    )


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to: ``node``, ``root``.

    ``links`` has ``a`` and ``b``. In every pass each node points to its smallest neighbour, the
    chains of pointers are followed to their ends, and the graph shrinks to those ends. At
    least half of the nodes go in each pass, so the number of passes grows with the logarithm of
    the graph. Pointers and links are written as tables between the steps; joins with a busy node
    can then be split, or the smaller table is broadcast.
    """
    links = keep(
        links.where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        "links",
    )
    passes: list[DataFrame] = []
    while links.limit(1).count():
        pointers = keep(
            _both_ways(links)
            .groupBy("a")
            .agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"), F.least("a", "b").alias("root")),
            "pointers",
        )
        while True:
            ends = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = keep(
                pointers.join(ends, "root").select(
                    "node",
                    F.col("next").alias("root"),
                    (F.col("next") != F.col("root")).alias("moved"),
                ),
                "pointers",
            )
            pointers = moved.select("node", "root")
            if not moved.where("moved").limit(1).count():
                break
        passes.append(pointers)
        at_a = pointers.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        at_b = pointers.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        links = keep(
            links.join(at_a, "a")
            .join(at_b, "b")
            .where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "links",
        )
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = passes[0]
    for later in passes[1:]:
        step = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = labels.join(step, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    return labels
