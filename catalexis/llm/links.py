"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is linked to.

    Each round points every node at its smallest neighbour and contracts the
    links to the nodes pointed at, until no link is left; then the pointers are
    followed from the first round to the last. Only aggregates and joins on node
    ids are used, so a node with very many links is no problem for one task.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        point = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "pointers")
        rounds.append(point)
        left = point.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
        right = point.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
        edges = stored(
            edges.join(left, "a").join(right, "b")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .filter("a <> b").distinct(),
            "links",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = stored(
            earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "pointers"
        )
    return found
