"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.llm.tables import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour.

    The smallest neighbour comes from a partial aggregation and is joined back,
    so a node with very many links is split like any skewed join key.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = saved(around.groupBy("a").agg(F.min("b").alias("_least"))
                  .select("a", F.least("a", "_least").alias("least")), "least")
    linked = around.join(least, "a")
    if larger:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return saved(moved.filter("a > b").distinct(), "star")


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` that is not its component's smallest.

    Large stars and small stars alternate until the links no longer change;
    each round is saved, and the driver sees only a count and a checksum.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "links")
    mark = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
        edges = _star(_star(edges, larger=True), larger=False)
