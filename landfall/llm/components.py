"""Connected components of links, by contracting the graph round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of the links ``a, b`` (long) with the ``root`` that stands for its component.

    In each round every node joins its neighbour with the smallest hash, and
    the links are rewritten between what is left.  Hashes make each round
    shrink chains by a constant factor.  Nodes stay in the cluster, and no
    node's neighbours are ever gathered in one place: minima combine before
    the shuffle.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(F.xxhash64("b").alias("hash"), F.col("b").alias("id"))).alias("near"))
        own = F.struct(F.xxhash64("node").alias("hash"), F.col("node").alias("id"))
        parents = nearest.select("node", F.least(own, "near")["id"].alias("parent"))
        # Two steps up: the parent may itself have joined another node.
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        parents = stored(parents.join(above, "parent").select("node", F.col("grandparent").alias("parent")), "parents")
        if roots is None:
            roots = parents.select("node", F.col("parent").alias("root"))
        else:
            up = parents.select(F.col("node").alias("root"), "parent")
            roots = roots.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        roots = stored(roots, "roots")
        ends = [parents.select(F.col("node").alias(x), F.col("parent").alias(f"{x}_parent")) for x in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b"))
        links = stored(moved.where("a != b").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
