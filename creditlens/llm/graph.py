"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import saved


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: one root for each component.

    In each round every node joins its smallest neighbour and the edges between
    joined nodes disappear, until none is left.
    """
    edges = saved(edges.where("a <> b").distinct())
    roots = None
    while roots is None or not edges.isEmpty():
        parents = saved(edges.union(edges.select("b", "a")).groupBy("a")
                        .agg(F.least("a", F.min("b")).alias("parent")))
        if roots is None:
            roots = parents.select(F.col("a").alias("node"), F.col("parent").alias("root"))
        else:
            moved = parents.select(F.col("a").alias("root"), "parent")
            roots = saved(roots.join(moved, "root", "left")
                          .select("node", F.coalesce("parent", "root").alias("root")))
        to = lambda end: parents.select(F.col("a").alias(end), F.col("parent").alias(f"{end}_parent"))
        edges = saved(edges.join(to("a"), "a").join(to("b"), "b")
                      .where("a_parent <> b_parent")
                      .select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b")).distinct())
    return roots
