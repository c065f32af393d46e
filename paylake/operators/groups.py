"""Finding which nodes of a large graph hang together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """(node, root): each node of ``links`` (a, b) with the least node that it reaches, itself included.

    Every pass hangs the neighbours of a node below the least of them, first those above the node
    and then those below, until each node is linked to its root alone.  The passes grow with the
    logarithm of the longest chain.  Links stay rows throughout, so a node with very many of them
    is never gathered in one place.  Rows with a NULL are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    given = links.where("a is not null and b is not null").select("a", "b").checkpoint()
    edges = given.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        around = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("root"))
        above = around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        roots = above.groupBy("high").agg(F.min("low").alias("root"))
        below = above.join(roots, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = below.union(roots).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return nodes.join(edges.toDF("node", "root"), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
