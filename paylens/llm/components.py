"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.sources.workspace import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), the component being its smallest node.

    Alternates two steps until nothing changes: link larger neighbours to the
    smallest neighbour, then do the same for smaller ones. The edge count never
    grows and the number of steps grows with the logarithm of the longest
    chain. Minima are aggregated before they are joined back, so a node with
    very many neighbours is never gathered in one task. Every step is written
    to the shared checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    links = links.filter("node != parent").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("root"))
        links = (
            both.join(smallest, "node")
            .filter("parent > node")
            .select(F.col("parent").alias("node"), F.col("root").alias("parent"))
            .distinct()
        )
        smallest = links.groupBy("node").agg(F.min("parent").alias("root"))
        links = (
            links.join(smallest, "node")
            .select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("parent").alias("node"), "root"))))
            .select(F.col("col.node").alias("node"), F.col("col.root").alias("parent"))
            .filter("node != parent")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)
