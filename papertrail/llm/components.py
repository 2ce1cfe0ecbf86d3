"""Connected components of a graph whose edges fill a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component's name is its smallest node.

    Alternates two steps that only ever point nodes at smaller ones: every node
    hands its smallest neighbour to its larger neighbours, then to itself and its
    smaller ones. The number of rounds grows with the logarithm of the graph's
    size. No node's neighbours are gathered in one row, so a node may have any
    number of them. Loops and repeated edges are harmless; no edges give no rows.
    """
    tree = written(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        state = tree.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state.n:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                tree.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.a", "e.b").filter("a <> b").distinct()
        tree = written(smaller, "edges")
