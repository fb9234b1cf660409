"""Connected components of a graph given by its edges."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.workspace import new_folder, store


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b): the
    component is its smallest node. Nodes whose only edge leads to themselves
    are left out; null ends are ignored.

    Each round links every neighbour of a node to the smallest one, first
    among larger neighbours, then among smaller ones. Paths shrink by a factor
    each round, and a node with very many edges is only ever joined with its
    one-row minimum, which a skewed join can split.
    """
    work = new_folder(spark, "components")
    # a is always the larger end.
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges, step = store(edges, f"{work}/0"), 0
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = store(large, f"{work}/{step}_large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        edges = store(small, f"{work}/{step}")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
