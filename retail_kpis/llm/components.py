"""Connected components of a graph held in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpis.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``, in any direction and repeated or not.
    Every node's larger neighbours are tied to its smallest one, then its smaller
    neighbours, in turn, until only stars are left. That takes about the logarithm
    of the longest path in rounds. Smallest neighbours are found by partial
    aggregation and joined back, so a node with very many links is never gathered
    in one task. Without links the result is empty.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
