"""Connected components of a graph whose edges and labels stay in Spark tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicus.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b): root is the smallest node
    that can be reached. Null ends are ignored.

    Each round joins every node's larger neighbours to its smallest neighbour, then every node's
    smaller neighbours to the smallest of them, until nothing changes. The number of rounds grows
    with the logarithm of the longest chain. A round keeps no neighbour lists, so a node with very
    many links only makes a skewed join, which Spark splits; its edges are written to shared storage.
    """
    spark, path = edges.sparkSession, work_dir(edges.sparkSession, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def star(pairs: DataFrame, both_ways: bool) -> DataFrame:
        """Link neighbours to the smallest node among a node and its neighbours."""
        if both_ways:
            pairs = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        linked = pairs.join(least, "a")
        if both_ways:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return linked.select("b", "low").unionAll(least.select(F.col("a").alias("b"), "low")).where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))

    # each edge is kept as (larger, smaller)
    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    k, sign = 0, None
    while sign != (sign := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        k += 1
        now = saved(star(star(now, True), False).distinct(), str(k))
    roots = now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
