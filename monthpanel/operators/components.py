"""Connected components of a large graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reached.

    Every round hangs each node's neighbours on the smallest node it knows:
    first the larger neighbours, then the smaller ones and the node itself
    (Kiveris et al. 2014). Rounds grow with the logarithm of the longest chain,
    and a round's links are at most those of the round before.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = stored(both.where("b > a").join(stored(smallest), "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct())
        root = stored(larger.groupBy("a").agg(F.min("b").alias("root")))
        links = stored(
            larger.join(root, "a")
            .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x"))
            .select("x.*")
            .where("a > b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = now
