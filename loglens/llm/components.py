"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stage


def _toward_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Each node's neighbours (the larger ones, or the smaller ones and itself) link to its smallest neighbour.

    The links are used several times here, so the result is staged: steps planned together would double
    each time, and the driver would hold all their plans and broadcast tables at once.
    """
    both = links if only_smaller else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")) if only_smaller else moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if only_smaller:
        moved = moved.union(least.toDF("a", "b"))
    return stage(moved.where("a > b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as columns node and component.

    links: two columns of node ids in any direction. Rounds of moving links toward the smallest
    neighbour turn every component into a star; their number grows with the
    logarithm of a component's length. Nodes that are smallest in their component are not listed.
    """
    pair = links.toDF("a", "b").where("a <> b")
    now = stage(pair.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = _toward_smallest(_toward_smallest(now, False), True)
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.toDF("node", "component")
        state = found
