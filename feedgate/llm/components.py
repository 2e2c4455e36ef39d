"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.storage import stage


def _towards_least(links: DataFrame, at: str, other: str) -> DataFrame:
    """Beside each link the least node among ``at`` and all its partners."""
    least = links.groupBy(at).agg(F.min(other).alias("least"))
    return links.join(least, at).withColumn("least", F.least("least", at))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node that it reaches) of every linked node.

    ``links`` has two columns of one ordered type.  Alternately, every node hangs its larger
    partners, then its smaller partners and itself, on the least of them, until only stars
    are left.  Each pass joins on pre-aggregated minima, so a node with very many partners is
    no special case, and each pass is written to the shared folder, which cuts the lineage.
    """
    a, b = links.columns
    links = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                  .where("node > to").distinct(), "links")
    summary = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = (_towards_least(both, "node", "to").where("to > node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        small = _towards_least(large, "node", "to")
        links = stage(small.select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
                      .where("node > to").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == summary:
            return links.withColumnRenamed("to", "component")
        summary = now
