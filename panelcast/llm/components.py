"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialise


def _pointed(links: DataFrame, least: DataFrame) -> DataFrame:
    # Merged, not broadcast: a turn's table would else pass through the driver, which holds it until its next collection.
    return links.join(least.hint("merge"), "a").select("a", "b", "least")


def connected(links: DataFrame, name: str = "components") -> DataFrame:
    """Map every linked node ``a`` to ``root``, the smallest node that can be reached from it.

    ``links`` has columns ``a`` and ``b`` of one sortable type; order and repeats don't
    matter, links of a node with itself are ignored. Each turn ties the larger neighbours of every node
    to its smallest one, then does the same among smaller neighbours, until the table
    no longer changes; the number of turns grows with the logarithm of the longest path.
    Neighbours are never gathered in a list: their minimum is an aggregate that combines
    before the shuffle, and it is joined back.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links, before = materialise(links, name), None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = _pointed(both, least).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = materialise(large, name)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = _pointed(large, least)
        small = tied.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialise(small.union(least.select("a", F.col("least").alias("b"))).distinct(), name)
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("h")).first()
        if now == before:
            break
        before = now
    return links.select("a", F.col("b").alias("root"))
