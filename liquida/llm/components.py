"""Connected components of a graph of links, in a few rounds of joins.

Every round ties each node's neighbours to the smallest node near it: first those with larger ids,
then those with smaller ones. Components turn into stars around their smallest node, however long
their chains were, and the number of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquida.session import cut_lineage


def connect(links: DataFrame) -> DataFrame:
    """From ``a`` and ``b``: a row for each node that isn't the smallest of its component, with ``id`` and
    ``component_id``, the smallest. Links may repeat, point either way or from a node to itself."""
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.union(least).distinct())
