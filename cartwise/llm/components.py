"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import materialize


def components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of the links `a, b`; a component's id is its smallest node.

    Large stars and small stars take turns until every node links to its component's smallest
    node. Nothing but counts reaches the driver; each turn's links are written to the shared work
    folder. A node with very many links is summed up before the shuffle and its join is split.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        # Large star: larger neighbours move to the smallest node around.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (
            both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        large = materialize(large, "links")
        # Small star: a node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        now = materialize(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
