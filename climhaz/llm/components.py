"""Connected components of a link table, entirely in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.llm.storage import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` of every node that a link touches; the component is
    the smallest node id reachable. NULL ends and self-links are ignored.

    Large-star and small-star steps alternate: each points every node at the
    smallest node among its neighbours. The links left shrink to one star per
    component in logarithmically many rounds, also for long chains. Each round is written to the
    shared folder, so lineage stays short. Minima are combined before every
    shuffle and the joins can be split, so one node may hold most links.
    """
    edges = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where("node > component").distinct()
    )
    edges, seen = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("component", "node"))
        low = both.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("low"))
        large = edges.join(low, edges.component == low.hub).select("node", F.least("low", "hub").alias("component"))
        large = large.where("node > component").distinct()
        low = large.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("low"))
        small = (
            large.join(low, large.node == low.hub)
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("component").alias("node"), "low"))).alias("e"))
            .select("e.node", F.col("e.low").alias("component"))
            .where("node > component").distinct()
        )
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.union(roots)
