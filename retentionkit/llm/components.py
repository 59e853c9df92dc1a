"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and
    ``root``, without the roots' own rows.  Large-star and small-star steps
    alternate: each links a node's neighbours to the smallest of them, until
    every component is a star around its smallest node.  Every step is a
    grouped minimum and a join, so no component is gathered in one place.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = cut(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = cut(small.unionByName(least.select("node", F.col("low").alias("root"))).distinct())
