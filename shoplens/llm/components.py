"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns, in any order and with repeats; nodes may be of
    any ordered type.  Returns (node, root) for every node that has a link to
    another one, roots included.

    Alternates two steps until nothing changes: every node first hands its
    larger neighbours, then its smaller ones, to its smallest neighbour.
    Components thereby shrink to stars in a number of rounds that grows with
    the logarithm of their diameter.  Each round is two aggregations and two
    joins over the links, which never leave the executors.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = keep(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        down = both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        up = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = keep(up.union(least).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
