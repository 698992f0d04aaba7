"""Distributed union-find: connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import storage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every linked node but the roots themselves.

    ``links`` has the columns ``a`` and ``b``. Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours. Each step is an
    aggregation and a join, so no component has to fit into one task. Links with
    a null end are left out; an empty table gives an empty result.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, seen = storage.written(edges, "links"), None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("node"), F.col("m").alias("root"))
        large = storage.written(large.distinct(), "links")
        smallest = large.groupBy("node").agg(F.min("root").alias("m"))
        hung = large.join(smallest, "node")
        small = hung.select("node", F.col("m").alias("root")).union(hung.where("root <> m").select("root", "m"))
        edges = storage.written(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
