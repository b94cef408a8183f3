"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlake.llm.staging import save


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the least node it is linked with.

    Alternates two steps until nothing changes: every node links its greater neighbours, then
    its lesser ones, to the least node it knows. Each keeps at most one row per edge, so a node
    with very many neighbours is never gathered in one place. No edges give no rows."""
    both = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct()
    now, seen = save(both, "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        seen = mark
        ways = now.select(F.col("low").alias("u"), F.col("high").alias("v")).unionByName(
            now.select(F.col("high").alias("u"), F.col("low").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = (ways.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high"))
                .where("low < high").distinct())
        wide = save(wide, "links")
        floor = wide.groupBy("high").agg(F.min("low").alias("m"))
        near = wide.join(floor, "high")
        now = save(near.select(F.col("m").alias("low"), "high").unionByName(
            near.select(F.col("m").alias("low"), F.col("low").alias("high"))).where("low < high").distinct(), "links")
