"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """id, label (smallest id that edges reach) of every end of an edge ``a``, ``b``.

    Alternates between linking every node's larger neighbours to its smallest
    neighbour and linking its smaller ones, until all edges are stars. Each pass
    is written out, so neither lineage nor memory grows with the passes. A node
    with many edges is only ever aggregated, never gathered.
    """
    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "components")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "components")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        now = stored(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(smallest.select("a", F.col("m").alias("b"))).distinct(), "components")
    return now.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "id").union(
        now.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
