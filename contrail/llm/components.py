"""Connected components of a large graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Every round links each node's larger neighbours to its smallest one, then
    does the same for its smaller neighbours, which halves the way to the
    smallest node.  Rounds end when no edge changes; only their number and a
    checksum reach the driver.  Both links of a round need just a minimum per
    node, so a node with very many neighbours is reduced before the shuffle.
    """
    current = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    current, before, kept = work.keep(current, f"{name}-0"), None, f"{name}-0"
    for number in range(1, 100):
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        # An edge (high, low): low's larger neighbour moves to low's smallest.
        large = current.join(nearest, current["low"] == nearest["node"]).select("high", F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
        small = small.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        current = work.keep(small.select("e.high", "e.low").where("high > low").distinct(), f"{name}-{number}")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        work.drop(kept)
        kept = f"{name}-{number}"
        if now == before:
            break
        before = now
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
