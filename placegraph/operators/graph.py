"""Connected components of an undirected graph given as an edge DataFrame.

Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020): in each round every node joins the neighbour, or itself, with the smallest fresh
hash, edges are relabelled, and those within a node vanish. Whatever the graph looks like, a
round leaves a fraction of its nodes in expectation, so the rounds grow with the logarithm of
the graph and all of them together cost little more than the first few. Hubs come before all
other nodes, which lets a star collapse in one round. At the end the rounds are followed back
from the last one to name each node's component.

The edges of a hub never meet in one task: minima are combined before they are shuffled, and
relabelling deals a hub's edges into pieces. Each round is written to the shared output folder, so
the plan never grows and a lost executor repeats one round. One number per round, the count of
edges left, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from placegraph.operators.spread import hot_keys, spread_join
from placegraph.sinks.writers import materialise


def _heads(edges: DataFrame, hubs: DataFrame, seed: int) -> DataFrame:
    """(node, head): the first one among each node and its neighbours, hubs before others, each in the order of a hash."""
    def place(node: str) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), node), 1)
        return F.when(F.col("hub"), -drawn - 1).otherwise(drawn)

    def marked(rows: DataFrame, node: str) -> DataFrame:
        return rows.join(F.broadcast(hubs.select(F.col("node").alias(node), F.lit(True).alias("hub"))), node, "left")  # fewer than HOT_PARTS rows

    nearest = marked(_both_ways(edges), "v").groupBy("u").agg(F.min_by("v", place("v")).alias("v"), F.min(place("v")).alias("least"))
    return marked(nearest, "u").select(F.col("u").alias("node"), F.when(F.col("least") < place("u"), F.col("v")).otherwise(F.col("u")).alias("head"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _different(edges: DataFrame) -> DataFrame:
    """Each edge once, without those from a node to itself."""
    return edges.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component_id) for every node with an edge to another one; ``component_id`` is the smallest node id."""
    left = materialise(_different(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))), "edges")
    rounds = []
    while total := left.count():
        hubs = hot_keys(_both_ways(left), "u", 2 * total).withColumnRenamed("u", "node")
        heads = materialise(_heads(left, hubs, len(rounds)), "edge-heads")
        for end in ("u", "v"):
            named = heads.select(F.col("node").alias(end), "head")
            left = spread_join(left, named, end, hubs.withColumnRenamed("node", end)).drop(end).withColumnRenamed("head", end)
        left = materialise(_different(left), "edges")
        rounds.append(heads)
    if not rounds:
        return left.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    found = rounds.pop()
    while rounds:
        earlier, later = rounds.pop(), found.select(F.col("node").alias("head"), F.col("head").alias("last"))
        found = (spread_join(earlier, later, "head", hot_keys(earlier, "head", earlier.count()), "left")
                 .select("node", F.coalesce("last", "head").alias("head")))
    found = materialise(found, "components")
    smallest = found.groupBy("head").agg(F.min("node").alias("component_id"))
    return spread_join(found, smallest, "head", hot_keys(found, "head", found.count())).select("node", "component_id")
