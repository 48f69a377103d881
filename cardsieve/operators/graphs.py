"""Connectivity algorithms for graphs whose nodes are linked through shared groups.

The input `links` has one row per `node` and `group`. All nodes in a group are neighbors, but these pairs are
never materialized, so groups can be arbitrarily large. Each node must belong to only a few groups. The algorithms
iterate over the groups and the nodes that bridge them, and the remaining nodes are joined back once at the end.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import first_per_key
from cardsieve.sources.scratch import LoopState, materialize, new_folder

_NEAREST_SOURCE_ORDER = ["hops", "source"]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's minimum node ID.

    Each group is represented by its minimum node (its hub), so only the hubs need to be connected.
    """
    groups = links.groupBy("group").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    memberships = lookup_join(links, groups.where(F.col("size") > 1), ["group"])
    nodes = materialize(
        memberships.groupBy("node").agg(
            F.min("hub").alias("low"), F.collect_set("hub").alias("hubs")
        )
    )
    hub_edges = nodes.select(F.explode("hubs").alias("high"), "low").where(
        F.col("high") != F.col("low")
    )
    roots = contract_to_stars(hub_edges).select(
        F.col("high").alias("low"), F.col("low").alias("centre")
    )
    return lookup_join(nodes, roots, ["low"], "left").select(
        "node", F.coalesce("centre", "low").alias("component")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `high`-to-`low` edges into one edge from each node to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations grows logarithmically with path length.
    """
    loop = LoopState()
    edges = loop.advance(edges.select("high", "low").distinct())
    while not _are_separate_stars(edges):
        edges = loop.advance(_small_star(loop.advance(_large_star(edges))))
    return edges


def hops_from_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its `hops` to the nearest `source`, breaking ties by lowest source ID.

    Runs a multi-source breadth-first search over the groups. A level's neighbors are at most one level back, so
    each iteration checks only the last two levels rather than the full visited set.
    """
    memberships = links.groupBy("node").agg(
        F.sort_array(F.collect_set("group")).alias("groups")
    )
    adjacency = memberships.where(F.size("groups") > 1).select("groups").distinct()
    adjacency = materialize(adjacency.withColumn("group", F.explode("groups")))
    seeds = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    next_hop = [(F.col("hops") + 1).alias("hops"), "source"]

    candidates = lookup_join(links, seeds, ["node"]).select("group", *next_hop)
    levels_dir = new_folder(links.sparkSession, "levels")
    levels = []
    reader = links.sparkSession.read.schema(candidates.schema).option(
        "recursiveFileLookup", True
    )

    def add_level(groups: DataFrame) -> None:
        groups.write.parquet(path := f"{levels_dir}/{len(levels)}")
        levels.append(reader.parquet(path))

    add_level(first_per_key(candidates, ["group"], _NEAREST_SOURCE_ORDER))
    while not levels[-1].isEmpty():
        candidates = lookup_join(adjacency, levels[-1], ["group"]).select(
            F.explode("groups").alias("group"), *next_hop
        )
        nearest = first_per_key(
            reduce(DataFrame.union, levels[-2:], candidates),
            ["group"],
            _NEAREST_SOURCE_ORDER,
        )
        add_level(nearest.where(F.col("hops") > len(levels)))
    reached = lookup_join(links, reader.parquet(levels_dir), ["group"]).drop("group")
    return first_per_key(seeds.unionByName(reached), ["node"], _NEAREST_SOURCE_ORDER)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbors to the minimum node in its neighborhood."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbors, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbors to the minimum node among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbors, ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _are_separate_stars(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: every node with a lower-ID neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return nodes.where((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
