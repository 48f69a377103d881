"""Algorithms on bipartite graphs, represented as distinct `edges` from a `left` to a `right` node.

Every step is an aggregation or a `lookup_join`, so the algorithms tolerate arbitrary degree skew.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import first_per_key
from cardsieve.operators.ordered import OrderedGroups, running_sum
from cardsieve.session import shuffle_partitions
from cardsieve.sources.scratch import LoopState, materialize

SIDES = ("left", "right")

_ROUND_TRIPS_PER_CHECKPOINT = 2
_MIN_EDGES_PER_SALT = 1000

# A merge's gain is divided by the product of both volumes raised to this power. This prevents early large
# communities from absorbing small ones before those can merge with each other.
_SIZE_PENALTY = 0.15


def compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    """Compute the `degree` of each node on the given side."""
    return edges.groupBy(side).agg(F.count("*").alias("degree"))


def find_k_core_edges(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the edges of the largest subgraph in which every node has at least `min_degree` neighbors."""
    loop = LoopState()
    edges = loop.advance(edges)
    previous_count, edge_count = None, edges.count()
    while edge_count not in (0, previous_count):
        for side in SIDES:
            edges = lookup_join(
                edges,
                compute_degrees(edges, side).where(F.col("degree") < min_degree),
                [side],
                "left_anti",
            )
        edges = loop.advance(edges)
        previous_count = edge_count
        edge_count = edges.count()
    return edges


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, steps: int, damping: float
) -> dict[str, DataFrame]:
    """Return each side's node `degree` and `rank` after an even number of `steps` from the left-side `seeds`.

    All nodes update synchronously in each step. A left node's rank depends only on the left ranks two steps
    earlier, so one round trip to the right side advances both an even and an odd iterate by two steps. This
    halves the number of joins.

    Edges are partitioned once per direction, with high-degree nodes salted across partitions, so only node
    values are shuffled afterwards. If an executor is lost, Spark recomputes its partitions from the materialized edges.
    """
    if steps < 2 or steps % 2:
        raise ValueError("the number of steps must be positive and even")
    left_nodes = materialize(
        compute_degrees(edges, "left").join(
            seeds.withColumn("is_seed", F.lit(True)), "left", "left"
        )
    )
    initial_rank = F.when(
        F.col("is_seed"), 1 / max(left_nodes.where("is_seed").count(), 1)
    ).otherwise(0.0)
    num_partitions = shuffle_partitions(edges.sparkSession)
    edges = lookup_join(
        edges, left_nodes.withColumnRenamed("degree", "left_degree"), ["left"]
    )
    edges = materialize(
        lookup_join(
            edges,
            compute_degrees(edges, "right").withColumnRenamed("degree", "right_degree"),
            ["right"],
        )
    )
    edges_per_salt = max(edges.count() // (4 * num_partitions), _MIN_EDGES_PER_SALT)

    def count_salts(degree_column: str) -> Column:
        return F.ceil(F.col(degree_column) / edges_per_salt)

    def partition_edges(source: str, target: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(target), count_salts(f"{source}_degree")).alias("salt")
        partitioned = edges.select(*SIDES, "is_seed", salt).repartition(
            num_partitions, source, "salt"
        )
        return partitioned.sortWithinPartitions(source, "salt").persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def propagate(nodes: DataFrame, source: str, target: str) -> DataFrame:
        contributions = [
            (F.col(parity) / F.col("degree")).alias(parity)
            for parity in ("even", "odd")
        ]
        messages = nodes.select(
            source,
            F.explode(F.sequence(F.lit(0), count_salts("degree") - 1)).alias("salt"),
            *contributions,
        )
        restart = (
            F.max(initial_rank) * (1 - damping) if target == "left" else F.lit(0.0)
        )
        ranks = [
            (restart + F.sum(parity) * damping).alias(parity)
            for parity in ("even", "odd")
        ]
        incoming = outgoing[source].join(messages, [source, "salt"])
        return incoming.groupBy(target).agg(F.count("*").alias("degree"), *ranks)

    outgoing = {
        source: partition_edges(source, target)
        for source, target in (SIDES, SIDES[::-1])
    }
    loop = LoopState()
    try:
        left_nodes = left_nodes.withColumns(
            {"even": initial_rank, "odd": initial_rank * (1 - damping)}
        )
        for round_trip in range(1, steps // 2):
            left_nodes = propagate(
                propagate(left_nodes, "left", "right"), "right", "left"
            )
            if round_trip % _ROUND_TRIPS_PER_CHECKPOINT == 0:
                left_nodes = loop.advance(left_nodes)
        right_nodes = loop.advance(propagate(left_nodes, "left", "right"))
        left_nodes = materialize(propagate(right_nodes, "right", "left"))
    finally:
        for cached_edges in outgoing.values():
            cached_edges.unpersist()
    return {
        "left": left_nodes.select("left", "degree", F.col("even").alias("rank")),
        "right": right_nodes.select("right", "degree", F.col("odd").alias("rank")),
    }


def detect_communities(edges: DataFrame) -> DataFrame:
    """Add `left_community` and `right_community` to edges that have a `weight`.

    Greedily optimizes Barber's bipartite modularity, following Liu and Murata, "An Efficient
    Algorithm for Optimizing Bipartite Modularity in Bipartite Networks" (2010): nodes are reassigned one side
    at a time, and then whole communities are merged. Nodes on the same side do not affect each other's
    gain, so they can all move in parallel without decreasing modularity. Iteration stops when no node move or
    community merge improves modularity.
    """
    loop = LoopState()
    edges = loop.advance(edges)
    total = edges.agg(F.sum("weight")).first()[0]
    weighted = edges
    for side in SIDES:
        weighted = lookup_join(
            weighted,
            edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_weight")),
            [side],
        )
    state = loop.advance(
        weighted.withColumns({f"{side}_community": F.col("left") for side in SIDES})
    )
    previous_modularity = -2.0
    current_modularity = -1.0
    while total and current_modularity > previous_modularity:
        for side, other_side in (SIDES[::-1], SIDES):
            state = loop.advance(_move_nodes(state, side, other_side, total))
        if not (proposals := materialize(_propose_merges(state, total))).isEmpty():
            state = loop.advance(_merge_communities(state, proposals, total))
        previous_modularity = current_modularity
        current_modularity = modularity(state)
    return state.drop("left_weight", "right_weight")


def modularity(edges: DataFrame) -> float:
    """Compute the fraction of edge weight within communities minus the fraction expected by chance."""
    volumes = _compute_community_volumes(edges)
    internal_weight, expected, total = volumes.agg(
        F.sum("inside"),
        F.sum(F.col("left_volume") * F.col("right_volume")),
        F.sum("left_volume"),
    ).first()
    return internal_weight / total - expected / total**2 if total else 0.0


def _move_nodes(edges: DataFrame, side: str, other_side: str, total: int) -> DataFrame:
    """Assign each node on `side` to the neighboring community with the highest gain. Ties favor its current one."""
    community = F.col(f"{other_side}_community").alias("community")
    is_move = (F.col("left_community") != F.col("right_community")).alias("is_move")
    link_weights = edges.groupBy(side, f"{side}_weight", community, is_move).agg(
        F.sum("weight").alias("pull")
    )
    volumes = edges.groupBy(community).agg(F.sum("weight").alias("volume"))
    loss = F.col(f"{side}_weight") * (F.col("volume") / total) - F.col("pull")
    best_community = F.min_by(
        "community", F.struct(loss, "is_move", "community")
    ).alias(f"{side}_community")
    assignments = (
        lookup_join(link_weights, volumes, ["community"])
        .groupBy(side)
        .agg(best_community)
    )
    return lookup_join(edges.drop(f"{side}_community"), assignments, [side])


def _propose_merges(edges: DataFrame, total: int) -> DataFrame:
    """Return each community (`own`) whose best merge `partner` is larger, with the `gain` in units of edge weight."""
    own, partner = F.col("own"), F.col("partner")
    community_edges = edges.select(
        F.col("left_community").alias("own"),
        F.col("right_community").alias("partner"),
        "weight",
    )
    pairs = community_edges.union(community_edges.select(partner, own, "weight")).where(
        own != partner
    )
    pairs = pairs.groupBy(own, partner).agg(F.sum("weight").alias("weight"))
    volumes = _compute_community_volumes(edges).select(
        "community", "left_volume", "right_volume"
    )
    for endpoint in ("own", "partner"):
        pairs = lookup_join(
            pairs,
            volumes.toDF(endpoint, f"{endpoint}_left", f"{endpoint}_right"),
            [endpoint],
        )
    gain = (
        F.col("weight")
        - F.expr("own_left * partner_right + partner_left * own_right") / total
    )
    own_size = F.expr("own_left + own_right")
    partner_size = F.expr("partner_left + partner_right")
    scored = pairs.withColumns(
        {"gain": gain, "reluctance": -gain / (own_size * partner_size) ** _SIZE_PENALTY}
    )
    best = first_per_key(scored.where("gain > 0"), ["own"], ["reluctance", "partner"])
    return best.where(
        (own_size < partner_size) | ((own_size == partner_size) & (own > partner))
    )


def _merge_communities(edges: DataFrame, proposals: DataFrame, total: int) -> DataFrame:
    """Merge any number of communities into each partner that has no merge proposal of its own.

    A merge is accepted only if its gain remains positive after all higher-priority merges, so modularity increases.
    """
    candidates = lookup_join(
        proposals,
        proposals.select(F.col("own").alias("partner")),
        ["partner"],
        "left_anti",
    )
    ranked = OrderedGroups.of(
        materialize(candidates), ["partner"], ["reluctance", "own"]
    )
    ranked = ranked.add(
        all_left=running_sum("own_left"), all_right=running_sum("own_right")
    )
    interaction_penalty = (
        F.expr("own_left * (all_right - own_right) + own_right * (all_left - own_left)")
        / total
    )
    accepted_merges = ranked.rows.where(F.col("gain") > interaction_penalty).select(
        "own", "partner"
    )
    for label in ("left_community", "right_community"):
        edges = lookup_join(
            edges, accepted_merges.withColumnRenamed("own", label), [label], "left"
        )
        edges = edges.withColumn(label, F.coalesce("partner", label)).drop("partner")
    return edges


def _compute_community_volumes(edges: DataFrame) -> DataFrame:
    """Sum each community's edge weight at its left nodes, at its right nodes, and on its internal edges."""
    weight = F.col("weight").cast("double")
    is_left = F.col("side") == 0
    endpoints = edges.select(
        "*",
        F.posexplode(F.array("left_community", "right_community")).alias(
            "side", "community"
        ),
    )
    is_internal = F.col("left_community") == F.col("right_community")
    conditions = {
        "left_volume": is_left,
        "right_volume": ~is_left,
        "inside": is_left & is_internal,
    }
    return endpoints.groupBy("community").agg(
        *(
            F.sum(F.when(condition, weight).otherwise(0.0)).alias(name)
            for name, condition in conditions.items()
        )
    )
