"""Analyses of the bipartite payment graph of accounts and merchants."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.transactions import has_merchant, is_debit
from cardsieve.operators import bipartite
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.similarity import find_similar_sets
from cardsieve.rules.disputes import fraud_accounts
from cardsieve.sources.scratch import materialize

NODE_TYPES = {"left": "account", "right": "merchant"}


def propagate_risk(
    transactions: DataFrame, disputes: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Distribute a total risk of 1 over accounts and merchants using PageRank seeded with confirmed-fraud accounts."""
    edges = materialize(_build_payment_edges(transactions).distinct())
    ranks = bipartite.personalized_pagerank(
        edges, fraud_accounts(disputes).toDF("left"), steps, damping
    )
    return _union_node_sides(ranks).withColumnRenamed("rank", "risk")


def find_dense_core(flagged: DataFrame, min_degree: int = 3) -> DataFrame:
    """Find the k-core of the alert graph, where each account and merchant has at least `min_degree` neighbors."""
    core = bipartite.find_k_core_edges(
        _build_payment_edges(flagged).distinct(), min_degree
    )
    members = _union_node_sides(
        {side: bipartite.compute_degrees(core, side) for side in NODE_TYPES}
    )
    return members.withColumnRenamed("degree", "core_degree")


def detect_alert_communities(flagged: DataFrame) -> DataFrame:
    """Detect communities of accounts and merchants in the alert graph, which may indicate organised groups.

    Each node has its `alert_count`, its `inside_alerts` (alerts within its own community), and its community's
    ID (the lowest account number), size and `cohesion`: the fraction of its members' alerts that are internal.
    Communities with several accounts and merchants and a cohesion near 1 are worth investigating.
    """
    edges = bipartite.detect_communities(
        _build_payment_edges(flagged)
        .groupBy(*NODE_TYPES)
        .agg(F.count("*").alias("weight"))
    )
    internal_weight = F.when(
        F.col("left_community") == F.col("right_community"), F.col("weight")
    ).otherwise(0)
    counts = [
        F.sum("weight").alias("alert_count"),
        F.sum(internal_weight).alias("inside_alerts"),
    ]
    nodes = _union_node_sides(
        {
            side: edges.groupBy(side, F.col(f"{side}_community").alias("label")).agg(
                *counts
            )
            for side in NODE_TYPES
        }
    )
    is_account = F.col("node_type") == NODE_TYPES["left"]
    community_stats = nodes.groupBy("label").agg(
        F.min(F.when(is_account, F.col("node_id").try_cast("long"))).alias(
            "community_id"
        ),
        F.count_if(is_account).alias("community_accounts"),
        F.count_if(~is_account).alias("community_merchants"),
        (F.sum("inside_alerts") / F.sum("alert_count")).alias("cohesion"),
    )
    return lookup_join(nodes, community_stats, ["label"]).drop("label")


def find_similar_spending_pairs(
    transactions: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    min_merchants: int = 5,
) -> DataFrame:
    """Find all account pairs whose debits go to similar sets of merchants, suggesting one party operates both."""
    account_merchants = _build_payment_edges(transactions.where(is_debit())).toDF(
        "set", "item"
    )
    return find_similar_sets(account_merchants, threshold, min_merchants).toDF(
        "account_a", "account_b", "shared_count", "similarity"
    )


def _build_payment_edges(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(has_merchant())
        .select("account_number", "merchant_number")
        .toDF(*NODE_TYPES)
    )


def _union_node_sides(nodes_by_side: dict[str, DataFrame]) -> DataFrame:
    accounts, merchants = (
        nodes_by_side[side]
        .select(
            F.lit(node_type).alias("node_type"),
            F.col(side).cast("string").alias("node_id"),
            "*",
        )
        .drop(side)
        for side, node_type in NODE_TYPES.items()
    )
    return accounts.unionByName(merchants)
