"""Tests for graph algorithms and similarity joins against plain Python, covering hubs, long chains and skewed keys."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from cardsieve.networks.duplicates import find_duplicate_holders
from cardsieve.networks.queries import collusion_communities
from cardsieve.operators import bipartite
from cardsieve.operators.graphs import connected_components, hops_from_sources
from cardsieve.operators.similarity import find_similar_sets
from tests.support import accounts, create_df, values


def links(spark, groups):
    return create_df(
        spark,
        "node long, group long",
        [(node, group_id) for group_id, nodes in enumerate(groups) for node in nodes],
    )


def test_connected_components_handles_long_shuffled_chain_and_hub(spark):
    chain = random.Random(0).sample(range(300), 300)
    groups = [*pairwise(chain), range(1000, 1400), (1399, 2000), (5000,)]
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(1000, 1400), 2000], 1000)
    assert values(connected_components(links(spark, groups))) == sorted(
        expected.items()
    )


def test_hops_from_sources_breaks_ties_by_lowest_source_id(spark):
    chain = random.Random(0).sample(range(100), 25)
    source_positions = {chain[0]: 0, chain[12]: 12}
    expected = [
        (
            node,
            *min(
                (abs(position - start), source)
                for source, start in source_positions.items()
            ),
        )
        for position, node in enumerate(chain)
    ]
    hops_df = hops_from_sources(
        links(spark, [*pairwise(chain), (200, 201)]),
        create_df(spark, "node long", [*zip([*source_positions, 300])]),
    )
    assert values(hops_df) == [*sorted(expected), (300, 0, 300)]


def test_k_core_iteratively_prunes_peripheral_edges(spark):
    core_edges = [(left, right) for left in range(3) for right in "abc"]
    peripheral_edges = [
        (3, "a"),
        (3, "b"),
        (3, "d"),
        (0, "d"),
        (4, "d"),
        (4, "a"),
        (4, "e"),
    ]
    assert (
        values(
            bipartite.find_k_core_edges(
                create_df(
                    spark, "left long, right string", core_edges + peripheral_edges
                ),
                3,
            )
        )
        == core_edges
    )


def test_detects_planted_communities_despite_hub_and_noise_edges(spark):
    rng = random.Random(0)
    edges = {
        (10 * ring + member, f"{ring}-{merchant}"): rng.randint(2, 4)
        for ring in range(6)
        for member in range(10)
        for merchant in rng.sample(range(6), 4)
    }
    edges |= {(member, "hub"): 1 for member in range(0, 60, 2)} | {
        (5, "3-1"): 1,
        (25, "0-2"): 1,
    }
    communities_df = bipartite.detect_communities(
        create_df(
            spark,
            "left long, right string, weight long",
            [(*edge, weight) for edge, weight in edges.items()],
        )
    )
    memberships = {
        (left // 10, community)
        for left, community in values(communities_df, "left", "left_community")
    }
    assert len(memberships) == len({community for _, community in memberships}) == 6


def test_community_detection_merges_spokes_into_hub_in_few_passes(spark, monkeypatch):
    hub_edges = [(0, "centre", 100)]
    spoke_edges = [
        edge
        for node in range(1, 200)
        for edge in ((node, str(node), 3), (node, "centre", 1))
    ]
    modularity_calls = []
    original_modularity = bipartite.modularity
    monkeypatch.setattr(
        bipartite,
        "modularity",
        lambda df: modularity_calls.append(1) or original_modularity(df),
    )
    edges_df = create_df(
        spark,
        "left long, right string, weight long",
        [*hub_edges, *spoke_edges, (-1, "elsewhere", 10**6)],
    )
    assert (
        len(set(values(bipartite.detect_communities(edges_df), "left_community"))) == 2
    )
    assert len(modularity_calls) <= 3


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
@pytest.mark.usefixtures("tiny_slices")
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    sets = [{0, *rng.sample(range(1, 11), rng.randint(2, 9))} for _ in range(150)]
    sets += [set(range(100)), set(range(70)), set(range(69)), set(range(100))]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) >= threshold * len(x | y)
    ]
    members_df = create_df(
        spark,
        "set long, item long",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items] * 2,
    )
    assert values(find_similar_sets(members_df, threshold, min_size=5)) == expected


def test_find_duplicate_holders_returns_expected_pairs(spark):
    names = ["Ada Quill", " quill  ADA", "Ad🛒 Quill", "Daa Quill", "Bo Bo", "bo bo"]
    holders = [
        {"account_number": account_number, "name": name, "dob": "1/1/1900"}
        for account_number, name in enumerate(names)
    ]
    pairs_df = find_duplicate_holders(
        accounts(spark, *holders, {"account_number": 9, "dob": "01/1/1900"})
    )
    assert values(pairs_df) == [
        (0, 1, 0, True),
        (0, 2, 1, False),
        (1, 2, 1, True),
        (4, 5, 0, False),
    ]


def test_shared_birth_date_does_not_cause_all_pairs_matching(spark):
    name = F.concat(
        F.lit("ada "),
        F.left(F.md5(F.greatest("id", F.lit(1)).cast("string")), F.lit(16)),
    )
    holders_df = spark.range(50_000).select(
        F.col("id").alias("account_number"),
        name.alias("name"),
        F.lit("1/1/1900").alias("dob"),
    )
    assert values(find_duplicate_holders(holders_df)) == [(0, 1, 0, False)]
