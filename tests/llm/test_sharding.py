"""Tests for key distribution in the shard tree and data movement on rebalancing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.sharding import Node, ShardTree, assign_shards
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

TREE = ShardTree.uniform(regions=2, racks_per_region=2, shards_per_rack=4)
NUM_KEYS = 40_000


def moves(spark, new_tree: ShardTree) -> dict[tuple[int, int], int]:
    """Count reassigned keys per (source, target) shard pair when `new_tree` replaces `TREE`."""
    shards_df = (
        spark.range(NUM_KEYS)
        .select(*(tree.place(F.col("id"))["shard"] for tree in (TREE, new_tree)))
        .toDF("a", "b")
    )
    return {
        (src, dst): count
        for src, dst, count in shards_df.where("a != b")
        .groupBy("a", "b")
        .count()
        .collect()
    }


def test_key_distribution_follows_hierarchical_weights(spark):
    tree = TREE.with_weight("region-1", 24).with_weight(0, 3)
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(tree.place(F.col("id"))["shard"])
        .count()
        .collect()
    )
    expected_shares = [1 / 16] + [1 / 48] * 3 + [1 / 32] * 4 + [3 / 32] * 8
    assert counts == pytest.approx(
        {shard: NUM_KEYS * share for shard, share in enumerate(expected_shares)},
        rel=0.1,
    )


@pytest.mark.parametrize(
    ("rack", "givers", "share"),
    [(None, range(16), 1 / 17), ("rack-1", range(4, 8), 1 / 20)],
)
def test_adding_shard_moves_only_its_share_of_keys(spark, rack, givers, share):
    move_counts = moves(spark, TREE.with_shard(rack))
    assert set(move_counts) == {(src, 16) for src in givers}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS * share, rel=0.06)


def test_reducing_rack_weight_moves_keys_only_to_sibling_rack(spark):
    assert set(moves(spark, TREE.with_weight("rack-0", 2))) == {
        (src, dst) for src in range(4) for dst in range(4, 8)
    }


def test_edge_case_rows_are_sharded_by_key_with_contiguous_slots(spark):
    rows = make_edge_case_rows() + [(doc_id, "copy") for doc_id in range(100, 600)]
    sharded = assign_shards(with_conflicting_columns(documents(spark, rows)), TREE)
    sharded, slots_by_shard = sharded.collect(), defaultdict(list)
    assert Counter((row.doc_id, row.text, row.draw) for row in sharded) == Counter(
        (*row, "mine") for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in sharded}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for row in sharded:
        assert (row.region, row.rack) == (
            f"region-{row.shard // 8}",
            f"rack-{row.shard // 4}",
        )
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_rejects_invalid_trees():
    for regions in [(), (Node("empty", 1),), TREE.regions * 2]:
        with pytest.raises(ValueError):
            ShardTree(regions)
    with pytest.raises(ValueError):
        TREE.with_weight(3, 0)
    with pytest.raises(KeyError):
        TREE.with_weight("elsewhere", 1)
