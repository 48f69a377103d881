"""Placing rows in shards by descending a weighted hash tree (Weil et al., "CRUSH: Controlled, Scalable,
Decentralized Placement of Replicated Data", 2006).

At the region, the rack and the shard level, every child draws a straw from the hash of the row's key and its own
name, scaled by its weight, and the longest straw wins. No straw depends on a sibling. Changing, adding or removing a
node therefore moves rows only into or out of that node, and only within its parent. Only built-in functions run.
"""

import json
from dataclasses import asdict, dataclass, replace
from math import inf
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import hash_range_bucket, pack_rows, unpack_rows, with_offsets

_SHARDS_TYPE = "array<struct<name: int, weight: double>>"
_RACKS_TYPE = f"array<struct<name: string, weight: double, children: {_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"array<struct<name: string, weight: double, children: {_RACKS_TYPE}>>"


@dataclass(frozen=True)
class Node:
    """A region with racks, a rack with shards, or a shard, whose name is its number.

    A node receives the share of its parent's rows that its `weight` has among its siblings.
    """

    name: str | int
    weight: float
    children: tuple["Node", ...] = ()


@dataclass(frozen=True)
class ShardTree:
    """The regions, racks and shards that can hold rows. All names in it differ."""

    regions: tuple[Node, ...]

    def __post_init__(self) -> None:
        nodes = [*self.regions, *self.racks, *self.shards]
        if not self.regions or not all(
            node.children for node in [*self.regions, *self.racks]
        ):
            raise ValueError(
                "a tree needs a region, each region a rack and each rack a shard"
            )
        if len({node.name for node in nodes}) < len(nodes) or not all(
            0 < node.weight < inf for node in nodes
        ):
            raise ValueError("names must differ and weights must be positive")

    @classmethod
    def uniform(cls, regions: int, racks_per_region: int, shards_per_rack: int) -> Self:
        """A tree whose shards are numbered from 0 and all weigh 1."""

        def rack(number: int) -> Node:
            shards = range(number * shards_per_rack, (number + 1) * shards_per_rack)
            return Node(
                f"rack-{number}",
                shards_per_rack,
                tuple(Node(shard, 1) for shard in shards),
            )

        def region(number: int) -> Node:
            racks = range(number * racks_per_region, (number + 1) * racks_per_region)
            return Node(
                f"region-{number}",
                racks_per_region * shards_per_rack,
                tuple(map(rack, racks)),
            )

        return cls(tuple(map(region, range(regions))))

    @property
    def racks(self) -> list[Node]:
        """The racks of all regions."""
        return [rack for region in self.regions for rack in region.children]

    @property
    def shards(self) -> list[Node]:
        """The shards of all racks."""
        return [shard for rack in self.racks for shard in rack.children]

    def with_shard(self, rack: str | None = None, weight: float = 1) -> Self:
        """Add a shard with the next number. Rows move into it and nowhere else.

        In a `rack` it relieves only that rack's shards. Otherwise it gets a region of its own and relieves all.
        """
        shard = Node(max(shard.name for shard in self.shards) + 1, weight)
        if rack is not None:
            siblings = {node.name: node.children for node in self.racks}[rack]
            return self._changed(rack, children=(*siblings, shard))
        annex = Node(
            f"annex-{shard.name}",
            weight,
            (Node(f"annex-rack-{shard.name}", weight, (shard,)),),
        )
        return replace(self, regions=(*self.regions, annex))

    def with_weight(self, name: str | int, weight: float) -> Self:
        """Change the weight of one node. Its ancestors keep theirs, so no row leaves or enters its parent."""
        if name not in {
            node.name for node in [*self.regions, *self.racks, *self.shards]
        }:
            raise KeyError(name)
        return self._changed(name, weight=weight)

    def place(self, key: Column) -> Column:
        """A struct of the `region`, `rack` and `shard` of a key. It takes one draw per child along that path."""
        regions = F.from_json(
            F.lit(json.dumps([asdict(region) for region in self.regions])),
            _REGIONS_TYPE,
        )

        def descend(nodes: Column, levels: list[str], path: list[Column]) -> Column:
            if not levels:
                return F.struct(*path)
            straws = F.transform(
                nodes,
                lambda node, index: F.struct(
                    _rendezvous_score(key, node), index.alias("index")
                ),
            )
            winner = F.array(F.get(nodes, F.array_max(straws)["index"]))

            # Passing the winner through a one-element array names it, so that it is drawn only once.
            def below(node: Column) -> Column:
                return descend(
                    node["children"], levels[1:], [*path, node["name"].alias(levels[0])]
                )

            return F.transform(winner, below)[0]

        return descend(regions, ["region", "rack", "shard"], [])

    def _changed(self, name: str | int, **changes: object) -> Self:
        def visit(node: Node) -> Node:
            if node.name == name:
                return replace(node, **changes)
            return replace(node, children=tuple(map(visit, node.children)))

        return replace(self, regions=tuple(map(visit, self.regions)))


def assign_shards(rows: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's `region`, `rack` and `shard`, and its `slot` there, which counts from 0 in a shuffled order.

    The key and the tree alone decide the shard, so texts may be null, empty or of any length. Null is a key like any
    other. Rows with one key share a shard and take consecutive slots. The results replace columns of the same name,
    and no rows give no rows.
    """
    placed = pack_rows(
        rows, place=tree.place(F.col(key)), draw=F.xxhash64(F.lit("slot"), key)
    )
    placed = placed.select("row", "place.*", "draw")
    chunk = hash_range_bucket(rows.sparkSession, F.col("draw"))
    numbered = with_offsets(
        placed, "slot", groups=["shard"], chunk=chunk, order=["draw"], size=F.lit(1)
    )
    return unpack_rows(numbered, "region", "rack", "shard", "slot")


def _rendezvous_score(key: Column, node: Column) -> Column:
    """The negative of an exponential draw whose rate is the node's weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 12) + 0.5) / 2**52
    return (F.log(uniform) / node["weight"]).alias("straw")
