"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of the row key and
the child's name, with its total weight as the rate. The child with the lowest score is selected
(Weil et al., "CRUSH", 2006), so rows are distributed in proportion to the weights. Scores do not
depend on siblings, so when weights change, rows move only into or out of the changed subtrees.

However, increasing a region's weight spreads its new rows across all of its racks. To avoid that,
add shards as a new *generation*. Its regions become separate top-level entries and all other scores
are unchanged, so rows move only into the new shards.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    from_json,
    get,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from streamtally.functions.columns import let, named
from streamtally.llm.frames import pack_columns, uniform, unpack_columns
from streamtally.operators.sequences import assign_sequence
from streamtally.session import stage


@dataclass(frozen=True)
class Shard:
    """A shard and its location in the topology. It receives rows in proportion to ``weight``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class Topology:
    """The shards that rows can be assigned to. Their order does not affect placement."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Each shard needs a number of its own.")
        if not any(shard.weight > 0 for shard in self.shards):
            raise ValueError("At least one shard needs a positive weight.")

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> Topology:
        """Build an equally weighted topology with ``racks`` per region and ``shards`` per rack."""
        locations = enumerate(
            itertools.product(range(regions), range(racks), range(shards))
        )
        return cls(
            tuple(
                Shard(n, f"region-{loc[0]}", f"rack-{loc[1]}") for n, loc in locations
            )
        )

    def grown(
        self, region: str, rack: str, count: int = 1, weight: float = 1.0
    ) -> Topology:
        """Return a copy of this topology with ``count`` shards added as a new generation."""
        next_number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        new_shards = (
            Shard(next_number + n, region, rack, weight, generation)
            for n in range(count)
        )
        return Topology((*self.shards, *new_shards))

    def place(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a key cast to string. Null is valid."""
        active_shards = [shard for shard in self.shards if shard.weight > 0]
        schema = "struct<region: string, rack: string, shard: int>"
        for _ in _topology_path(active_shards[0]):
            schema = f"array<struct<name: string, weight: double, below: {schema}>>"
        regions = from_json(
            lit(
                json.dumps(_build_subtree(sorted(active_shards, key=_topology_path), 0))
            ),
            schema,
        )

        def traverse_tree(key_hash: Column) -> Column:
            def score_child(child: Column, index: Column) -> Column:
                score = -log(uniform(key_hash, child["name"])) / child["weight"]
                return struct(score, index.alias("at"))

            def select_child(children: Column) -> Column:
                return get(children, array_min(transform(children, score_child))["at"])[
                    "below"
                ]

            return let(let(select_child(regions), select_child), select_child)

        return let(xxhash64(key.cast("string")), traverse_tree)


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` (zero-based position in the shard, by key).

    The shard depends only on the key and the topology, so null, empty, long and duplicate texts
    need no special handling. Rows with the same key, including null, share a shard and get
    consecutive slots in unspecified order. Large shards are numbered across multiple tasks. Empty
    input produces empty output.
    """
    packed = pack_columns(df, key=named(key), place=topology.place(named(key)))
    assigned = packed.select("row", "key", "place.*")
    numbered = assign_sequence(assigned, ["key"], "slot", keys=["shard"])
    return unpack_columns(numbered, "region", "rack", "shard", "slot")


def write_shards(
    df: DataFrame, path: str, topology: Topology, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path`` and return the written rows."""
    assigned = assign_shards(df, topology, key).sortWithinPartitions("shard", "slot")
    return stage(assigned, path=path, partition_by="shard")


def _topology_path(shard: Shard) -> tuple:
    return (shard.generation, shard.region), shard.rack, shard.number


def _build_subtree(shards: Sequence[Shard], depth: int) -> list | dict:
    """Build the child nodes for these sorted shards, or return the shard's location at a leaf."""
    if depth == len(_topology_path(shards[0])):
        return {
            "region": shards[0].region,
            "rack": shards[0].rack,
            "shard": shards[0].number,
        }
    children = []
    for path, members in itertools.groupby(
        shards, lambda shard: _topology_path(shard)[: depth + 1]
    ):
        members = list(members)
        weight = sum(shard.weight for shard in members)
        subtree = _build_subtree(members, depth + 1)
        children.append({"name": json.dumps(path), "weight": weight, "below": subtree})
    return children
