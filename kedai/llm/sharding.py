"""Placing documents in shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  At each level every branch draws a
number from the document's key and the branch's name, scaled by the branch's
weight, and the least draw wins.  A branch's draw doesn't depend on the others,
so when weights change, documents move only into or out of the branches whose
weight changed.  A shard that is added as a region of its own takes documents
only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard's parts, about; parts are numbered side by side.
BLOCK_ROWS = 50_000
#: Shards that stand in full regions; those added later are regions of their own.
FIRST = 30


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_shards(count: int, racks: int = 2, per_rack: int = 5, first: int = FIRST) -> list[Shard]:
    """``count`` equal shards: the ``first`` ones fill regions, and each later one is a region of its own.

    From ``first`` shards on, one more takes documents only into itself.  Below,
    the region that it joins gains weight, so documents also move within that region.
    """
    def place(i: int) -> tuple[str, str]:
        return (f"region-{i // (racks * per_rack)}", f"rack-{i // per_rack}") if i < first else (f"single-{i}", f"single-{i}")
    return [Shard(*place(i), i) for i in range(count)]


def _branches(shards: list[Shard], depth: int) -> Column:
    """Weights of the branches below each node of a level, as a map from the node's path."""
    below: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in shards:
        path = ("", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}")
        below[path[depth]][path[depth + 1]] += s.weight
    def branch(name: str, weight: float) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
    pairs = [(F.lit(k), F.array(*(branch(*b) for b in v.items()))) for k, v in below.items()]
    return F.create_map(*(x for pair in pairs for x in pair))


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard number for ``key``; a null key is a key like any other."""
    key, node = F.coalesce(key.cast("string"), F.lit("")), F.lit("")
    for depth in range(3):
        def draw(b: Column) -> Column:
            even = (F.pmod(F.xxhash64(key, b["name"]), F.lit(1 << 52)) + 1) / float(1 << 52)
            return F.struct((-F.log(even) / b["weight"]).alias("draw"), b["name"].alias("name"))
        node = F.array_min(F.transform(F.element_at(_branches(shards, depth), node), draw))["name"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def place(docs: DataFrame, shards: list[Shard], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Slots are counted in blocks of each shard side by side, so a shard of any
    size is numbered by many tasks.  Equal rows get neighbouring slots.  Columns
    that are named like the new ones are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    parts = 1 + docs.count() // (len(shards) * BLOCK_ROWS)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(F.struct("*").alias("row"), shard_of(F.col(key), shards).alias("shard"),
                         F.pmod(F.xxhash64(F.col(key), text), F.lit(parts)).alias("block"), F.col(key).alias("id"), F.xxhash64(text).alias("tie"))
    blocks = placed.groupBy("shard", "block").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")
    blocks = blocks.select(F.col("shard").alias("s"), F.col("block").alias("b"), before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "tie"))
    numbered = placed.withColumn("rank", rank).join(blocks, F.expr("shard = s and block = b"))
    return numbered.select(*(F.col("row")[c].alias(c) for c in own), "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))
