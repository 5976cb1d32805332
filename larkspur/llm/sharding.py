"""Place rows on shards by weighted hash draws down a tree of places.

A row first draws its region, then a rack there, then a shard. Each draw gives
every child a score from a hash of the row's key and the child's name, scaled
by the child's weight, and the best score wins; a node weighs as much as its
shards together. A child's score depends on nothing but its own name and
weight. So when weights change, rows only move into subtrees that became
heavier, or out of those that became lighter, in proportion to the change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.ordering import running_totals
from larkspur.sources.store import stored
from larkspur.plans.tables import read_table


@dataclass(frozen=True)
class Shard:
    """A shard, where it stands and its share of the rows relative to the others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


#: Eight equal shards in two regions of two racks.
EIGHT_SHARDS = tuple(Shard(n, f"region-{n // 4}", f"rack-{n // 2 % 2}") for n in range(8))
#: The same and one more, in a region of its own, so that rows move only to it.
NINE_SHARDS = (*EIGHT_SHARDS, Shard(8, "region-2", "rack-0"))


def _children(shards: tuple[Shard, ...]) -> Column:
    """A map from each inner node's path to its children with their weights."""
    weights: dict[str, dict[str, float]] = {}
    for shard in shards:
        path = ""
        for name in (shard.region, shard.rack, str(shard.number)):
            below = weights.setdefault(path, {})
            path = f"{path}/{name}"
            below[path] = below.get(path, 0.0) + shard.weight
    entries = [
        (F.lit(node), F.array(*(F.struct(F.lit(path).alias("path"), F.lit(weight).alias("weight")) for path, weight in below.items())))
        for node, below in weights.items()
    ]
    return F.create_map(*(column for entry in entries for column in entry))


def shard_of(key: Column, shards: tuple[Shard, ...]) -> Column:
    """The number of the shard that a key belongs to.

    Equal keys share a shard; null is a key like any other. Shards must have
    distinct numbers and weights above zero.
    """
    if len({s.number for s in shards}) != len(shards) or any(s.weight <= 0 for s in shards):
        raise ValueError("shards need distinct numbers and weights above zero")
    children, node = _children(shards), F.lit("")
    for _ in ("region", "rack", "shard"):

        def draw(child: Column) -> Column:
            chance = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
            return F.struct((F.ln(chance) / child["weight"]).alias("score"), child["path"].alias("path"))

        node = F.array_max(F.transform(F.element_at(children, node), draw))["path"]
    return F.substring_index(node, "/", -1).cast("int")


def place_on_shards(rows: DataFrame, shards: tuple[Shard, ...], key: str) -> DataFrame:
    """`rows` with `shard` int and `slot` long, the row's gapless position on its shard from 0.

    Slots follow a hash of the key; rows with equal keys, repeated ones
    included, get slots of their own. Columns of these names are replaced. `rows` may
    be empty.
    """
    placed = rows.drop("shard", "slot").withColumns({
        "shard": shard_of(F.col(key), shards), "slot_order": F.xxhash64(F.lit("slot"), key), "slot_step": F.lit(1),
    })
    placed = running_totals(stored(placed, "shards"), "shard", "slot_order", "slot_step")
    return placed.withColumn("slot", F.col("running_total") - 1).drop("slot_order", "slot_step", "running_total")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document among eight shards, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), NINE_SHARDS).alias("grown_shard"),
    )
    return place_on_shards(docs, EIGHT_SHARDS, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
