"""Shard assignment by a hierarchical weighted hash tree.

A topology names regions, the racks in them and the shards in those, each shard
with a weight. A row descends the tree: at every level each child draws an
exponential number from a hash of the row's key and the child's name, divided
by the child's total weight, and the smallest draw wins. A child is therefore
chosen in proportion to its weight, and changing a weight moves rows only into
or out of the subtree that holds it. A new shard in a region of its own takes
rows from the others and moves nothing between them.

Everything is column expressions; only small columns are shuffled, and only to
number the rows of each shard.

Defined results: a null text has no bytes (size 1, checksum 0). A null key is
hashed like any other value. Repeated rows land in the same shard, each with a
slot of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Shard(NamedTuple):
    """A leaf of the tree: its place and its share of the rows."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


#: Rows numbered in one go; a shard has as many such runs as its rows need.
ROWS_PER_RUN = 100_000


def even_topology(n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards of equal weight, filling racks and regions in order."""
    return [Shard(i // (racks_per_region * shards_per_rack), i // shards_per_rack, i) for i in range(n_shards)]


def with_new_region(topology: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The topology and one more shard, in a rack and region of its own."""
    return [*topology, Shard(*(max((s[level] for s in topology), default=-1) + 1 for level in range(3)), weight)]


def _draw(key: Column, level: str, name: int, weight: float) -> Column:
    """An exponential draw with rate ``weight``; the smallest of several wins in proportion to weight."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(name), key), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def _descend(key: Column, level: str, children: dict[int, list[Shard]], below: Callable[[int, list[Shard]], Column]) -> Column:
    children = {name: leaves for name, leaves in children.items() if sum(s.weight for s in leaves) > 0}
    if len(children) == 1:
        return below(*next(iter(children.items())))
    draws = F.array(*(F.struct(_draw(key, level, name, sum(s.weight for s in leaves)).alias("draw"), F.lit(name).alias("name"))
                      for name, leaves in children.items()))
    chosen = F.array_min(draws)["name"]
    pick = None
    for name, leaves in children.items():
        pick = (F if pick is None else pick).when(chosen == name, below(name, leaves))
    return pick


def _group(leaves: Sequence[Shard], level: int) -> dict[int, list[Shard]]:
    groups: dict[int, list[Shard]] = {}
    for leaf in leaves:
        groups.setdefault(leaf[level], []).append(leaf)
    return groups


def shard_of(key: Column, topology: Sequence[Shard]) -> Column:
    """The shard of a row, from its key and the topology alone."""
    if not any(s.weight > 0 for s in topology):
        raise ValueError("the topology has no shard with a positive weight")

    def shards(_: int, leaves: list[Shard]) -> Column:
        return _descend(key, "shard", _group(leaves, 2), lambda name, _: F.lit(name))

    def racks(_: int, leaves: list[Shard]) -> Column:
        return _descend(key, "rack", _group(leaves, 1), shards)

    return _descend(key, "region", _group(topology, 0), racks)


def with_slots(assigned: DataFrame, order: Sequence[str], rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into runs by a hash of ``order``; rows are numbered within
    their run, behind the rows of earlier runs, so no task holds a whole shard.
    """
    n_runs = max(1, assigned.count() // rows_per_run + 1)
    placed = assigned.withColumn("run", F.pmod(F.xxhash64(F.lit("run"), *order), F.lit(n_runs)))
    sizes = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "run").orderBy(*order)
    numbered = placed.withColumn("place", F.row_number().over(within))
    return numbered.join(starts, ["shard", "run"]).withColumn("slot", F.col("start") + F.col("place") - 1).drop("run", "start", "place")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard among 16, its slot there, and its shard once a 17th is added."""
    topology = even_topology(16)
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), topology).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(topology)).alias("grown_shard"),
    )
    slotted = with_slots(assigned, ["doc_id", "size", "text_crc32"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
