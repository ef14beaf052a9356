"""The hash tree's shares, its growth and the numbering of rows."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm.sharding import Shard, even_topology, shard_of, with_new_region, with_slots


def assigned(spark, topology, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), topology).alias("shard")).collect()}


def test_rows_follow_the_weights(spark):
    topology = [Shard(0, 0, 0, 1.0), Shard(0, 1, 1, 3.0), Shard(1, 2, 2, 4.0), Shard(1, 2, 3, 0.0)]
    counts = Counter(assigned(spark, topology).values())
    assert set(counts) == {0, 1, 2}
    assert all(abs(counts[s] / 20_000 - share) < 0.02 for s, share in ((0, 1 / 8), (1, 3 / 8), (2, 1 / 2)))


def test_a_new_region_only_takes_rows(spark):
    before, after = assigned(spark, even_topology(16)), assigned(spark, with_new_region(even_topology(16)))
    moved = [i for i in before if before[i] != after[i]]
    assert moved and all(after[i] == 16 for i in moved)


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    topology = even_topology(8)
    heavier = [s._replace(weight=2.0) if s.shard == 1 else s for s in topology]
    before, after = assigned(spark, topology), assigned(spark, heavier)
    assert all(after[i] in (0, 1, 2, 3) for i in before if before[i] != after[i])  # the region of shard 1


def test_slots_have_no_gaps_with_repeated_and_null_rows(spark):
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, i % 3) for i in range(400)], "doc_id long, shard int")
    slots = with_slots(rows, ["doc_id"], rows_per_run=30).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r.slots == list(range(len(r.slots))) for r in slots) and sum(len(r.slots) for r in slots) == 400
