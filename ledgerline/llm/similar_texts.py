"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join is exact and never compares all pairs:

1. Shingles are put in one order for the whole corpus, common ones last. Linked
   documents must then share a shingle in the first quarter of each, the prefix.
2. Documents with the same prefix and size form one group, and only groups are
   matched. Sizes, the places of the shared shingle and a small bitmap of each
   set rule out most pairs.
3. Of the groups that share a shingle, each is first verified against one leader,
   so that thousands of near copies hang together after a linear number of
   comparisons, and then against some more. Only members that are still apart are
   expanded into pairs and verified. A shingle is done with as soon as its leaders
   leave no pair untried. Two documents that share many shingles are paired at the
   first of them and at few others.

Defined results: a document without words has no shingles and no links; one with
fewer than five words has its whole word sequence as its only shingle. Equal
sets are one class and link without a comparison. Repeated rows with one doc_id
are one document. Rows with a null doc_id take part, and get a null component
only if no other document is like them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import edges_to_smallest
from ledgerline.llm.frames import free_name, map_rows, stored
from ledgerline.llm.words import SPACE_SEPARATED, hash_runs, hash_words, mix, text_blocks

SHINGLE_WORDS = 5
#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Times that documents still apart are compared with further leaders before all pairs are formed.
MORE_LEADERS = 2
#: Further leaders of a run each time.
LEADERS = 8
#: Shingles before a shared one that are searched for an earlier shared one.
EARLIER = 4
#: Size of the table that tells common shingles from rare ones, at any corpus size.
FREQUENCY_BUCKETS = 1 << 20
#: Bits of the map of documents whose shingles are needed again.
ID_BITS = 1 << 25
BITMAP_BITS = 32_768
#: 64-bit words of the bitmap that tells how far two sets are apart at least.
PARITY_WORDS = 8
#: The same for sets with more shingles than that bitmap has bits.
WIDE_PARITY_WORDS = 64


def _shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles in order of text and hash, the text of each, and the set sizes."""
    n_texts = len(offsets) - 1
    hashes, text = hash_runs(hash_words(data, offsets, SPACE_SEPARATED), SHINGLE_WORDS, n_texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, text, np.bincount(text, minlength=n_texts)


def _set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    keys = np.zeros(len(sizes), np.uint64)
    filled = sizes > 0
    if filled.any():
        keys[filled] = np.add.reduceat(mix(hashes + np.uint64(1)), (np.cumsum(sizes) - sizes)[filled])
    return mix(keys + sizes.astype(np.uint64)).view(np.int64)


def _parity_bits(hashes: np.ndarray, text: np.ndarray, wanted: np.ndarray, width: int) -> pa.ListArray:
    """A bitmap of ``width`` words per wanted set, in which every shingle flips one bit; none for the others.

    Two bitmaps differ in at most as many bits as their sets differ in shingles.
    """
    starts = np.concatenate([[0], np.cumsum(wanted * width)])
    hashes, text = hashes[wanted[text]], text[wanted[text]]
    at = (hashes >> np.uint64(40)) % np.uint64(width * 64)
    words = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(words, starts[text] + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(words.view(np.int64)))


def _count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that different sets of a block share, by bucket."""
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for _, data, offsets in text_blocks(batches):
        hashes, text, sizes = _shingle_sets(data, offsets)
        first = np.zeros(len(sizes), bool)
        first[np.unique(_set_keys(hashes, sizes), return_index=True)[1]] = True
        hashes = np.sort(hashes[first[text]])
        edges = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])) if len(hashes) else np.zeros(1, np.int64)
        times = np.diff(edges)
        repeated = times > 1
        counts += np.bincount((hashes[edges[:-1][repeated]] % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), times[repeated], FREQUENCY_BUCKETS).astype(np.int64)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["bucket", "n"])


def _frequency_levels(documents: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, on a logarithmic scale."""
    repeats = map_rows(documents.select("text"), _count_repeats, {"bucket": T.IntegerType(), "n": T.LongType()}, keep=[])
    table = repeats.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # FREQUENCY_BUCKETS rows at most
    levels = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    levels[table.column("bucket").to_numpy()] = np.log2(table.column("n").to_numpy()) + 1
    return levels


def _sign(batches: Iterable[pa.RecordBatch], levels: Broadcast) -> Iterator[pa.RecordBatch]:
    """Size, set key, bitmaps, group and prefix of each document; a group's prefix once per task."""
    known: set[int] = set()
    for batch, data, offsets in text_blocks(batches):
        hashes, text, sizes = _shingle_sets(data, offsets)
        set_keys = _set_keys(hashes, sizes)
        bits = _parity_bits(hashes, text, np.ones(len(sizes), bool), PARITY_WORDS)
        wide_bits = _parity_bits(hashes, text, sizes > PARITY_WORDS * 64, WIDE_PARITY_WORDS)
        level = levels.value[(hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]
        hashes = hashes[np.argsort(text * 64 + level, kind="stable")]
        lengths = np.where(sizes == 0, 0, sizes - (PERCENT * sizes + 99) // 100 + 1)
        in_prefix = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[text] < lengths[text]
        groups = _set_keys(hashes[in_prefix], lengths) ^ mix(sizes.astype(np.uint64)).view(np.int64)
        new = np.array([size > 0 and not (group in known or known.add(group)) for group, size in zip(groups.tolist(), sizes)], bool)
        lengths_out = np.where(new, lengths, 0)
        prefixes = hashes[in_prefix][np.repeat(new, lengths)].view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths_out)]).astype(np.int32)), pa.array(prefixes))
        empty = sizes == 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(set_keys, mask=empty), bits, wide_bits, pa.array(groups, mask=empty), lists],
            names=["doc_id", "n_shingles", "set_key", "bits", "wide_bits", "prefix_group", "prefix"])


def _all_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        hashes, _, sizes = _shingle_sets(data, offsets)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column(0), lists], names=["doc_id", "shingles"])


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents named in ``ids``, and perhaps of a few more.

    Which documents are meant travels as a bitmap of fixed size, so that the
    texts of all others stay where they are.
    """
    bit = F.pmod(F.col("doc_id"), F.lit(ID_BITS))
    part, place = F.floor(bit / BITMAP_BITS).alias("part"), bit % BITMAP_BITS
    wanted = ids.groupBy(part).agg(F.bitmap_construct_agg(place.cast("long")).alias("wanted"))  # ID_BITS / BITMAP_BITS rows at most
    byte = F.conv(F.hex(F.substring("wanted", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    named = documents.withColumn("part", part).join(F.broadcast(wanted), "part").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return map_rows(named.select(F.col("doc_id").cast("long"), "text"), _all_sets, {"doc_id": T.LongType(), "shingles": T.ArrayType(T.LongType())}, keep=[])


def _verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough; only their documents are read again."""
    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id")))
    sets = stored(pairs.sparkSession, _sets_of(documents, named), "sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        common * 100 >= PERCENT * (F.size("left") + F.size("right") - common)).select("a", "b")


def _may_link(n: str, place: str, other_n: str, other_place: str) -> F.Column:
    """Whether sets of these sizes can be similar if their first common shingle has these places."""
    n, place, other_n, other_place = map(F.col, (n, place, other_n, other_place))
    most = F.least(n - place, other_n - other_place)
    return (100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n)) & (most * (100 + PERCENT) >= PERCENT * (n + other_n))


def _may_be_close(n: str, bits: str, other_n: str, other_bits: str) -> F.Column:
    """Whether sets with these sizes and bitmaps can be similar."""
    differing = sum((F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return _few_differ(F.col(n) + F.col(other_n), differing)


def _few_differ(both: F.Column, differing: F.Column) -> F.Column:
    """Whether sets of ``both`` shingles together can be similar if at least ``differing`` are in one only."""
    return (both - differing) * (100 + PERCENT) >= 2 * PERCENT * both


def _still_close(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct pairs that the wide bitmaps of large sets don't rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide_bits").alias(f"bits_{side}")), side)
    words = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(words, F.lit(0), lambda total, n: total + n)
    one_is_small = F.size("bits_a") != F.size("bits_b")
    return pairs.where(one_is_small | _few_differ(F.col("n_a") + F.col("n_b"), differing)).select("a", "b").distinct()


def _apart(runs: DataFrame, component: DataFrame, leaders: int) -> DataFrame:
    """The members of those shingles' runs that don't all hang together yet.

    Runs in which the ``leaders`` tried so far were all members but one are done:
    every pair in them has been tried.
    """
    placed = runs.join(component.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where(
        (F.col("low") != F.col("high")) & (F.col("members") > leaders + 1))
    return placed.join(mixed.select("shingle"), "shingle", "left_semi").select("shingle", "prefix_group", "doc_id", "n", "place", "component")


def _with_earlier(apart: DataFrame) -> DataFrame:
    """Add the runs that each member is in just before this one."""
    own = Window.partitionBy("doc_id", "prefix_group").orderBy("place", "shingle")
    return apart.withColumn("earlier", F.collect_list("shingle").over(own.rowsBetween(-EARLIER, -1)))


def _pairs(apart: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of a member of ``apart`` and one of ``others`` that share a run, lie apart and may be similar.

    A pair is left out where both were in one of the ``earlier`` runs too. It stays in
    the first run that they share, and that one is only done with once it was tried.
    """
    others = others.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "component", "bits", "earlier")))
    return apart.join(others, "shingle").where("component <> other_component").where(
        _may_link("n", "place", "other_n", "other_place") & _may_be_close("n", "bits", "other_n", "other_bits")).where(
        ~F.arrays_overlap("earlier", "other_earlier")).select(
        F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def _leading(apart: DataFrame, attempt: int) -> DataFrame:
    """LEADERS members of each run, different ones at each attempt."""
    run = Window.partitionBy("shingle").orderBy(F.xxhash64("doc_id", F.lit(attempt)), "doc_id")
    return apart.withColumn("rank", F.row_number().over(run)).where(F.col("rank") <= LEADERS)


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = spark.sparkContext.broadcast(_frequency_levels(documents))
    signed = stored(spark, map_rows(documents, partial(_sign, levels=levels), {
        "n_shingles": T.LongType(), "set_key": T.LongType(), "bits": T.ArrayType(T.LongType()), "wide_bits": T.ArrayType(T.LongType()), "prefix_group": T.LongType(), "prefix": T.ArrayType(T.LongType())}, ["doc_id"]), "signatures")

    # Classes of equal sets, each standing for its smallest doc_id; groups of classes with one leader.
    classes = signed.where("set_key IS NOT NULL").groupBy("set_key", "prefix_group").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits"), F.first("wide_bits").alias("wide_bits"))
    classes = stored(spark, classes.where("doc_id IS NOT NULL"), "classes")
    leaders = classes.groupBy("prefix_group").agg(
        F.min("doc_id").alias("leader"), F.first("n").alias("leader_n"), F.min_by("bits", "doc_id").alias("leader_bits"), F.count("*").alias("members"))

    postings = signed.where(F.size("prefix") > 0).select("prefix_group", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    run = Window.partitionBy("shingle").orderBy("prefix_group")
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.struct("prefix_group", "n", "place")).over(so_far)
    # Several tasks may have sent a group's prefix; the last of its rows stays, unless no other group has the shingle.
    shared = postings.withColumn("first", first).withColumn("next", F.lead("prefix_group").over(run)).where(
        "coalesce(next <> prefix_group, prefix_group <> first.prefix_group)").select(
        "shingle", "prefix_group", "n", "place", F.col("first.prefix_group").alias("first_group"), F.col("first.n").alias("first_n"), F.col("first.place").alias("first_place"))
    shared = stored(spark, shared, "shared")

    led = shared.where("prefix_group <> first_group").where(_may_link("n", "place", "first_n", "first_place")).select("first_group", "prefix_group").distinct()
    across = led.join(leaders.select(F.col("prefix_group").alias("first_group"), F.col("leader").alias("a"), F.col("leader_n").alias("n"), F.col("leader_bits").alias("bits")), "first_group").join(
        leaders.withColumnRenamed("leader", "b"), "prefix_group")
    several = leaders.where("members > 1")
    within = classes.join(several, "prefix_group").where("doc_id <> leader").withColumnsRenamed({"leader": "a", "doc_id": "b"})
    led_pairs = [pairs.where(_may_be_close("n", "bits", "leader_n", "leader_bits")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) for pairs in (across, within)]
    tried = stored(spark, _still_close(led_pairs[0].union(led_pairs[1]), classes), "pairs")

    involved = classes.join(shared.select("prefix_group").union(several.select("prefix_group")).distinct(), "prefix_group", "left_semi")
    component = edges_to_smallest(spark, stored(spark, _verified(documents, tried), "links"))

    runs = stored(spark, shared.select("shingle", "prefix_group", "n", "place").union(
        several.select(F.col("prefix_group").alias("shingle"), "prefix_group", "leader_n", F.lit(0))).join(
        involved.select("prefix_group", "doc_id"), "prefix_group"), "runs")
    for attempt in range(MORE_LEADERS + 1):
        apart = _apart(runs, component, LEADERS if attempt else 1).join(classes.select("doc_id", "bits"), "doc_id")
        apart = stored(spark, _with_earlier(apart), "apart")
        if apart.isEmpty():
            break
        rest = _pairs(apart, _leading(apart, attempt) if attempt < MORE_LEADERS else apart)
        rest = stored(spark, _still_close(rest.join(tried, ["a", "b"], "left_anti"), classes), "pairs")
        more = stored(spark, _verified(documents, rest), "links")
        if more.limit(1).count():
            tried = tried.union(rest)
            component = edges_to_smallest(spark, component.union(more))

    of_class = classes.groupBy("set_key").agg(F.min("doc_id").alias("class_id")).join(
        component.toDF("class_id", "component"), "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep one row of each group of similar documents, all columns unchanged.

    It is the one with the smallest doc_id; a null doc_id comes last.
    """
    key = free_name(documents, "row_key")
    # Hashing a row's number is one to one, and spreads the keys. Stored, so that every pass sees the same ones.
    rows = stored(documents.sparkSession, documents.withColumn(key, F.xxhash64(F.monotonically_increasing_id())), "rows")
    groups = similar_documents(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = rows.select("doc_id", key).join(groups, key).groupBy("component_id").agg(first[key].alias(key)).select(key)
    return rows.join(kept, key, "left_semi").select(*documents.columns)


def document_similarity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shingle count and the group of similar documents it belongs to."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
