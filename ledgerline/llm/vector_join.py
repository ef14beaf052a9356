"""Near-duplicate vectors: an exact range join in metric space.

On the unit sphere, cosine similarity is a distance. Some vectors of each label
serve as its pivots and every vector lives in the cell of its nearest pivot. A
vector within range of one in another cell lies within range of the border
between the two cells; only such vectors are copied there, and then each cell is
joined on its own. A label with few vectors is one cell. A cell with many vectors
is cut into blocks that are compared pairwise by different tasks. Equal vectors
are joined as one.

A cell reports sums and one link per vector to its local cluster, never all
pairs, so the output grows with the vectors and not with their neighbours.

Defined results: only vectors with equal, non-null labels are compared. A null,
empty or zero vector, or one with a null, NaN or infinite component, links with
nothing. Vectors of different lengths don't link. Repeated rows count as vectors
of their own.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.frames import map_rows, stored, with_columns

MIN_COSINE = 0.98
#: One pivot for so many vectors, up to the largest number that is sent to every task.
VECTORS_PER_PIVOT = 2_000
MAX_PIVOTS = 1_000
#: Vectors of a cell that one task compares with as many others.
BLOCK = 4_000


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _place(batches, pivots: Broadcast, radius: float):
    """The ``home`` cell of each vector and its ``cells``: home and the lower-numbered ones with vectors that may be in range."""
    # From a border, the plane halfway between two pivots, a vector is as far as the difference
    # of its cosines to both pivots over their distance. A vector in range lies no farther.
    reach = {label: radius * np.sqrt(np.maximum(0.0, 2.0 - 2.0 * own @ own.T)) for label, own in pivots.value.items()}
    for batch in batches:
        labels, home = batch.column("label"), np.zeros(len(batch), np.int32)
        row = np.flatnonzero(pc.invert(pc.is_in(labels, pa.array([*reach], pa.string()))))
        found = [(row, np.zeros(len(row), np.int32))]  # a label without pivots is one cell
        for label in reach:
            rows = np.flatnonzero(pc.equal(labels, label))
            if len(rows):
                cosine = _unit(batch.column("embedding").take(pa.array(rows))) @ pivots.value[label].T
                home[rows] = cosine.argmax(axis=1)
                near = reach[label][home[rows]]
                near += cosine
                near = near >= cosine.max(axis=1, keepdims=True) - 1e-8
                near &= np.arange(cosine.shape[1]) <= home[rows, None]
                row, cell = np.nonzero(near)
                found.append((rows[row], cell.astype(np.int32)))
        row, cell = map(np.concatenate, zip(*found, strict=True))
        ends = np.cumsum(np.bincount(row, minlength=len(batch)), dtype=np.int32)
        cells = pa.ListArray.from_arrays(np.append(np.int32(0), ends), cell[np.argsort(row, kind="stable")])
        yield with_columns(batch, ["key", "label"], {"home": pa.array(home), "cells": cells})


def _compare(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links between a block of vectors at home in a cell and another block of the cell, or itself."""
    table = table.combine_chunks()
    left = table.filter(table.column("is_left"))
    right = table.filter(table.column("is_right"))
    sizes = np.zeros(0, np.int64)
    ids, linked, root = np.zeros(0, np.int64), sizes, sizes
    if len(left) and len(right):
        key = [side.column("key").to_numpy() for side in (left, right)]
        node = [side.column("vec_id").to_numpy() for side in (left, right)]
        copies = [side.column("copies").to_numpy() for side in (left, right)]
        close = _unit(left.column("embedding").combine_chunks()) @ _unit(right.column("embedding").combine_chunks()).T >= min_cosine
        # Vectors on both sides meet twice; the one with the smaller key counts the link.
        close &= ~right.column("is_left").to_numpy()[None, :] | (key[0][:, None] < key[1][None, :])
        a, b = np.nonzero(close)
        if len(a):
            linked = np.concatenate([np.bincount(a, copies[1][b], len(left)), np.bincount(b, copies[0][a], len(right))]).astype(np.int64)
            ids = np.concatenate(node)
            root, before = ids.copy(), None
            while before is None or (before != root).any():  # the smallest id spreads over each cluster
                before = root.copy()
                low = np.minimum(root[a], root[len(left) + b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, len(left) + b, low)
            ids, linked, root = ids[linked > 0], linked[linked > 0], root[linked > 0]
    return pa.table({"vec_id": ids, "n_links": linked, "root": root})


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` has an integer ``vec_id``, an array ``embedding`` and a ``label``;
    other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label",
                           F.when(usable, F.xxhash64("label", "embedding")).alias("key"))
    distinct = stored(spark, keyed.where("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count("*").alias("copies")), "vectors")
    distinct = distinct.select("key", "vec_id", "embedding", F.concat_ws("/", F.col("label").cast("string"), F.size("embedding")).alias("label"), "copies")  # only equal lengths meet

    n_pivots = min(MAX_PIVOTS, distinct.count() // VECTORS_PER_PIVOT + 1)
    chosen = distinct.orderBy(F.xxhash64("key")).limit(n_pivots).select("label", "embedding").toArrow()
    of_label = {label: chosen.filter(pc.equal(chosen.column("label"), label)) for label in chosen.column("label").unique().to_pylist()}
    pivots = spark.sparkContext.broadcast({label: _unit(own.column("embedding").combine_chunks()) for label, own in of_label.items() if len(own) > 1})
    radius = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    placed = stored(spark, map_rows(distinct, partial(_place, pivots=pivots, radius=radius), {
        "home": T.IntegerType(), "cells": T.ArrayType(T.IntegerType())}, keep=["key", "label"]), "cells")

    in_cells = placed.withColumn("cell", F.explode("cells"))
    blocks = in_cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sized = in_cells.join(blocks, ["label", "cell"]).select(
        "key", "label", "cell", "blocks", F.expr("cell = home").alias("at_home"), F.expr("int(pmod(xxhash64(key, 'block'), blocks))").alias("own"))
    # Each block meets itself and the earlier blocks; copies from other cells meet every block at home.
    right = sized.select("key", "label", "cell", F.expr("explode(sequence(0, if(at_home, own, blocks - 1)))").alias("left_block"),
                         F.col("own").alias("right_block"), "at_home").withColumn("is_left", F.expr("at_home AND left_block = right_block"))
    left = sized.where("at_home").select("key", "label", "cell", F.col("own").alias("left_block"), F.expr("explode(sequence(0, blocks - 1))").alias("right_block"))
    sides = right.drop("at_home").withColumn("is_right", F.lit(True)).unionByName(
        left.where("left_block <> right_block").withColumns({"is_left": F.lit(True), "is_right": F.lit(False)}))
    members = sides.join(distinct.select("key", "vec_id", "embedding", "copies"), "key")

    def compare(block: pa.Table) -> pa.Table:
        return _compare(block, min_cosine)

    found = members.groupBy("label", "cell", "left_block", "right_block").applyInArrow(
        compare, "vec_id long, n_links long, root long")
    found = stored(spark, found, "links")

    component = connected_components(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    summed = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    of_key = distinct.select("key", "vec_id", "copies").join(summed, "vec_id", "left").join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    result = keyed.select("vec_id", "key").join(of_key, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's number of links and the group of near duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
