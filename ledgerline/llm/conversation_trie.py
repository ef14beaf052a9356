"""What conversations have in common: the tree of their shared beginnings.

Every distinct sequence of first turns is a node; the conversations that start
with it are its members. The tree tells how often a beginning is reused, how
many ways it goes on, and how many words need not be read again if the reading
of shared beginnings is kept.

Totals over subtrees are found by centroid decomposition, so that neither a long
conversation nor a beginning with countless replies makes a long chain of steps:

1. The tree is cut into pieces: bands of depth, and within a band the subtrees
   of beginnings with few members. The few beginnings with many members form one
   more piece. Pieces are rolled up from the deepest band to the root, and each
   adds its totals to the node that it hangs on.
2. Within a piece, each part is split at its centroid, below which lies about
   half of it. The total below the centroid is added to all nodes on the path
   from there to the part's top, and what remains is split again.

A node is known by two 64-bit hashes over its turns, which come from running
values along each conversation.

Defined results: turns count in order of ``turn``, null first; of equal ones the
order is fixed but arbitrary. A null role or text counts as empty. Repeated rows
are turns of their own. Without conversations there is no tree.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored
from ledgerline.operators.running import running_aggregate, running_aggregates

#: Depth of a band; a tree takes one round of jobs for each.
BAND = 20_000
#: Conversations that a small subtree may have at least; with many it is the root of their number.
FEW_MEMBERS = 200
#: Nodes with many members are broadcast up to this number.
BROADCAST_NODES = 100_000
#: Characters of joined conversation ids that are hashed as one row.
LINE_CHARS = 50_000

NODE = ["depth", "a", "b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: its depth, its words, and two hashes of the sequence up to it and up to the one before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    narrow = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turn", F.lit(-(1 << 63))).cast("long").alias("turn"),
        F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), text, role).alias("second"), words.cast("long").alias("words"))
    numbered = running_aggregate(narrow, ["conv_id"], ["turn", "first", "second"], out="depth")
    numbered = stored(turns.sparkSession, numbered.select(
        "conv_id", "depth", "words", F.xxhash64("depth", "first").alias("first"), F.xxhash64("second", "depth").alias("second")), "turns")
    hashed = running_aggregates(numbered, ["conv_id"], ["depth"], {"a": ("xor", "first"), "b": ("xor", "second")})
    return hashed.select("conv_id", *NODE, "words", F.col("a").bitwiseXOR(F.col("first")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("second")).alias("parent_b"))


def _subtree_totals(depth: np.ndarray, parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each column of ``values`` over every node's subtree.

    Nodes are sorted by ``depth``; ``parent`` is a node's parent, or -1.
    """
    parent, totals = parent.copy(), np.zeros_like(values)
    open_nodes = np.arange(len(parent))
    while len(open_nodes):
        edges = np.flatnonzero(np.diff(depth[open_nodes])) + 1
        levels = np.split(open_nodes, edges)
        size, top = np.zeros(len(parent), np.int64), np.arange(len(parent))
        size[open_nodes] = 1
        for nodes in reversed(levels):
            nodes = nodes[parent[nodes] >= 0]
            np.add.at(size, parent[nodes], size[nodes])
        for nodes in levels:
            nodes = nodes[parent[nodes] >= 0]
            top[nodes] = top[parent[nodes]]
        # Half of a part or more lies only below the nodes between its centroid and its top.
        path = open_nodes[2 * size[open_nodes] >= size[top[open_nodes]]]
        path = path[np.lexsort((-size[path], top[path]))]
        last = np.append(top[path[1:]] != top[path[:-1]], True)
        is_centroid = np.zeros(len(parent), bool)
        is_centroid[path[last]] = True
        below = is_centroid.copy()
        for nodes in levels:
            nodes = nodes[parent[nodes] >= 0]
            below[nodes] |= below[parent[nodes]]
        part_totals = np.zeros_like(values)
        under = open_nodes[below[open_nodes]]
        np.add.at(part_totals, top[under], values[under])
        totals[path] += part_totals[top[path]]
        cut = open_nodes[parent[open_nodes] >= 0]
        parent[cut[is_centroid[parent[cut]]]] = -1
        open_nodes = open_nodes[~is_centroid[open_nodes]]
    return totals


def _whole_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only where the piece changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        piece = batch.column("piece").to_numpy()
        if held and held[-1].column("piece")[-1].as_py() != piece[0]:
            yield pa.Table.from_batches(held)
            held = []
        others = np.flatnonzero(piece != piece[-1])
        border = int(others[-1]) + 1 if len(others) else 0
        if border:
            yield pa.Table.from_batches([*held, batch.slice(0, border)])
            held = []
        held.append(batch.slice(border))
    if held:
        yield pa.Table.from_batches(held)


def _roll_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the nodes of whole pieces, and the parent's ``conv_id`` where it is in the piece."""
    for table in _whole_pieces(batches):
        columns = {name: table.column(name).to_numpy() for name in table.column_names}
        order = np.argsort(columns["depth"], kind="stable")
        columns = {name: values[order] for name, values in columns.items()}
        piece, depth, a, b = (columns[name].tolist() for name in ("piece", *NODE))
        place = {node: i for i, node in enumerate(zip(piece, depth, a, b))}
        parents = zip(piece, depth, columns["parent_a"].tolist(), columns["parent_b"].tolist())
        parent = np.array([place.get((p, d - 1, x, y), -1) for p, d, x, y in parents], np.int64)
        inner = parent >= 0
        children = columns["n_children"] + np.bincount(parent[inner], minlength=len(parent))
        own = np.stack([columns["n_leaves"] + (children == 0), columns["saved_tokens"]], axis=1)
        totals = _subtree_totals(columns["depth"], parent, own)
        conv_id = columns["conv_id"]
        parent_conv_id = pa.array(np.where(inner, conv_id[parent], 0), mask=~inner)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(columns[name]) for name in (*NODE, "parent_a", "parent_b", "conv_id", "n_convs")), parent_conv_id, pa.array(children), pa.array(totals[:, 0]), pa.array(totals[:, 1])],
            names=[*NODE, "parent_a", "parent_b", "conv_id", "n_convs", "parent_conv_id", *TOTALS])


_ROLLED = ", ".join(f"{name} long" for name in (*NODE, "parent_a", "parent_b", "conv_id", "n_convs", "parent_conv_id", *TOTALS))


def _hanging(rolled: DataFrame) -> DataFrame:
    """What the tops of rolled pieces add to the nodes that they hang on."""
    tops = rolled.where("parent_conv_id IS NULL AND depth > 0")
    return tops.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _rolled(nodes: DataFrame, hanging: DataFrame | None) -> DataFrame:
    """Roll up the given nodes, whose ``piece`` says what belongs together."""
    if hanging is None:
        nodes = nodes.withColumns({"n_children": F.lit(0), "n_leaves": F.lit(0)}).withColumn("saved_tokens", F.col("saved"))
    else:
        nodes = nodes.join(hanging, NODE, "left").withColumns({
            "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.coalesce("n_leaves", F.lit(0)),
            "saved_tokens": F.col("saved") + F.coalesce("saved_tokens", F.lit(0))})
    nodes = nodes.select("piece", *NODE, "parent_a", "parent_b", "conv_id", "n_convs", *(F.col(c).cast("long").alias(c) for c in TOTALS))
    rolled = nodes.repartition("piece").sortWithinPartitions("piece", "depth").mapInArrow(_roll_up, _ROLLED)
    return stored(nodes.sparkSession, rolled, "subtrees")


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of consecutive ids of each node, from rows sorted by node and id."""
    node, ids, length, lines = None, [], 0, []
    for batch in batches:
        for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node or length > LINE_CHARS:
                if ids:
                    lines.append((*node, ids[0], ",".join(map(str, ids))))
                node, ids, length = key, [], 0
            ids.append(conv_id)
            length += len(str(conv_id)) + 1
        if len(lines) > 1000:
            yield _lines(lines, ["first_id", "ids"])
            lines = []
    if ids:
        lines.append((*node, ids[0], ",".join(map(str, ids))))
    if lines:
        yield _lines(lines, ["first_id", "ids"])


def _lines(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[*NODE, *names])


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lines, from rows sorted by node and first id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield _lines(done, ["ends_sha256"])
    if node:
        yield _lines([(*node, digest.hexdigest())], ["ends_sha256"])


def _ends(members: DataFrame, root: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node.

    A node where countless conversations end is cut into lines of ids first.
    """
    last = members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    ends = root.select("conv_id").join(last, "conv_id", "left").select(*(F.coalesce(f"last.{c}", F.lit(0)).cast("long").alias(c) for c in NODE), "conv_id")
    lines = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _join_ids, ", ".join(f"{c} long" for c in NODE) + ", first_id long, ids string")
    return lines.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").mapInArrow(_hash_lines, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of shared beginnings, the root included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` names all
    ``conv_id`` if some have no turns. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (ends
    of branches in the subtree), ``saved_tokens`` (words of the subtree that
    members after the first share) and ``ends_sha256`` (over the ids of the
    conversations that end there).
    """
    spark = turns.sparkSession
    members = stored(spark, _prefixes(turns), "members")
    all_ids = members if conversations is None else conversations
    root = stored(spark, all_ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "roots")
    n_convs, deepest = root.count(), members.agg(F.max("depth")).first()[0] or 0

    nodes = members.groupBy(*NODE, "parent_a", "parent_b", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    zero = F.lit(0).cast("long")
    top = root.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in (*NODE, "parent_a", "parent_b", "words")), "conv_id", "n_convs")
    few = max(FEW_MEMBERS, math.isqrt(n_convs))
    nodes = nodes.unionByName(top).withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "large": (F.col("n_convs") > few) | (F.col("depth") == 0)})
    nodes = stored(spark, nodes, "nodes")
    large = nodes.where("large")

    # A small subtree is named after its top: the first node of a band, on any member's way, that has few members.
    known = large.select(*NODE)
    is_small = members.join(F.broadcast(known) if known.count() <= BROADCAST_NODES else known, NODE, "left_anti")
    band = F.floor(F.col("depth") / BAND).alias("band")
    pieces = is_small.groupBy("conv_id", band).agg(F.min(F.struct(*NODE)).alias("top")).select("conv_id", "band", F.xxhash64("top.depth", "top.a", "top.b").alias("piece"))
    small = stored(spark, nodes.where("NOT large").withColumn("band", band).join(pieces, ["conv_id", "band"]), "pieces")

    done, hanging = [], None
    for number in range(deepest // BAND, -1, -1):
        for part in (small.where(F.col("band") == number), large.where(band == number).withColumn("piece", zero)):
            rolled = _rolled(part, hanging)
            done.append(rolled)
            new = _hanging(rolled)
            hanging = new if hanging is None else hanging.unionByName(new)
            hanging = hanging.groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in TOTALS))
            hanging = stored(spark, hanging.where(F.col("depth") < (number + 1) * BAND), "hanging")
    rolled = done[0]
    for part in done[1:]:
        rolled = rolled.unionByName(part)

    inner, tops = rolled.where("parent_conv_id IS NOT NULL OR depth = 0"), rolled.where("parent_conv_id IS NULL AND depth > 0").drop("parent_conv_id")
    above = nodes.where(F.col("large") | (F.col("depth") % BAND == BAND - 1)).select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    above = F.broadcast(above) if above.count() <= BROADCAST_NODES else above
    whole = inner.unionByName(tops.join(above, ["depth", "parent_a", "parent_b"]))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return whole.join(_ends(members, root), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
