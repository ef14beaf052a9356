"""The tree of shared beginnings against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import conversation_trie
from ledgerline.llm.conversation_trie import prefix_tree

COLUMNS = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256".split(", ")


def _brute(turns, all_ids):
    talks = {c: [] for c in all_ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += len(node) > 0
    for node, found in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * words
    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(talks[c]) == len(node))
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _talks(seed=1, n=160):
    """Made-up chats that share beginnings, some of them copies, one much longer than the others."""
    rng = random.Random(seed)
    turns = []
    for conv_id in range(n):
        length = 90 if conv_id == 11 else rng.randrange(1, 8)
        for turn in range(length):
            text = rng.choice(["hello there", "hello there", "what  is it", None, ""]) if turn < 4 else f"answer {rng.randrange(3)}"
            turns.append((conv_id * 7, turn, rng.choice(["user", "user", None]), "one first turn" if turn == 0 and conv_id % 3 else text))
    turns += [(10_001, None, "user", "one first turn"), (10_001, 3, "user", "more"), (10_001, 3, "user", "more"), (10_002, 5, None, None)]
    return turns


@pytest.mark.parametrize("limits", [{}, {"FEW_MEMBERS": 3, "BAND": 4, "LINE_CHARS": 10}, {"FEW_MEMBERS": 20, "BAND": 1000, "BROADCAST_NODES": 0}])
def test_tree_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(conversation_trie, name, value)
    turns = _talks()
    ids = sorted({t[0] for t in turns} | {77_777, 3})
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    found = prefix_tree(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == _brute(turns, ids)


def test_no_conversations_give_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_subtree_totals_of_any_shape():
    rng = np.random.default_rng(5)
    for n, reach in [(1, 1), (2, 1), (300, 1), (300, 300), (500, 5), (500, 60)]:
        parent = np.array([-1 if i == 0 or rng.random() < 0.01 else max(0, i - 1 - int(rng.integers(reach))) for i in range(n)])
        depth = np.zeros(n, np.int64)
        for i in range(n):
            depth[i] = 0 if parent[i] < 0 else depth[parent[i]] + 1
        order = np.argsort(depth, kind="stable")
        place = np.argsort(order)
        parent = np.where(parent[order] < 0, -1, place[parent[order]])
        values = rng.integers(0, 9, (n, 2))
        wanted = values.copy()
        for i in range(n - 1, -1, -1):
            if parent[i] >= 0:
                wanted[parent[i]] += wanted[i]
        assert (conversation_trie._subtree_totals(depth[order], parent, values) == wanted).all()
