"""Near-duplicate texts and vectors against brute force."""

import itertools
import random

import numpy as np
import pytest

from ledgerline.llm import components, similar_texts, vector_join
from ledgerline.llm.components import connected_components, edges_to_smallest
from ledgerline.llm.similar_texts import one_of_each, similar_documents
from ledgerline.llm.vector_join import near_duplicates


def smallest_reachable(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert found == expected


def test_stars_and_links_added_to_them_take_one_round(spark, monkeypatch):
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda *args: written.append(args) or stored(*args))
    star = edges_to_smallest(spark, spark.createDataFrame([(50, i) for i in range(60)], "a long, b long"))
    assert sorted(map(tuple, star.collect())) == [(i, 0) for i in range(1, 60)]
    assert len(written) == 1
    more = edges_to_smallest(spark, star.union(spark.createDataFrame([(0, 70), (80, 81), (3, 3)], "a long, b long")))
    assert sorted(map(tuple, more.collect())) == [(i, 0) for i in (*range(1, 60), 70)] + [(81, 80)]
    assert len(written) == 2


def test_texts_link_as_in_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    common = " ".join(rng.choice(words) for _ in range(30))  # a passage that many texts share
    texts = [None, "", "  \n ", "one two", "ONE two", "one two three", "a b c d e", "a b c d e"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (" " + common if rng.random() < 0.4 else ""))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: shingles(text) for i, text in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = smallest_reachable(sets, links)
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(texts) - 10


def test_long_texts_near_the_limit_link_as_in_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for size in (510, 530, 900):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for edits in (0, *range(8, 24, 3)):
            copy = base[rng.randrange(12) :]
            for at in rng.sample(range(len(copy)), edits * size // 500):
                copy[at] = f"e{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(sets, links)


def test_shingles_of_long_texts_with_little_in_common_are_not_compared(spark, monkeypatch):
    x, y, z = (" ".join(f"{part}{i}" for i in range(600)) for part in "xyz")
    texts = [(1, f"{x} {y}"), (2, f"{y} {z}"), (3, f"{z} {x}"), (4, f"{x} {y} end")]
    compared, verified = set(), similar_texts._verified

    def recorded(documents, pairs):
        compared.update(map(tuple, pairs.collect()))
        return verified(documents, pairs)

    monkeypatch.setattr(similar_texts, "_verified", recorded)
    found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 1}
    assert compared == {(1, 4)}


def test_one_text_of_each_group_stays_with_all_its_columns(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(2, text, 5, "x"), (1, text, 6, None), (3, "something else", None, "y"), (None, "no id", 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, component_id string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert one_of_each(docs.where("false")).count() == 0


@pytest.mark.parametrize(("per_pivot", "block"), [(2000, 4000), (12, 4000), (12, 5), (2000, 9)])
def test_vectors_link_as_in_brute_force(spark, monkeypatch, per_pivot, block):
    monkeypatch.setattr(vector_join, "VECTORS_PER_PIVOT", per_pivot)
    monkeypatch.setattr(vector_join, "BLOCK", block)
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2):
        for centre in rng.normal(size=(8, 6)):
            rows += [((centre + rng.normal(size=6) * 0.12) * rng.uniform(0.1, 9), label) for _ in range(12)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    n = len(rows)
    rows += [(n, rows[0][1], 1), (n + 1, rows[0][1], None), (n + 2, None, 1), (n + 3, [0.0] * 6, 1), (n + 4, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
             (n + 5, [float("nan")] * 6, 1), (n + 6, [], 1), (n + 7, [1.0, 2.0], 1), (n + 8, [float("inf")] * 6, 2)]
    usable = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows[: n + 1]}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98]
    component = smallest_reachable([r[0] for r in rows], links)
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (sum(i in link for link in links), component[i]) for i, _, _ in rows}
    assert links and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_vectors_near_many_pivots_are_stored_once_and_compared_within_their_label(spark, monkeypatch):
    frames, stored = {}, vector_join.stored
    monkeypatch.setattr(vector_join, "stored", lambda spark, df, job: frames.setdefault(job, stored(spark, df, job)))
    monkeypatch.setattr(vector_join, "VECTORS_PER_PIVOT", 20)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=32).tolist(), i % 40) for i in range(400)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("kept AND n_links = 0").count() == 400
    cells = frames["cells"]
    assert cells.count() == 400 and "embedding" not in cells.columns
    assert cells.selectExpr("sum(size(cells))").first()[0] < 2 * 400


def test_no_usable_vectors(spark):
    rows = [(1, None, 1), (2, [], 1), (None, [1.0], None), (2, [0.0], 2)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in found) == [("1", 0, "1"), ("2", 0, "2"), ("2", 0, "2"), ("None", 0, "None")]


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (5, one + " more"), (None, one), (None, two), (None, two), (7, three), (7, three), (8, None), (9, "")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r.doc_id for r in kept))) == ["1", "7", "8", "9", "None"]


def test_texts_are_paired_once_however_many_shingles_they_share(spark, monkeypatch):
    rows = [(shingle, doc, doc, 2000, shingle, doc, [0] * similar_texts.PARITY_WORDS)
            for shingle in range(60) for doc in (1, 2, 3) if doc < 3 or shingle % 7]
    apart = spark.createDataFrame(rows, "shingle long, prefix_group long, doc_id long, n long, place int, component long, bits array<long>")
    apart = similar_texts._with_earlier(apart)
    monkeypatch.setattr(type(apart), "distinct", lambda frame: frame)
    pairs = sorted(map(tuple, similar_texts._pairs(apart, apart).collect()))
    assert pairs == [(1, 2), (1, 2), (1, 3), (1, 3), (2, 3), (2, 3)]  # from either side
