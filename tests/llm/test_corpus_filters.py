"""Quality sampling, benchmark leaks, personal data and the stages that use them."""

import random
import re
import time

import corpus_pipeline
from ledgerline.llm import benchmark_leaks, personal_data, quality
from pyspark.sql import functions as F


def prose(rng, n, vocabulary=tuple(f"word{i}" for i in range(200))):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def test_quality_keeps_good_documents_and_drops_bad_ones(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(1200):
        bad = i % 5 == 0
        text = prose(rng, 80)
        docs.append((i, text.replace("word1 ", "awful ").replace("word2 ", "dreadful ") + " awful dreadful" if bad else text, "x"))
        if i % 2:
            labels.append((i, 1, int(bad)))
    docs += [(5000, None, "null"), (5001, "", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, log_weight string")
    kept = quality.good_documents(spark, frame, spark.createDataFrame([*labels, (None, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int"))
    assert kept.columns == frame.columns
    ids = {r.doc_id for r in kept.collect()}
    good, bad = {i for i in range(1200) if i % 5}, {i for i in range(0, 1200, 5)}
    assert len(ids & good) > 0.97 * len(good) and len(ids & bad) < 0.1 * len(bad) and {5000, 5001} <= ids


def test_quality_keeps_clean_texts_of_any_length(spark):
    rng = random.Random(3)
    rare = [f"rare{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(rare) if rng.random() < 0.05 else prose(rng, 1) for _ in range(80)) for _ in range(2400)]
    docs = [(i, text + " awful dreadful" * 3 if i % 4 == 0 else text) for i, text in enumerate(texts)]
    clean = [text for i, text in enumerate(texts) if i % 4]
    docs += [(10_000 + i, " ".join(rng.sample(clean, 400))) for i in range(20)]
    docs += [(20_000 + i, " ".join(rng.sample(clean, 400)) + " awful dreadful" * 3) for i in range(20)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(2400)]
    kept = quality.good_documents(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & set(range(10_000, 10_020))) >= 19 and not ids & set(range(20_000, 20_020))


def test_quality_tells_phrases_of_ordinary_words(spark):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(2400):
        words = prose(rng, 80).split()
        # Bad and good texts hold the same words; only their order differs.
        phrase = ["word1", "word2", "word3", "word4", "word5", "word6"]
        words[40:40] = phrase[::-1] if i % 4 == 0 else phrase
        docs.append((i, " ".join(words)))
        labels.append((i, 1, int(i % 4 == 0)))
    kept = quality.good_documents(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    bad = set(range(0, 2400, 4))
    assert len(ids & bad) < 0.1 * len(bad) and len(ids - bad) > 0.97 * 1800


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.good_documents(spark, docs, labels).count() == 3
    assert quality.good_documents(spark, docs.where("false"), labels).count() == 0


def test_kth_largest_is_exact(spark):
    rng = random.Random(5)
    values = [rng.choice([rng.random() * 1e6, rng.random(), 3.0]) for _ in range(3000)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert [quality.kth_largest(frame, "x", k) for k in (1, 700, 3000)] == [sorted(values, reverse=True)[k - 1] for k in (1, 700, 3000)]


def test_leaked_items_are_found_with_edits_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randrange(12, 70))) for i in range(40)] + [(90, None), (91, "too short"), (92, "")]
    docs, leaks = [], set()
    for i in range(400):
        text = prose(rng, 150)
        if i % 2:
            item, words = rng.choice(items[:40])[0], None
            words = items[item][1].upper().split()
            for _ in range(int(rng.choice([0, 0.08, 0.15]) * len(words))):
                words[rng.randrange(len(words))] = "changed,"
            text = f"{text[:300]} {' '.join(words)}. {text[300:]}"
            leaks.add((i, item))
        docs.append((i, text))
    docs += [(900, None), (901, ""), (None, items[3][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= leaks | {(None, 3)} and len(found & leaks) >= 0.9 * len(leaks)
    assert benchmark_leaks.find_leaks(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_fewest_edits_aligns_anywhere(spark):
    import numpy as np

    text = np.array([9, 9, 1, 2, 8, 4, 5, 9], np.uint64)
    assert benchmark_leaks.fewest_edits(np.array([1, 2, 3, 4, 5], np.uint64), text) == (1, 7)
    assert benchmark_leaks.fewest_edits(np.array([1, 2, 4, 5], np.uint64), text) == (1, 7)


# Numbers and addresses below are made up for the test.
PERSONAL = [
    ("write to a.b@mail.example.com, or c@d.org", ["email:9:29", "email:34:41"]),
    ("from 10.0.0.255 and 10.0.0.256", ["ip:5:15"]),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", ["card:5:24"]),
    ("é call +1 (504) 555-2652 now", ["phone:7:24"]),
    ("nothing here, version 2.0 of 2004-05-06", []),
    ("my number is 555-123-4567, thanks", ["phone:13:25"]),
    (None, []), ("", []),
    ('{"name":"somebody","city":"somewhere","items":[1,2,3],"phone":"555-123-4567","n":4}', ["phone:63:75"]),
    ("100204,somebody,somewhere-in-the-north,2020-02-03,555-123-4567,078-05-1120,7", ["phone:50:62", "identity:63:74"]),
    ("这是一个很长的句子没有任何空格直到最后才出现一个可以拨打的号码它就在这里请记住电话555-123-4567谢谢", ["phone:41:53"]),
]


def test_personal_data_is_found_and_masked(spark):
    docs = spark.createDataFrame([(i, text, 7) for i, (text, _) in enumerate(PERSONAL)], "doc_id int, text string, n_chars int")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, ["doc_id"]).collect()}
    for i, (_, spans) in enumerate(PERSONAL):
        kept = found[i].spans.split(",") if found[i].spans else []
        assert kept == spans
    assert found[5].n_phone == 0 and found[3].n_phone == 1
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0].text == "write to <email>, or <email>" and masked[0].n_chars == len(masked[0].text)
    assert masked[5].text == "my number is <phone>, thanks" and masked[6].text is None and masked[7].text == ""


def test_all_stages_on_stored_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
        docs = after.persist()
    assert docs.count() > 500
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.where(F.size("tokens") != F.col("n_tokens")).count() == 0 and tokens.count() == docs.count()


def test_short_items_are_found_word_for_word_and_rows_judged_by_their_own_text(spark):
    items = spark.createDataFrame([(1, "Which river is longest?"), (2, None), (3, " ?! "), (4, "the capital of France")], "item_id long, text string")
    rows = [(None, "so: which RIVER is longest, he asked"), (None, "which long river is it"), (7, "clean words only"), (7, "the capital, of France"),
            (8, "which river is"), (9, None), (10, "")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, item_id int")
    found = benchmark_leaks.find_leaks(docs, items).select("doc_id", "item_id", "edits", "end_word").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, 1, 0, 5), (7, 4, 0, 4)]))
    kept = benchmark_leaks.without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {text for _, text in rows} - {rows[0][1], rows[3][1]}


def test_fixed_forms_equal_plain_patterns_and_long_runs_are_quick():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1.@-_ 2") for _ in range(rng.randrange(25)))
        wanted = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        wanted += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        assert [tuple(span) for span in personal_data.fixed_forms(text) if span.kind < 2] == sorted(wanted), text
    started = time.monotonic()
    personal_data.fixed_forms("7" * 1_000_000 + " " + "x" * 1_000_000 + "@ a@b.c")
    assert time.monotonic() - started < 5
