"""Language identification by nearest centroids.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length 1; the document frequencies count every training text. Each language
has several centroids, found by clustering a bounded sample of its own distinct
training texts, and a text takes the language of the closest one by cosine. A
text further from that centroid than nearly all of its training texts is marked
as not accepted: it may be in a language never seen.

Defined results: a null text or one without a letter has the language ``und`` and
score 0. Without any usable training text every text does. Rows with null
languages don't train. Whole texts are read, at any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns
from ledgerline.llm.words import text_blocks

#: Buckets of the hashed trigrams.
BUCKETS = 4096
#: Distinct texts of one language that its centroids are learned from, at most.
MAX_PER_LANGUAGE = 3_000
CENTROIDS_PER_LANGUAGE = 3
#: Share of training texts that lie further from their centroid than accepted ones may.
REJECTED_SHARE = 0.005
UNDETERMINED = "und"

_ASCII_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class Centroids(NamedTuple):
    """Unit centroids, the language and smallest accepted cosine of each, and the IDF weights."""

    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray
    idf: np.ndarray


def _trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has a trigram of each bucket."""
    n_texts = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n_texts, BUCKETS))
    wide = data.astype(np.uint32)
    trigrams = (((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    within = text[2:] == text[:-2]
    return np.bincount(text[:-2][within] * BUCKETS + trigrams[within], minlength=n_texts * BUCKETS).reshape(n_texts, BUCKETS)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of lower-case texts, few enough for a table with a row per text."""
    for batch in batches:
        where = batch.schema.get_field_index("text")
        for first in range(0, len(batch), 500):
            rows = batch.slice(first, 500)
            columns = [pc.utf8_lower(column) if i == where else column for i, column in enumerate(rows.columns)]
            yield from text_blocks([pa.RecordBatch.from_arrays(columns, names=rows.schema.names)])


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, the texts with such a trigram; bucket BUCKETS counts all texts."""
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch, data, offsets in _blocks(batches):
        counts[:-1] += np.count_nonzero(_trigram_counts(data, offsets), axis=0)
        counts[-1] += len(batch)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1, dtype=np.int32)), pa.array(counts)], names=["bucket", "n"])


def _idf(texts: DataFrame) -> np.ndarray:
    """The IDF weights over all texts."""
    counted = map_rows(texts.select("text"), _document_frequencies, {"bucket": T.IntegerType(), "n": T.LongType()}, keep=[])
    table = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # BUCKETS + 1 rows at most
    counts = np.zeros(BUCKETS + 1)
    counts[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1


def _sample(usable: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` distinct texts of each language, those with the smallest hashes.

    Only hashes are ranked, and of a large language only the smallest, about
    twice as many as are wanted; of the texts, no more than the chosen ones move.
    """
    hashed = usable.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"))
    place = F.col("hash") / F.lit(2.0**64) + 0.5  # of a hash among all, from 0 to 1
    smallest = hashed.select("lang", "hash").join(sizes, "lang").where(place * F.col("n") <= 2 * most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = smallest.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    return hashed.join(F.broadcast(chosen), ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.min("text").alias("text"))


def _training_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _blocks(batches):
        counts = _trigram_counts(data, offsets).astype(np.int32)
        yield with_columns(batch, ["lang", "hash"], {"counts": pa.array([row.tobytes() for row in counts], pa.binary())})


def _cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids, and the cluster of each vector."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(15):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres, (vectors @ centres.T).argmax(axis=1)


def _learn(texts: pa.Table, idf: np.ndarray) -> pa.Table:
    """The centroids of one language, and the smallest cosine that each accepts."""
    texts = texts.sort_by("hash")
    counts = np.array([np.frombuffer(row.as_py(), np.int32) for row in texts.column("counts")], np.float32)
    vectors = _scaled(counts, idf.astype(np.float32))
    centres, nearest = _cluster(vectors, min(CENTROIDS_PER_LANGUAGE, len(vectors)))
    used = np.unique(nearest)
    return pa.table({
        "lang": pa.array([texts.column("lang")[0].as_py()] * len(used), pa.string()),
        "part": pa.array(used, pa.int32()),
        "centre": pa.array([centres[i].astype(np.float64).tobytes() for i in used], pa.binary()),
        "least": pa.array([float(np.quantile(vectors[nearest == i] @ centres[i], REJECTED_SHARE)) for i in used], pa.float64())})


def fit(training: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> Centroids:
    """Learn from rows with ``text`` and ``lang``.

    The IDF weights come from all of them, the centroids of a language from at
    most ``max_per_language`` of its distinct texts. Each language is clustered
    in a task of its own, and only centroids reach the driver.
    """
    usable = training.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    idf = _idf(usable)
    counted = map_rows(_sample(usable, max_per_language), _training_counts, {"counts": T.BinaryType()}, ["lang", "hash"])

    def learn(texts: pa.Table) -> pa.Table:
        return _learn(texts, idf)

    found = counted.groupBy("lang").applyInArrow(learn, "lang string, part int, centre binary, least double")
    rows = sorted(found.collect(), key=lambda row: (row["lang"], row["part"]))
    vectors = np.array([np.frombuffer(row["centre"]) for row in rows]).reshape(-1, BUCKETS)
    return Centroids(vectors, [row["lang"] for row in rows], np.array([row["least"] for row in rows]), idf)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[data])])
    found = sums[offsets[1:]] > sums[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
    return found


def _predict(batches: Iterable[pa.RecordBatch], shared: Broadcast, keep: list[str]) -> Iterator[pa.RecordBatch]:
    model: Centroids = shared.value
    for batch, data, offsets in _blocks(batches):
        language, score, accepted = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch)), np.zeros(len(batch), bool)
        known = _has_letter(data, offsets)
        if model.languages:
            cosine = _scaled(_trigram_counts(data, offsets), model.idf) @ model.vectors.T
            nearest = cosine.argmax(axis=1)
            language[known] = np.array(model.languages, object)[nearest[known]]
            score[known] = np.clip(cosine.max(axis=1)[known], 0, 1)
            accepted = known & (score >= model.least[nearest])
        yield with_columns(batch, keep, {"lang_pred": pa.array(language, pa.string()), "score": pa.array(score), "accepted": pa.array(accepted)})


def predict(documents: DataFrame, model: Centroids, keep: list[str]) -> DataFrame:
    """The columns ``keep``, the closest language, its cosine, and whether that is close enough."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}
    return map_rows(documents, partial(_predict, shared=shared, keep=keep), added, keep)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(documents.select("doc_id", "held_out", "text"), fit(documents.where("NOT held_out")), ["doc_id", "held_out"])
