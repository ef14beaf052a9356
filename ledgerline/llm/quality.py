"""Quality filter by importance resampling.

Two hashed n-gram models describe the same words and word pairs: a *target*
model, from documents labelled good, and a *raw* model, from every document of
the corpus. A document's log importance weight is the log ratio of the two models
over its weakest passage, by words or by pairs, so a few abusive words or phrases
count in a long text too. The more passages a text has, the weaker the weakest
one of a good text is: by about one spread for each factor e. The weight makes up
for that, so that one level serves texts of all lengths. Gumbel top-k then draws
the sample: each document gets its tempered log weight plus Gumbel noise, and the
k largest stay.

k follows the corpus: it is the number of documents whose weight reaches the
level that all but a stated share of held-out good documents reach.

Defined results: a null or empty text has log weight 0, which is neutral, so it
stays. Rows with the same doc_id and text get the same noise and share their
fate. Labels with nulls are ignored; without any good label every weight is 0
and every document stays. All columns of the input come back unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import free_name, map_rows, stored, with_columns
from ledgerline.llm.words import WORDS_AND_PUNCTUATION, Words, distinct, hash_words, mix, text_blocks

#: Buckets of the hashed words, and as many of the hashed word pairs behind them.
BUCKETS = 1 << 20
#: Labelled documents used at most: half of them train the target model, half set the level.
MAX_LABELLED = 40_000
#: Words in a passage.
PASSAGE_WORDS = 16
#: Pseudo-documents that pull a bucket's ratio to 1 while it has little evidence.
PRIOR = 1.0
#: The same for word pairs, of which most are rare in good texts too.
PAIR_PRIOR = 32.0
#: Shares of held-out good documents between whose weakest passages the spread is measured.
TAIL = (0.005, 0.05)
#: Smallest spread, for corpora whose good documents hardly differ.
LEAST_SPREAD = 0.1
#: Share of held-out good documents that may fall below the level.
GOOD_SHARE_LOST = 0.003
#: Below 1 the draw follows the weights more closely.
TEMPERATURE = 0.02


@dataclass
class ImportanceModel:
    """Log ratio of target to raw per bucket, and the weight that separates good documents.

    The spreads tell how fast good documents get rare towards weaker passages.
    """

    log_ratio: Broadcast
    level: float = -math.inf
    word_spread: float = 1.0
    pair_spread: float = 1.0


def _buckets(words: Words) -> np.ndarray:
    """Two rows: the bucket of each word, and that of the pair it forms with the word before.

    The first word of a text forms a pair with the text's beginning.
    """
    before = np.zeros_like(words.hash)
    before[1:] = np.where(words.text[1:] == words.text[:-1], words.hash[:-1], np.uint64(0))
    pairs = mix(mix(before) + words.hash)
    return np.stack([words.hash % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)]).astype(np.int64)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    ids = batch.column(batch.schema.get_field_index("doc_id")).cast(pa.int64()).fill_null(-1)
    return ids.to_numpy(zero_copy_only=False)


def _count_documents(batches: Iterable[pa.RecordBatch], target: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per bucket: documents that hold such a word or pair, of all and of the target ones."""
    counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch, data, offsets in text_blocks(batches):
        words = hash_words(data, offsets, WORDS_AND_PUNCTUATION)
        held = distinct((words.text * (2 * BUCKETS) + _buckets(words)).ravel())
        counts[0] += np.bincount(held % (2 * BUCKETS), minlength=2 * BUCKETS)
        chosen = np.isin(_ids(batch), target.value)[held // (2 * BUCKETS)]
        counts[1] += np.bincount(held[chosen] % (2 * BUCKETS), minlength=2 * BUCKETS)
    seen = np.flatnonzero(counts[0])
    for part in np.array_split(seen, len(seen) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(pa.array(c[part]) for c in counts)], names=["bucket", "n_raw", "n_target"])


def _weakest(batches: Iterable[pa.RecordBatch], log_ratio: Broadcast, keep: list[str], name: str) -> Iterator[pa.RecordBatch]:
    """The log ratio of each text's weakest passage by words and by pairs, and its length in words."""
    for batch, data, offsets in text_blocks(batches):
        words = hash_words(data, offsets, WORDS_AND_PUNCTUATION)
        counts = np.bincount(words.text, minlength=len(batch))
        weakest = np.zeros((2, len(batch)))
        if len(words.hash):
            first = np.cumsum(counts) - counts
            start = np.arange(len(words.hash))
            end = np.minimum(start + PASSAGE_WORDS, (first + counts)[words.text])
            for row, buckets in zip(weakest, _buckets(words)):
                sums = np.concatenate([[0.0], np.cumsum(log_ratio.value[buckets], dtype=np.float64)])
                row[counts > 0] = np.minimum.reduceat(sums[end] - sums[start], first[counts > 0])
        parts = pa.StructArray.from_arrays([*map(pa.array, weakest), pa.array(counts.astype(np.int64))], names=["words", "pairs", "length"])
        yield with_columns(batch, keep, {name: parts})


def _with_weakest(documents: DataFrame, log_ratio: Broadcast, name: str) -> DataFrame:
    parts = T.StructType().add("words", T.DoubleType()).add("pairs", T.DoubleType()).add("length", T.LongType())
    return map_rows(documents, partial(_weakest, log_ratio=log_ratio, keep=documents.columns, name=name), {name: parts})


def _weight(weakest: F.Column, model: ImportanceModel) -> F.Column:
    """The weaker of words and pairs, both on the scale of words, made comparable between lengths."""
    passage = F.least(weakest["words"], weakest["pairs"] * (model.word_spread / model.pair_spread))
    expected = model.word_spread * F.log(F.greatest(weakest["length"] / PASSAGE_WORDS, F.lit(1.0)))
    return F.least(passage + expected, F.lit(0.0))


def weigh(documents: DataFrame, model: ImportanceModel, name: str = "log_weight") -> DataFrame:
    """Add the log importance weight of each document."""
    return _with_weakest(documents, model.log_ratio, name).withColumn(name, _weight(F.col(name), model))


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ImportanceModel:
    """Count both models over all documents and set the level on held-out labels.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; at most
    ``max_labelled`` good ones are used, chosen by a hash of the id.
    """
    spark = documents.sparkSession
    context = spark.sparkContext
    good = labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toPandas()["doc_id"].to_numpy(np.int64)
    training, held_out = good[::2], good[1::2]

    texts = documents.select("doc_id", "text")
    counted = map_rows(texts, partial(_count_documents, target=context.broadcast(training)),
                       {"bucket": T.IntegerType(), "n_raw": T.LongType(), "n_target": T.LongType()}, keep=[])
    # At most 2 * BUCKETS rows come to the driver, whatever the size of the corpus.
    counts = counted.groupBy("bucket").agg(F.sum("n_raw").alias("n_raw"), F.sum("n_target").alias("n_target")).toArrow()
    raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    at = counts.column("bucket").to_numpy()
    raw[at], target[at] = counts.column("n_raw").to_numpy(), counts.column("n_target").to_numpy()
    share = texts.agg(F.count("*")).first()[0]
    expected = raw * (len(training) / max(share, 1))
    prior = np.repeat([PRIOR, PAIR_PRIOR], BUCKETS)
    log_ratio = np.log((target + prior) / (expected + prior)) if len(training) else np.zeros(2 * BUCKETS)
    model = ImportanceModel(context.broadcast(log_ratio.astype(np.float32)))

    known = spark.createDataFrame(pa.table({"doc_id": held_out}))
    weakest = stored(spark, _with_weakest(texts.join(F.broadcast(known), "doc_id", "left_semi"), model.log_ratio, "weakest").select("weakest"), "quality")
    tails = weakest.agg(*(F.percentile(F.col("weakest")[part], F.array(*map(F.lit, TAIL))) for part in ("words", "pairs"))).first()
    if tails[0] is None:
        return model
    model.word_spread, model.pair_spread = (max((high - low) / math.log(TAIL[1] / TAIL[0]), LEAST_SPREAD) for low, high in tails)
    model.level = weakest.agg(F.percentile(_weight(F.col("weakest"), model), F.lit(GOOD_SHARE_LOST))).first()[0]
    return model


def kth_largest(frame: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column, by narrowing histograms.

    Each pass brings back 1,000 bins; no values are sorted or collected.
    """
    low, high = frame.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        position = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        bins = frame.where(F.col(column).between(low, high)).groupBy(position.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(bins, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(documents: DataFrame, model: ImportanceModel, k: int | None = None, temperature: float = TEMPERATURE,
             seed: int = 17, name: str = "log_weight") -> DataFrame:
    """Draw k documents without replacement, in proportion to their tempered weights.

    Without ``k``, as many are drawn as reach the model's level. The result has
    the input's columns and the log weight; ties at the last place all stay.
    """
    # Noise hangs on the row alone, so a task that runs again draws the same.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / F.lit(float(1 << 53))
    key = free_name(documents, "sample_key")
    drawn = weigh(documents, model, name).withColumn(key, F.col(name) / temperature - F.log(-F.log(uniform)))
    keys = stored(documents.sparkSession, drawn.select(F.col(name).alias("weight"), F.col(key).alias("key")), "quality")
    if k is None:
        k = keys.where(F.col("weight") >= model.level).count()
    if k <= 0:
        return drawn.where("false").drop(key)
    if k >= keys.count():
        return drawn.drop(key)
    return drawn.where(F.col(key) >= kth_largest(keys, "key", k)).drop(key)


def good_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that the draw keeps; their columns stay as they are."""
    name = free_name(documents, "log_weight")
    return resample(documents, fit(documents, labels), name=name).drop(name)


def sample_good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that pass the quality filter, each with its log weight."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return resample(documents, fit(documents, labels)).drop("text")
