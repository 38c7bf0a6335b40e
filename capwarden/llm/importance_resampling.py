"""Importance resampling: a draw from a corpus in which words are about as frequent as in a target collection.

Runs of words are hashed into buckets.  What a bucket gains is the logarithm of
its share of the target over its share of the corpus, and a document weighs
what its buckets gain together.  Noise with a Gumbel distribution is added and
the highest scores are drawn, which is a draw without replacement in proportion
to the weights' exponentials.

Texts are read many at a time: joined with a line feed between them, they take
one pass of a regular expression, and runs that reach from one text into the
next are masked out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from capwarden.llm.tables import documents, running_total

# Digits, letters and all characters beyond ASCII, as bytes of lower-cased UTF-8.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").finditer
BATCH_BYTES = 1 << 20
SCALE = 1000
MEASURES = "struct<n_words long, n_features long, weight long>"


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``BATCH_BYTES``; null counts as empty."""
    group, size = [], 0
    for text in texts.cast(pa.binary()):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= BATCH_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def features(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text each run of 1 to ``longest`` words is in, the run's hash, and each text's number of words."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    found = [(m.start(), m[0]) for m in WORDS(b"\n".join(texts).lower())]
    owner = np.searchsorted(starts, np.array([at for at, _ in found], np.int64), "right") - 1
    words = [word for _, word in found]
    hashes = [*map(crc32, words)]
    owners, runs = [owner], [np.array(hashes, np.int64)]
    for more in range(1, longest):
        hashes = [crc32(word, crc32(b" ", h)) for h, word in zip(hashes, words[more:])]
        inside = owner[:-more] == owner[more:]
        owners.append(owner[:-more][inside])
        runs.append(np.array(hashes, np.int64)[inside])
    return np.concatenate(owners), np.concatenate(runs), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; each task sends one row per bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _groups(batch.column(0)):
                total += np.bincount(features(texts, longest)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket adds to a document's weight, in thousandths; one more run is assumed in every bucket."""
    buckets = len(corpus)
    odds = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(SCALE * np.log(odds)).astype(np.int64)


def measures(text: Column, gained: np.ndarray, longest: int) -> Column:
    """Each whole text's number of words and of runs of words, and its weight; all 0 for null and empty texts."""

    @F.arrow_udf(MEASURES)
    def of(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for group in _groups(texts):
            owner, runs, words = features(group, longest)
            weight = np.bincount(owner, gained[runs % len(gained)], len(group)).astype(np.int64)
            parts.append(np.stack([words, np.bincount(owner, minlength=len(group)), weight]))
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(parts, axis=1))],
                                          ["n_words", "n_features", "weight"])

    return of(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the id and the seed alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log(uniform)))


def _scored(docs: DataFrame, target: DataFrame, longest: int, buckets: int, seed: int) -> DataFrame:
    gained = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return (docs.withColumn("_m", measures(F.col("text"), gained, longest))
            .withColumn("_score", F.col("_m.weight") + noise(F.col("doc_id"), seed)))


def ranked(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
           buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for each row of ``docs``.

    ``rank`` counts from 1 over the ``percent`` of the documents of
    ``least_words`` or more that are drawn, by falling score, then by rising
    ``doc_id``, null first; it is null for the rest.  ``target`` has a column
    ``text``.  Other columns are ignored and repeated rows stay.  An empty
    target gives weights that favour rare words; no documents, an empty table.
    """
    scored = _scored(docs.select("doc_id", "text"), target, longest, buckets, seed)
    scored = scored.select("doc_id", "_m.*", F.col("_score").alias("score")).checkpoint()
    able = F.col("n_words") >= least_words
    drawn = scored.filter(able).count() * percent // 100
    # Ranks before those of each score, from a table with one row per score.
    scores = scored.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "part", F.floor(F.col("score") / F.lit(-(1 << 16))))
    before = running_total(scores, "n", "upto", [], "part", [F.desc("score")]).select(
        F.col("score").alias("at"), (F.col("upto") - F.col("n")).alias("before")).filter(F.col("before") < drawn).checkpoint()
    lowest = before.agg(F.min("at")).first()[0]
    high = F.coalesce(able & (F.col("score") >= F.lit(lowest).cast("long")), F.lit(False))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    top = scored.filter(high).join(before, F.col("score") == F.col("at")).withColumn("rank", place)
    top = top.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return top.union(scored.filter(~high).withColumn("rank", F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
              buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """The rows of ``docs`` that ``ranked`` draws, with all their columns.

    Rows that share the last drawn row's score and id are drawn with it.
    Texts are not shuffled: the last drawn row tells for each other whether it is in.
    """
    last = (ranked(docs, target, percent, least_words, longest, buckets, seed)
            .filter("rank is not null").orderBy(F.desc("rank")).limit(1).collect())
    if not last:
        return docs.limit(0)
    edge = F.struct(F.lit(-last[0].score).alias("s"), F.lit(last[0].doc_id).cast("long").alias("i"))
    place = F.struct((-F.col("_score")).alias("s"), F.col("doc_id").cast("long").alias("i"))
    return (_scored(docs, target, longest, buckets, seed)
            .filter((F.col("_m.n_words") >= least_words) & (place <= edge)).select(*docs.columns))


def run_importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents under ``root``, drawn by how their words fit the benchmark texts."""
    target = spark.read.parquet(f"{root}/benchmark.parquet")
    return (ranked(documents(spark, root), target, longest=1)
            .select("doc_id", "n_features", "weight", "score", "rank", "n_words"))
