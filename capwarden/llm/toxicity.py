"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector.  A text's score adds the weights of
its terms and the products of their vectors, pair by pair, so two terms that
are harmless alone can tell together: an insult and the group it is aimed at.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.llm.memo import Memo
from capwarden.llm.tables import documents

WORDS = re.compile(r"\w+").findall
FOLDS = 5


class Machine(NamedTuple):
    """``terms`` maps a term's 32-bit hash to its row in ``weights`` and ``vectors``."""

    bias: float
    terms: dict[int, int]
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: list[int]) -> float:
        pulled = self.vectors[rows]
        pairs = np.sum(pulled.sum(axis=0) ** 2 - (pulled ** 2).sum(axis=0)) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))


def term_hash(word: str) -> int:
    return crc32(word.encode())


def hashed_terms(text: Column) -> Column:
    """The hashes of each text's different words in lower case."""

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([[*map(term_hash, set(WORDS((t or "").lower())))] for t in texts.to_pylist()],
                        pa.list_(pa.int64()))

    return hashes(text)


def telling_terms(hashes: np.ndarray, labels: np.ndarray, share: float, rows: int) -> np.ndarray:
    """The terms whose share of texts with label 1 is five standard errors or more from ``share``."""
    terms, at = np.unique(hashes, return_inverse=True)
    seen, hits = np.bincount(at), np.bincount(at, labels)
    errors = np.abs(hits - share * seen) / np.sqrt(seen * share * (1 - share) * (1 - seen / (rows + 1)))
    return terms[(seen >= 5) & (errors >= 5)]


def _evidence(hits: np.ndarray, seen: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How unlikely ``hits`` of ``seen`` are at ``share``: minus the logarithm of a bound on the chance of so many."""
    missed = seen - hits
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (np.where(hits > 0, hits * np.log(hits / (seen * share)), 0)
                 + np.where(missed > 0, missed * np.log(missed / (seen * (1 - share))), 0))
    return np.where(hits > seen * share, found, 0)


def telling_pairs(spark: SparkSession, hashes: np.ndarray, row: np.ndarray, y: np.ndarray, share: float,
                  cells: int = 1 << 22) -> np.ndarray:
    """The terms of all pairs that tell more together than either term, or both added up.

    A pair tells if its texts have label 1 more often, or less often, than
    all texts, those of each term, and what the two terms' effects add up to.
    The evidence must outweigh the number of pairs that are tried.  A term
    in too few texts of a label to reach it with any other is not tried.
    Each task counts the pairs of a block of terms, ``cells`` at a time.
    """
    terms, at = np.unique(hashes, return_inverse=True)
    seen, hits = np.bincount(at), np.bincount(at, y[row])
    reach = np.maximum(hits * -np.log(share), (seen - hits) * -np.log(1 - share))
    able, least = np.arange(len(terms)), 3.0
    while len(able) > 1 and (reach[able] < (least := 3 + 2 * np.log(len(able)))).any():
        able = able[reach[able] >= least]
    if len(able) < 2:
        return terms[:0]
    number = np.full(len(terms), -1, np.int32)
    number[able] = np.arange(len(able))
    kept = number[at] >= 0
    at, row = number[at[kept]], row[kept]
    at, ends = at[np.lexsort((at, row))], np.cumsum(np.bincount(row, minlength=len(y)))
    rate = (hits[able] + share) / (seen[able] + 1)
    size = max(1, cells // len(able))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.split(at, ends[:-1])
        for batch in batches:
            for block in batch.column(0).to_pylist():
                found = _pairs_from(block * size, min(block * size + size, len(rate)), texts, y, rate, share, least)
                yield pa.RecordBatch.from_arrays([pa.array(found)], ["term"])

    blocks = -(-len(able) // size)
    found = spark.range(0, blocks, 1, min(blocks, 64)).mapInArrow(search, "term long").distinct().toArrow()
    return terms[able[np.sort(found["term"].to_numpy())]]


def _pairs_from(first: int, last: int, texts: list[np.ndarray], y: np.ndarray, rate: np.ndarray, share: float,
                least: float) -> np.ndarray:
    """The terms of the telling pairs whose smaller term is from ``first`` up to ``last``."""
    counts = np.zeros((2, last - first, len(rate) - first), np.int32)
    for text, label in zip(texts, y.astype(int)):
        a, b = np.searchsorted(text, (first, last))
        if a < b:
            counts[label][np.ix_(text[a:b] - first, text[a:] - first)] += 1
    pull = np.log(rate / (1 - rate)) - np.log(share / (1 - share))
    found = []
    for label, own in ((1, share), (0, 1 - share)):
        i, j = np.nonzero(counts[label] * -np.log(own) >= least)
        i, j = i[i < j], j[i < j]
        n, k = counts[:, i, j].sum(axis=0), counts[label, i, j]
        i, j, sign = i + first, j + first, 2 * label - 1
        mine = rate if label else 1 - rate
        both = 1 / (1 + np.exp(-sign * (np.log(share / (1 - share)) + pull[i] + pull[j])))
        tells = _evidence(k, n, np.maximum(np.maximum(mine[i], mine[j]), np.maximum(both, own))) >= least
        found += [i[tells], j[tells]]
    return np.unique(np.concatenate(found))


def fit(labelled: DataFrame, factors: int = 4, rounds: int = 300, rate: float = 0.1, decay: float = 1e-5,
        seed: int = 7) -> Machine:
    """A machine learnt from ``(text, label)`` rows with labels 0 and 1, which are brought to one place.

    Pass a bounded sample.  Every term that tells, alone or in a pair, is
    learnt.  Rows with a null label are left out; labels that are all alike, or
    none at all, give a machine that returns their share for every text.
    """
    sample = labelled.filter("label is not null").select("label", hashed_terms(F.col("text")).alias("terms")).toArrow()
    y = sample["label"].to_numpy().astype(np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    lists = sample["terms"].combine_chunks()
    if len(set(y)) < 2:
        return Machine(bias, {}, np.zeros(0), np.zeros((0, factors)))
    row = np.repeat(np.arange(len(y), dtype=np.int32), lists.value_lengths().to_numpy())
    hashes = lists.flatten().to_numpy()
    chosen = np.union1d(telling_terms(hashes, y[row], share, len(y)),
                        telling_pairs(labelled.sparkSession, hashes, row, y, share))
    found = np.isin(hashes, chosen)
    row, term = row[found], np.searchsorted(chosen, hashes[found])
    of_rows = lambda x: np.bincount(row, x[term], len(y))
    of_terms = lambda x: np.bincount(term, x[row], len(chosen))

    start = np.random.default_rng(seed).normal(0, 0.05, (len(chosen), factors))
    values = [np.array(bias), np.zeros(len(chosen)), start]
    means, squares = [0 * v for v in values], [0 * v for v in values]
    for step in range(1, rounds + 1):
        b, w, v = values
        pulled = np.stack([of_rows(f) for f in v.T], axis=1)
        margin = b + of_rows(w - np.sum(v ** 2, axis=1) / 2) + np.sum(pulled ** 2, axis=1) / 2
        miss = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        single = of_terms(miss)
        crossed = np.stack([of_terms(miss * p) for p in pulled.T], axis=1)
        slopes = [miss.sum(), single + decay * w, crossed - single[:, None] * v + decay * v]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
            values[i] = values[i] - rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return Machine(float(values[0]), {int(h): i for i, h in enumerate(chosen)}, values[1], values[2])


def toxicity(text: Column, machine: Machine) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get that of a text without known terms."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        known = Memo(lambda word: machine.terms.get(term_hash(word), -1))
        rows = (sorted({*map(known.__getitem__, WORDS((t or "").lower()))} - {-1}) for t in texts.to_pylist())
        return pa.array([machine.score(r) for r in rows], pa.float64())

    return scores(text)


def fold(doc_id: Column) -> Column:
    """Remainder by which documents are set aside for tests; 0 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Machine:
    """A machine learnt from the labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic``.  ``most_rows`` labels at most are
    used, chosen by a hash of the id, so the sample sent around is bounded; its
    documents are picked out of the scan and no text is shuffled.
    """
    usable = labels.filter((fold(F.col("doc_id")) != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with ``toxicity`` in place of any column of that name."""
    return docs.withColumn("toxicity", toxicity(F.col("text"), machine))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under ``root``, learnt from the labels of four fifths of them."""
    docs = documents(spark, root)
    machine = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (scored(docs.select("doc_id", "text"), machine)
            .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
