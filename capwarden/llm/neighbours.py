"""Nearest neighbours by multi-index hashing.

Vectors are turned into 64-bit codes whose rotation is learnt from a sample.
Codes are cut into four substrings, each with an index of its own.  Two codes
fewer than 4 * (s + 1) bits apart have a substring at most s bits apart, so
looking up all values within s bits gives every code within that radius.  Each
query widens its radius until enough codes lie inside; those are ranked by the
distance of the original vectors.

Rows are dealt to blocks of bounded size, each with its indexes, and queries
are sent to the blocks in blocks of their own, so no task holds a whole table.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

BITS, PARTS = 64, 4
LEAST_BLOCKS, ROWS_A_BLOCK, QUERIES_A_BLOCK = 64, 50_000, 4_096
PAIRS_AT_ONCE = 1 << 19


class Codes(NamedTuple):
    """A learnt code: centre and rotation of the vectors, and the share of all codes among which neighbours lie."""

    centre: np.ndarray
    rotation: np.ndarray
    depth: float

    def of(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


def fit(sample: np.ndarray, k: int = 10, found: float = 0.97, rounds: int = 30, seed: int = 5) -> Codes:
    """Turns the main axes until signs lose least, and measures how many codes hold ``found`` of all neighbours."""
    draw = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:BITS].T
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    flat = (sample - centre) @ axes
    turn = np.linalg.qr(draw.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    codes = Codes(centre, axes @ turn, 1.0)
    own, asked = codes.of(sample), draw.permutation(len(sample))[:200]
    among = []
    for i in asked:
        near = np.argsort(((sample - sample[i]) ** 2).sum(axis=1), kind="stable")[1:k + 1]
        apart = np.bitwise_count(own ^ own[i])
        among.extend(np.searchsorted(np.sort(apart), apart[near], side="right") / len(sample))
    return codes._replace(depth=float(np.quantile(among, found, method="higher")) if among else 1.0)


def substrings(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint16).reshape(-1, PARTS)


class SubstringIndex:
    """For each of the four substrings of codes, the rows that hold each value."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.parts = codes, []
        for part in substrings(codes).T:
            rows = np.argsort(part, kind="stable")
            self.parts.append((rows, *np.unique(part[rows], return_index=True, return_counts=True)))

    def found_at(self, asked: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, distance)`` of codes whose nearest substring is exactly ``bits`` from the query's."""
        out = []
        for number, (rows, values, first, count) in enumerate(self.parts):
            q, value = np.nonzero(np.bitwise_count(substrings(asked)[:, number, None] ^ values) == bits)
            n = count[value]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            q, r = np.repeat(q, n), rows[np.repeat(first[value], n) + within]
            apart = np.bitwise_count(substrings(asked[q] ^ self.codes[r]))
            # A code that several substrings lead to is taken from the first of the nearest ones.
            new = apart.argmin(axis=1) == number
            out.append((q[new], r[new], apart[new].sum(axis=1)))
        return tuple(map(np.concatenate, zip(*out)))

    def candidates(self, asked: np.ndarray, asked_ids: np.ndarray, ids: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, row)`` for all codes within the first radius that holds ``enough`` rows of other ids than the query's."""
        open_, held = np.arange(len(asked)), (np.empty(0, int),) * 3
        done = []
        for bits in range(BITS // PARTS + 1):
            q, r, apart = self.found_at(asked[open_], bits)
            q = open_[q]
            other = asked_ids[q] != ids[r]
            held = tuple(np.concatenate([a, b[other]]) for a, b in zip(held, (q, r, apart)))
            inside = held[2] < PARTS * (bits + 1)
            full = np.bincount(held[0][inside], minlength=len(asked)) >= enough
            if bits == BITS // PARTS:
                full[:], inside = True, np.ones_like(inside)
            done.append((held[0][inside & full[held[0]]], held[1][inside & full[held[0]]]))
            held, open_ = tuple(a[~full[held[0]]] for a in held), open_[~full[open_]]
            if not len(open_):
                break
        return tuple(map(np.concatenate, zip(*done)))


def search_block(codes: Codes, queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, distance)`` of each query's ``k`` nearest among the codes around its own."""
    index, asked = SubstringIndex(codes.of(rows)), codes.of(queries)
    enough = max(k, math.ceil(codes.depth * len(rows)))
    out = []
    step = max(1, PAIRS_AT_ONCE // (8 * len(rows)))
    for at in range(0, len(queries), step):
        some = slice(at, at + step)
        q, r = index.candidates(asked[some], query_ids[some], ids, enough)
        distance = np.sqrt(((queries[some][q] - rows[r]) ** 2).sum(axis=1))
        order = np.lexsort((ids[r], distance, q))
        q, r, distance = q[order], r[order], distance[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((query_ids[some][q[best]], ids[r[best]], distance[best]))
    return tuple(map(np.concatenate, zip(*out)))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The number of components that most vectors have; 0 if there are none."""
    lengths = vectors.groupBy(F.size(column).alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    return lengths.n if lengths else 0


def usable(vectors: DataFrame, column: str, length: int) -> DataFrame:
    """Rows whose vector has the given length, only finite components, and not only zeros."""
    whole = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0)
    return vectors.filter(whole & (F.size(column) == length))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, sample_rows: int = 10_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest rows by Euclidean distance, ties to smaller ids.

    Both tables have ``vec_id`` and ``embedding``; a row is no neighbour of a
    query of its own id.  Null, zero and broken vectors, and those of another
    length than most rows have, take no part.  The code is learnt from ``sample_rows`` rows at
    most, chosen by a hash of the id; all rows are indexed.
    """
    given, queried = (t.select("vec_id", F.col("embedding").cast("array<double>").alias("v")) for t in (vectors, queries))
    length = usual_length(given, "v")
    rows, asked = usable(given, "v", length), usable(queried, "v", length)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").toArrow()["v"].combine_chunks()
    schema = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = fit(_matrix(sample), k)
    row_blocks = max(LEAST_BLOCKS, math.ceil(rows.count() / ROWS_A_BLOCK))
    query_blocks = math.ceil(max(1, asked.count()) / QUERIES_A_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    left = asked.withColumn("qb", dealt(query_blocks)).withColumn("rb", every(row_blocks))
    right = rows.withColumn("rb", dealt(row_blocks)).withColumn("qb", every(query_blocks))

    def search(some: pa.Table, there: pa.Table) -> pa.Table:
        if not len(some) or not len(there):
            return pa.table([[], [], []], schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
        columns = search_block(codes, _matrix(some["v"].combine_chunks()), some["vec_id"].to_numpy(),
                               _matrix(there["v"].combine_chunks()), there["vec_id"].to_numpy(), k)
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = left.groupBy("rb", "qb").cogroup(right.groupBy("rb", "qb")).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def run_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings under ``root`` of each one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
