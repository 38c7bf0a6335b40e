"""SimHash fingerprints of documents, and finding all that lie within a number of bits.

The terms of a text are its words and pairs of neighbouring words.  Each term's
hash votes on 128 signed bits with the term's weight: the number of letters of
its words, so that short, common words hardly count.

For the search, fingerprints are cut into blocks.  Two that differ in at most
``radius`` bits agree in all blocks but ``radius``, so there is a table for each
choice of agreeing blocks, keyed by these blocks; a fingerprint meets all its
neighbours in these tables, and only they are compared in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

BITS = 128
DIGITS = BITS // 4
KEY_BITS = 32
RADIUS = 3
CHUNK = 1 << 14
#: Odd factors that spread one hash into others.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _spread(hashes: np.ndarray, k: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * SPREAD[k]
    return mixed ^ (mixed >> np.uint64(32))


def simhash(text: str) -> str:
    words = text.lower().encode().split()
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    letters = np.fromiter(map(len, words), np.float32, len(words))
    hashes = np.concatenate([single, _spread(single[:-1], 2) + single[1:]])
    weights = np.concatenate([letters, letters[:-1] + letters[1:]])
    votes = np.zeros(BITS)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i:i + CHUNK]
        bits = np.unpackbits(np.stack([_spread(part, 0), _spread(part, 1)], axis=1).view(np.uint8), axis=1)
        votes += weights[i:i + CHUNK] @ bits.astype(np.float32)
    return np.packbits(2 * votes > weights.sum(dtype=np.float64)).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text as 32 hexadecimal digits; null and blank texts have all zeros."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or "") for t in texts.to_pylist()], pa.string())

    return prints(text)


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    part = lambda c, i: F.conv(F.substring(c, i, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, DIGITS, 8)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the cosine that the share of differing bits stands for, 0 if they are no closer than by chance."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def _tables(prints: DataFrame, column: str, radius: int) -> DataFrame:
    """A row for each table of agreeing blocks: its number and its key."""
    agreeing = next(k for k in range(1, DIGITS) if k * (DIGITS // (radius + k)) * 4 >= KEY_BITS)
    blocks, size = radius + agreeing, DIGITS // (radius + agreeing)
    block = lambda i: F.substring(column, 1 + i * size, size if i < blocks - 1 else DIGITS)
    keys = [F.struct(F.lit(n).alias("table"), F.concat(*map(block, chosen)).alias("key"))
            for n, chosen in enumerate(combinations(range(blocks), agreeing))]
    return prints.select("*", F.explode(F.array(*keys)).alias("_t")).select(*prints.columns, "_t.*")


def within(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(query, fingerprint, bits)``: every fingerprint at most ``radius`` bits from each query, itself included.

    Both tables have a column ``fingerprint``.  Equal fingerprints count once, so
    a large group of copies is one row here; nulls are left out.
    """
    asked = _tables(queries.select(F.col("fingerprint").alias("query")).dropna().distinct(), "query", radius)
    there = _tables(prints.select("fingerprint").dropna().distinct(), "fingerprint", radius)
    bits = distance(F.col("query"), F.col("fingerprint"))
    near = (asked["table"] == there["table"]) & (asked["key"] == there["key"]) & (bits <= radius)
    return asked.join(there, near).select("query", "fingerprint", bits.alias("bits")).distinct()
