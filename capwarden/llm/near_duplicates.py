"""Near-duplicate groups: SimHash fingerprints that differ in few bits, found by meeting at shared variants.

Two fingerprints within ``radius`` bits have a variant in common that lies
within half the radius of each.  So every fingerprint emits the variants around
it, rows are shuffled on the variant, and whoever meets there is close: the
flipped bits of both add up to the radius at most, which is the check of the
distance.  All who meet are linked to one of them, never to each other, and at
most 2,081 different fingerprints can meet at a variant for a radius of 3,
however large a group of near copies is.

Emission goes half by half.  Of the bits in which two fingerprints differ, one
half of the fingerprint holds half at most; variants of that half come first,
and only where two fingerprints meet is the other half varied too.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from capwarden.llm.tables import documents
from capwarden.operators.graph import components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
CHUNK = 1 << 16


def simhash(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """A bit is 1 where over half of the shingles' hashes have it; a text without words gives 0."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    spans = zip(starts, ends[n - 1:]) if len(words) >= n else [(0, len(joined))] * bool(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i:i + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or b"", n) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of(text)


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _masks(shift: int, least: int, most: int) -> Column:
    """Every choice of ``least`` to ``most`` of the 32 bits from ``shift`` on, as an array of longs."""
    found = [sum(1 << shift + b for b in bits) for k in range(least, most + 1) for bits in combinations(range(32), k)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in found]
    return F.from_json(F.lit(str(signed)), "array<long>")


def _half_variants(prints: DataFrame, shift: int, radius: int) -> DataFrame:
    """``(side, half, fingerprint, flips)``: one half of each fingerprint with up to half the radius of bits flipped."""
    flipped = F.explode(_masks(shift, 0, radius // 2)).alias("mask")
    kept = F.lit(0xFFFFFFFF << shift if shift == 0 else -(1 << 32)).cast("long")
    return prints.select("fingerprint", flipped).select(
        F.lit(shift).alias("side"), F.col("fingerprint").bitwiseXOR(F.col("mask")).bitwiseAND(kept).alias("half"),
        "fingerprint", "mask", F.bit_count("mask").alias("flips"))


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)``: links that join all different fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has distinct non-null values in ``fingerprint``.
    """
    halves = _half_variants(prints, 0, radius).union(_half_variants(prints, 32, radius))
    shared = halves.groupBy("side", "half").count().filter("count > 1").drop("count")
    near = radius // 2
    # Of two fingerprints an odd distance apart, one has an even number of bits; it alone goes the odd step further.
    far = (F.col("flips") == 0) & (F.bit_count("fingerprint") % 2 == 0) & F.lit(radius % 2 == 1)

    def rest(shift: int) -> Column:
        by_flips = F.when(far, _masks(shift, 0, radius - near))
        for done in range(near + 1):
            by_flips = by_flips.when(F.col("flips") == done, _masks(shift, 0, near - done))
        return by_flips

    met = halves.join(shared, ["side", "half"]).withColumn(
        "more", F.explode(F.when(F.col("side") == 0, rest(32)).otherwise(rest(0))))
    variants = met.select(F.col("fingerprint").bitwiseXOR(F.col("mask")).bitwiseXOR(F.col("more")).alias("variant"),
                          "fingerprint", (F.col("flips") + F.bit_count("more")).alias("flips")).distinct()
    closest = F.min(F.when(F.col("flips") <= near, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.select(F.col("fingerprint").alias("a"), closest.alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def grouped(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(fingerprint, component)``: the smallest fingerprint reachable through links, for each distinct one."""
    distinct = prints.select("fingerprint").distinct()
    found = components(links(distinct, radius))
    return (distinct.join(found, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints
    within ``radius`` bits, null only if all of a group's ids are null.  Null
    and blank texts have fingerprint 0 and link like any other; repeated rows
    stay; other columns are ignored; an empty table gives an empty result.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), n).alias("fingerprint")).checkpoint()
    return _with_component(prints, radius).select("doc_id", "fingerprint", "component_id")


def _with_component(prints: DataFrame, radius: int) -> DataFrame:
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = first.join(grouped(first, radius), "fingerprint").checkpoint()
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(members.join(least, "component").drop("first_id"), "fingerprint")


def without_near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``, nulls last.

    Rows that are equal in all columns count as one group too.  All columns are kept.
    """
    marked = docs.withColumn("_row", F.xxhash64(*docs.columns))
    prints = marked.select("doc_id", "_row", fingerprint(F.col("text"), n).alias("fingerprint")).checkpoint()
    choice = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (_with_component(prints, radius).groupBy("component").agg(choice.alias("kept"))
            .select(F.col("kept._row").alias("_row")).distinct())
    once = Window.partitionBy("_row").orderBy("_row")
    return (marked.join(kept, "_row").withColumn("_copy", F.row_number().over(once))
            .filter("_copy = 1").select(*docs.columns))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``, fingerprints as 16 hexadecimal digits."""
    return near_duplicates(documents(spark, root)).withColumn("fingerprint", hex_digits(F.col("fingerprint")))
