"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, over and over.  A
document's virtual finish time is the number of words queued in its source up
to its end, divided by the source's target.  The mix takes documents of all
sources in the order of these times until its budget is full, so at every
moment each source has given about its share.

What a source gives is then a number of whole rounds and the part of one more
round up to some place in the shuffled order.  That is one small row for each
source, by which any number of tasks pick the documents; no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from capwarden.llm.tables import documents, running_total

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_ROUNDS = 3
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def shuffled(seed: int = 0) -> Column:
    """A place in the shuffled order of a source; it depends on the row's values only."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def share_out(sizes: list[int], weights: list[float], budget: float, rounds: int = MOST_ROUNDS) -> list[float]:
    """Targets in proportion to ``weights``, none above ``rounds`` times its size; the excess goes to the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= rounds * sizes[i]}
        for i in full or open_:
            targets[i] = float(rounds * sizes[i]) if full else weights[i] * unit
        budget -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def source_targets(sized: DataFrame, weights=WEIGHTS, rounds: int = MOST_ROUNDS) -> DataFrame:
    """``(source, source_size, target)``: sources in code-point order, null last, weigh ``weights`` in turn.

    One row for each source comes to the driver, where the weights are set.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be")))
    sizes = [r.n for r in rows]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(rows))], sum(sizes), rounds)
    return sized.sparkSession.createDataFrame([(r.source, r.n, t) for r, t in zip(rows, targets)],
                                              "source string, source_size long, target double")


def quotas(sized: DataFrame, targets: DataFrame, rounds: int = MOST_ROUNDS) -> DataFrame:
    """``(source, source_size, target, whole, last)``: how often a source is taken whole, and up to where once more.

    ``sized`` has ``source``, ``size`` and ``place`` (a source's shuffled order).
    """
    # The order's leading bits; a bucket holds one 4,096th of a source, and of the virtual time further down.
    queued = running_total(sized.filter("size > 0").withColumn("part", F.shiftright("place", 64 - BUCKET_BITS)),
                           "size", "queued", ["source"], "part", ["place"])
    same = queued["source"].eqNullSafe(targets["source"])
    copies = queued.join(F.broadcast(targets), same).select(
        targets["source"], "size", "place", "queued", "source_size", "target",
        F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    reached = F.col("round") * F.col("source_size") + F.col("queued")
    # A document belongs to its source's share if half of it lies before the target, which keeps the share nearest.
    timed = copies.filter(reached - F.col("size") / 2 <= F.col("target")).select(
        "source", "size", "place", "round", (reached / F.col("target")).alias("finish"))
    in_order = running_total(timed.withColumn("slot", F.floor(F.col("finish") * (1 << BUCKET_BITS))), "size", "taken",
                             [], "slot", ["finish", "place", "source"])
    budget = targets.agg(F.round(F.sum("target")).alias("budget"))
    last = (in_order.join(F.broadcast(budget), F.col("taken") <= F.col("budget"))
            .groupBy("source").agg(F.max(F.struct("round", "place")).alias("end")))
    found = last.select(F.col("source").alias("_source"), F.col("end.round").alias("whole"), F.col("end.place").alias("last"))
    return targets.join(found, targets["source"].eqNullSafe(found["_source"]), "left").drop("_source")


def mixed(docs: DataFrame, weights=WEIGHTS, rounds: int = MOST_ROUNDS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    Sizes are numbers of words; null and blank texts have none, and whether they
    are taken makes no difference.  Rows alike in id, text and source are taken
    alike.  Columns of the same names are replaced.  An empty table stays empty.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    placed = kept.withColumns({"size": word_count(F.col("text")), "_place": shuffled(seed)})
    sized = placed.select("source", "size", F.col("_place").alias("place")).checkpoint()
    return _picked(placed, sized, weights, rounds)


def _picked(placed: DataFrame, sized: DataFrame, weights, rounds: int) -> DataFrame:
    quota = quotas(sized, source_targets(sized, weights, rounds), rounds)
    by_source = quota.select(F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"),
                             F.col("last").alias("_last"))
    copies = F.when(F.col("_last").isNull(), 0).otherwise(F.col("_whole") + (F.col("_place") <= F.col("_last")).cast("int"))
    return (placed.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies).drop("_source", "_place", "_whole", "_last"))


def mixture(docs: DataFrame, weights=WEIGHTS, rounds: int = MOST_ROUNDS, seed: int = 0) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, with its own columns."""
    taken = mixed(docs, weights, rounds, seed).filter("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents under ``root`` takes from each, against its source's target."""
    docs = documents(spark, root)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffled().alias("_place")).checkpoint()
    picked = _picked(sized, sized.withColumnRenamed("_place", "place"), WEIGHTS, MOST_ROUNDS)
    return picked.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
