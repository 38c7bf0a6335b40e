"""Moving documents between shards so that new capacities are met and the fewest bytes move.

Which shard gives how much to which is a minimum-cost flow from the old sizes to
the new capacities, where bytes that stay cost nothing.  A shard's documents
stand in a fixed order, large ones first; what stays comes first, then a block
for each receiving shard.  A block's end is a place in that order, so the plan
is a few rows for each shard, and any number of tasks rewrite the files by it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.llm.tables import documents, running_total
from capwarden.warehouse.store import shared_root

SHARDS = 16
#: A second pass evens out what the first one could not split: single large documents.
PASSES = 2


def cheapest_flow(sizes: list[int], capacities: list[int], costs: list[list[float]]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, for the least total of bytes times ``costs``.

    The capacities must hold all sizes.  One cheapest path after another is
    filled; a path may take back what earlier ones sent.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = list(sizes), list(capacities)
    while any(left):
        # Cheapest way to each new shard: (cost, old shard before it), and to each old one that can be taken back from.
        into = {j: (float("inf"), -1) for j in range(len(room))}
        out = {i: (0.0, -1) if left[i] else (float("inf"), -1) for i in range(len(left))}
        changed = True
        while changed:
            changed = False
            for i, (so_far, _) in out.items():
                for j in into:
                    if so_far + costs[i][j] < into[j][0] - 1e-12:
                        into[j], changed = (so_far + costs[i][j], i), True
            for (i, j), sent in flow.items():
                if sent and into[j][0] - costs[i][j] < out[i][0] - 1e-12:
                    out[i], changed = (into[j][0] - costs[i][j], j), True
        end = min((j for j in into if room[j]), key=lambda j: into[j][0])
        path, j = [], end
        while True:
            i = into[j][1]
            path.append((i, j, 1))
            if out[i][1] < 0:
                break
            path.append((i, out[i][1], -1))
            j = out[i][1]
        amount = min([left[i], room[end], *(flow[i, j] for i, j, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] = flow.get((a, b), 0) + way * amount
        left[i] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def even(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def _place(size: Column) -> Column:
    """A place in a shard's order: by the power of two of the size, largest first, then shuffled."""
    return F.shiftleft(63 - F.floor(F.log2(size)).cast("long"), 50) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 14)


def moves(sized: DataFrame, shards: int = SHARDS, costs: list[list[float]] | None = None) -> list[tuple[int, int, int]]:
    """``(old shard, last place, new shard)`` for each block, in order.

    ``sized`` has ``shard``, ``size`` and ``place``.  One size for each shard comes
    to the driver, and one row for each block.
    """
    held = {r.shard: r.n for r in sized.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    if not held:
        return []
    sizes = [held.get(i, 0) for i in range(max(*held, shards - 1) + 1)]
    costs = costs or [[float(i != j) for j in range(shards)] for i in range(len(sizes))]
    flow = cheapest_flow(sizes, even(sum(sizes), shards), costs)
    ends, bounds = {}, []
    for (i, j), n in sorted(flow.items(), key=lambda f: (f[0][0], f[0][0] != f[0][1], f[0][1])):
        ends[i] = ends.get(i, 0) + n
        bounds.append((i, ends[i], j))
    spark = sized.sparkSession
    placed = running_total(sized.withColumn("part", F.shiftright("place", 44)), "size", "upto", ["shard"], "part", ["place"])
    blocks = F.broadcast(spark.createDataFrame(bounds, "old long, end long, new long"))
    inside = placed.join(blocks, (placed["shard"] == blocks["old"]) & (placed["upto"] - placed["size"] / 2 <= blocks["end"]))
    last = inside.groupBy("old", "end", "new").agg(F.max("place").alias("last")).orderBy("old", "end").collect()
    return [(r.old, r["last"], r.new) for r in last]


def moved(shard: Column, place: Column, plan: list[tuple[int, int, int]]) -> Column:
    """The shard of a row after the moves of ``plan``; a shard's last block is open at its end."""
    ends = {old: i for i, (old, _, _) in enumerate(plan)}
    blocks = [{"old": old, "last": (1 << 63) - 1 if ends[old] == i else last, "new": new}
              for i, (old, last, new) in enumerate(plan)]
    known = F.from_json(F.lit(json.dumps(blocks)), "array<struct<old long, last long, new long>>")
    # One array element binds the row's values, so that they are not worked out again for each block.
    here = F.array(F.struct(shard.alias("shard"), place.alias("place")))
    return F.get(F.transform(here, lambda row: F.get(F.filter(
        known, lambda b: (b["old"] == row["shard"]) & (row["place"] <= b["last"])), 0)["new"]), 0)


def resharded(docs: DataFrame, shard: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``old_shard``, ``size`` (UTF-8 bytes plus 1) and the new ``shard``, of nearly equal bytes.

    ``shard`` gives the present shard, from 0 on; null counts as 0.  Null texts count as no bytes.
    Rows with the same id and text move together.  Columns of these names are replaced.
    """
    kept = docs.drop("old_shard", "shard", "size", "_place")
    placed = (kept.withColumns({"old_shard": F.coalesce(shard.cast("long"), F.lit(0)), "size": F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long")})
              .withColumn("_place", _place(F.col("size"))))
    narrow = placed.select("size", F.col("old_shard").alias("shard"), F.col("_place").alias("place")).checkpoint()
    now = F.col("old_shard")
    for _ in range(PASSES):
        plan = moves(narrow, shards)
        narrow = narrow.withColumn("shard", moved(F.col("shard"), F.col("place"), plan))
        now = moved(now, F.col("_place"), plan)
    return placed.withColumn("shard", now).drop("_place")


def rewritten(docs: DataFrame, folder: str) -> DataFrame:
    """Writes the shards that gain or lose documents to ``folder``, and returns all documents.

    ``docs`` is what ``resharded`` gives.  Shards without any change are not
    written again; their documents are read where they are.  Each task writes
    its own files for each shard, so texts are not shuffled.
    """
    ways = [tuple(r) for r in docs.select("old_shard", "shard").distinct().collect()]
    changed = {s for way in ways if way[0] != way[1] for s in way}
    still = [new for _, new in ways if new not in changed]
    (docs.filter(~F.col("shard").isin(still)).withColumn("to_shard", F.col("shard")).write.partitionBy("to_shard")
     .parquet(folder))
    new = docs.sparkSession.read.schema(docs.schema).parquet(folder).drop("to_shard")
    return new.union(docs.filter(F.col("shard").isin(still))) if still else new


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Deals the documents under ``root``, which were stored by source, to 16 shards of nearly equal bytes.

    The files are written to the cluster's shared folder; ``slot`` numbers each shard's documents from 0.
    """
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(SHARDS))
    folder = shared_root(spark, f"shards-{uuid.uuid4().hex}")
    files = rewritten(resharded(documents(spark, root).select("doc_id", "text", "source"), by_source), folder)
    rows = files.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.lit(1).alias("_one"),
                        F.xxhash64("doc_id", "text").alias("_place"), F.lit(None).cast("int").alias("grown_shard")).checkpoint()
    numbered = running_total(rows.withColumn("_part", F.shiftright("_place", 54)), "_one", "slot", ["shard"], "_part",
                             ["_place", "doc_id"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
