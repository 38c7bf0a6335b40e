"""Landing of raw API pages: one copy of each page, flattened into all-text records.

A page request is kept when it succeeded (HTTP 200); of several successful
requests for the same page, the lowest attempt wins.  Records are parsed from
the page body (a JSON array of objects) on the executors; a JSON null is an
absent key, and a JSON number keeps its decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from capwarden import specs
from capwarden.operators.profiling import union_all
from capwarden.sources.tables import read_feed_pages

RECORD_MAP = T.MapType(T.StringType(), T.StringType())
# Scans that share the page bodies, so each holds its part of them only.
SCANS = 4
# Page bodies that a task gets on average; it may hold all of them until it ends.
PAGES_IN_TASK = 4
DECLARED = {specs.REGISTRY_DATASET: specs.REGISTRY_COLUMNS, specs.CAPACITY_DATASET: specs.CAPACITY_COLUMNS}


class FeedGapError(RuntimeError):
    """A page of a dataset has no successful fetch, or the pages do not cover the dataset."""


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The successful fetch with the lowest attempt per (dataset_id, page_offset).

    Winners are picked on the small (id, attempt) columns and their fetch ids
    sent to all tasks, so page bodies are not moved.  That is 8 bytes for each
    page of megabytes.
    """
    ok = pages.filter(F.col("http_status") == 200)
    winners = (ok.groupBy("dataset_id", "page_offset")
               .agg(F.min(F.struct("attempt", "fetch_id")).alias("_w"))
               .select(F.col("_w.fetch_id").alias("fetch_id")))
    return ok.join(F.broadcast(winners), "fetch_id", "left_semi")


def _dealt(pages: DataFrame, *tasks: int) -> DataFrame:
    """``(dataset_id, page_offset, body)`` of each page, dealt out over tasks, since one file may hold all of them in one row group."""
    return pages.select("dataset_id", "page_offset", "body").repartition(*tasks, "dataset_id", "page_offset")


def _stored(pages: DataFrame) -> DataFrame:
    """The chosen pages as ``_dealt`` has them, checkpointed, so that page bodies are scanned before anything else runs.

    Where one row group has all pages, its scan holds their text and a copy of
    each body that it hands out until the end.  The bodies are therefore
    taken in ``SCANS`` scans, one after the other.  The number of tasks follows
    that of the pages, as adaptive execution would give each task dozens of them.
    """
    share = F.pmod(F.xxhash64("fetch_id"), F.lit(SCANS))
    chosen, tasks = chosen_pages(pages), 1 + pages.filter("http_status = 200").count() // (SCANS * PAGES_IN_TASK)
    return union_all([_dealt(chosen.filter(share == i), tasks).checkpoint() for i in range(SCANS)])


def _each_record(dealt: DataFrame, shape: T.DataType) -> DataFrame:
    """``(dataset_id, page_offset, record_ord, m)``: each record of the pages, parsed to ``shape`` as ``m``.

    A page cut short or otherwise damaged fails the job with its offset, since
    parsing would keep only the records before the damage.
    """
    damaged = F.raise_error(F.concat(F.lit("dataset "), "dataset_id", F.lit(": page at offset "), "page_offset",
                                     F.lit(" is not a whole JSON array")))
    records = F.when(F.json_array_length("body").isNull(), damaged).otherwise(F.from_json("body", T.ArrayType(shape)))
    parsed = dealt.select("dataset_id", "page_offset", F.posexplode(records).alias("pos", "m"))
    return parsed.select("dataset_id", "page_offset", (F.col("page_offset") + F.col("pos")).cast("long").alias("record_ord"), "m")


def _record_maps(dealt: DataFrame) -> DataFrame:
    return _each_record(dealt, RECORD_MAP).withColumn("m", F.map_filter("m", lambda k, v: v.isNotNull()))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of the chosen pages: dataset_id, page_offset, record_ord and its key map."""
    return _record_maps(_dealt(chosen_pages(pages)))


def _flat_records(dealt: DataFrame, keys) -> DataFrame:
    """One row per record of the pages: dataset_id, record_ord and a text column for each of ``keys``.

    Records are parsed right into these columns, which takes a fraction of the
    time and memory of looking up each key in a map.
    """
    shape = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return _each_record(dealt, shape).select("dataset_id", "record_ord", "m.*")


def page_summary(records: DataFrame) -> DataFrame:
    """``(dataset_id, page_offset, key, n)``: records of each landed page that carry a key, and all of them under the null key.

    Only counts are kept per page, never the keys of its records, so memory does
    not grow with the pages of a task.  Checkpointed, so the gap checks and the
    key union read this small table instead of parsing the page bodies again.
    """
    keys = F.array_append(F.map_keys("m"), F.lit(None).cast("string"))
    return (records.select("dataset_id", "page_offset", F.explode(keys).alias("key"))
            .groupBy("dataset_id", "page_offset", "key").agg(F.count(F.lit(1)).alias("n")).checkpoint())


def ordered_keys(seen) -> list:
    declared = [c for cols in DECLARED.values() for c in cols]
    ordered = [c for c in dict.fromkeys(declared) if c in seen]
    return ordered + sorted(set(seen).difference(ordered))


def key_union(records: DataFrame, summary: DataFrame | None = None) -> list:
    """Distinct record keys, declared columns first in their order, then extra keys by name.

    The result is schema metadata (bounded by the width of the records), so it
    is the one thing brought back to the driver.
    """
    if summary is not None:
        seen = {r.k for r in summary.filter("key IS NOT NULL").select(F.col("key").alias("k")).distinct().collect()}
        return ordered_keys(seen)
    seen = {r.k for r in records.select(F.explode(F.map_keys("m")).alias("k")).distinct().collect()}
    declared = [c for cols in DECLARED.values() for c in cols]
    ordered = [c for c in dict.fromkeys(declared) if c in seen]
    return ordered + sorted(seen.difference(ordered))


def flatten(records: DataFrame, keys) -> DataFrame:
    return records.select("dataset_id", "record_ord", *[F.col("m")[k].alias(k) for k in keys])


def validate_pages(pages: DataFrame, records: DataFrame, datasets=tuple(DECLARED),
                   summary: DataFrame | None = None) -> None:
    """Raises on a page without a successful fetch, a hole between pages or an empty dataset.

    Each test is a distributed aggregate or anti join; only the first offending
    offset comes back to the driver.
    """
    unserved = (pages.groupBy("dataset_id", "page_offset")
                .agg(F.max((F.col("http_status") == 200).cast("int")).alias("ok"))
                .filter(F.col("ok") == 0).orderBy("dataset_id", "page_offset").limit(1).collect())
    if unserved:
        r = unserved[0]
        raise FeedGapError(f"dataset {r.dataset_id}: page at offset {r.page_offset} has no successful fetch")
    sizes = (summary.filter("key IS NULL").drop("key") if summary is not None else
             records.groupBy("dataset_id", "page_offset").agg(F.count(F.lit(1)).alias("n")))
    ends = sizes.select("dataset_id", (F.col("page_offset") + F.col("n")).alias("page_offset"))
    last = sizes.groupBy("dataset_id").agg(F.max(F.col("page_offset") + F.col("n")).alias("_end"),
                                           F.min("page_offset").alias("_start"))
    holes = (ends.join(sizes.select("dataset_id", "page_offset"), ["dataset_id", "page_offset"], "left_anti")
             .join(last, "dataset_id").filter(F.col("page_offset") != F.col("_end"))
             .select("dataset_id", "page_offset"))
    starts = last.filter(F.col("_start") != 0).select("dataset_id", F.lit(0).cast("long").alias("page_offset"))
    hole = holes.unionByName(starts).orderBy("dataset_id", "page_offset").limit(1).collect()
    if hole:
        r = hole[0]
        raise FeedGapError(f"dataset {r.dataset_id}: no records start at offset {r.page_offset}")
    present = {r.dataset_id for r in sizes.select("dataset_id").distinct().collect()}
    empty = [d for d in datasets if d not in present]
    if empty:
        raise FeedGapError(f"dataset {empty[0]} yields no records")


def land_feed_pages(pages: DataFrame, datasets=tuple(DECLARED), validate: bool = True) -> DataFrame:
    """Flat all-text records of every dataset, one copy per page, failing on gaps."""
    dealt = _stored(pages)
    records = _record_maps(dealt)
    summary = page_summary(records)
    if validate:
        validate_pages(pages, records, datasets, summary)
    return _flat_records(dealt, key_union(records, summary))


def source_count(pages: DataFrame) -> DataFrame:
    """Records, served pages, failed and repeated fetches per dataset."""
    fetches = pages.groupBy("dataset_id").agg(
        F.count_if(F.col("http_status") != 200).alias("failed_fetches"),
        F.count_if(F.col("http_status") == 200).alias("_ok"),
        F.count_distinct(F.when(F.col("http_status") == 200, F.col("page_offset"))).alias("pages"))
    counts = page_records(pages).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("record_count"))
    return (fetches.join(counts, "dataset_id", "left")
            .select("dataset_id", F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
                    F.col("pages").cast("long"), F.col("failed_fetches").cast("long"),
                    (F.col("_ok") - F.col("pages")).cast("long").alias("repeated_fetches")))


def source_sample(pages: DataFrame, dataset_id: str = specs.REGISTRY_DATASET, limit: int = 1000) -> DataFrame:
    """The ``limit`` records of a dataset with the lowest record_ord, taken from the first pages.

    The columns are those of all landed records, as ``land_feed_pages`` has
    them.  Every page at offset o holds records from o upwards, so pages at or beyond
    ``limit`` are needed only when the first pages are short; then all pages
    of the dataset are read."""
    mine = pages.filter(F.col("dataset_id") == dataset_id)
    head = page_records(mine.filter(F.col("page_offset") < limit))
    n = head.filter(F.col("record_ord") < limit).count()
    records = head
    if n < limit and mine.filter((F.col("page_offset") >= limit) & (F.col("http_status") == 200)).limit(1).count():
        records = page_records(mine)
    top = records.orderBy("record_ord").limit(limit)
    if not top.limit(1).count():
        raise FeedGapError(f"dataset {dataset_id} yields no records")
    return flatten(top, key_union(page_records(pages)))


def feed_schema_drift(pages: DataFrame, declared=None) -> DataFrame:
    """Per dataset and key: extra (sent, not declared), never_sent (declared, absent) or ok."""
    declared = declared or DECLARED
    spark = pages.sparkSession
    decl = spark.createDataFrame([(d, k) for d, ks in declared.items() for k in ks], "dataset_id string, key_name string")
    sent = (page_records(pages).select("dataset_id", F.explode(F.map_keys("m")).alias("key_name"))
            .groupBy("dataset_id", "key_name").agg(F.count(F.lit(1)).alias("records_with_key")))
    both = sent.join(decl.withColumn("_declared", F.lit(True)), ["dataset_id", "key_name"], "full")
    status = (F.when(F.col("_declared").isNull(), F.lit("extra"))
              .when(F.col("records_with_key").isNull(), F.lit("never_sent")).otherwise(F.lit("ok")))
    return both.select("dataset_id", "key_name", status.alias("status"),
                       F.coalesce("records_with_key", F.lit(0)).cast("long").alias("records_with_key"))


def landed_dataset(landed: DataFrame, dataset_id: str, columns) -> DataFrame:
    """Records of one dataset conformed to its declared columns: missing keys null, extra keys dropped."""
    mine = landed.filter(F.col("dataset_id") == dataset_id)
    present = set(landed.columns)
    return mine.select("record_ord", *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c)
                                       for c in columns])


def run_land_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records of both datasets from the raw pages under ``root``."""
    return land_feed_pages(read_feed_pages(spark, root))


def run_source_count(spark: SparkSession, root: str) -> DataFrame:
    return source_count(read_feed_pages(spark, root))


def run_source_sample(spark: SparkSession, root: str, dataset_id: str = specs.REGISTRY_DATASET,
                      limit: int = 1000) -> DataFrame:
    return source_sample(read_feed_pages(spark, root), dataset_id, limit)


def run_feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return feed_schema_drift(read_feed_pages(spark, root))

