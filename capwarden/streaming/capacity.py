"""Capacity records as a stream of arrivals.

The classification of an arriving record (fact or reject, with cleaned units,
date and reasons) is the same expression set the batch model uses, so the
streaming result equals the batch result over the same records whatever the
micro-batch split.  Event-time helpers convert the zone-less landing time to
an instant and back, because Spark watermarks need TIMESTAMP columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from capwarden import specs
from capwarden.functions import cleaning as C
from capwarden.plans.model import build_dim_provider, clean_capacity, reject_reason_column, resolve_providers
from capwarden.sources.tables import read_capacity, read_registry, stream_table

INGEST_COLUMNS = ("ingest_ord", "kind", "provider_id", "quantity", "cutoff_date", "reason")
DEDUP_DELAY = "3 days"
LATE_DAYS = 30


def event_time(spark: SparkSession, c) -> Column:
    """A zone-less clock time as the instant it names in UTC (for watermarks and windows)."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.from_utc_timestamp(F.col(c).cast("timestamp") if isinstance(c, str) else c.cast("timestamp"), tz)


def clock_time(spark: SparkSession, c: Column) -> Column:
    """Back from a UTC instant to the zone-less clock time."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(c, tz).cast("timestamp_ntz")


def arrivals(spark: SparkSession, folder: str, file_glob: str | None = None,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Capacity files arriving in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(specs.CAPACITY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drop_landing_repeats(stream: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Keeps the first copy of each ingest_ord.  Copies share their landing time, so state is kept
    only until the watermark on landing time passes it by ``delay``."""
    spark = stream.sparkSession
    return (stream.withColumn("event_ts", event_time(spark, "loaded_at"))
            .withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["ingest_ord"]))


def classify(records: DataFrame, providers: DataFrame) -> DataFrame:
    """Fact or reject per record, with cleaned units, cutoff date and reasons (null for facts).

    The landing time (and the event-time column of a stream) ride along."""
    extra = ("loaded_at",) + (("event_ts",) if "event_ts" in records.columns else ())
    resolved = resolve_providers(clean_capacity(records, extra), providers)
    is_fact = F.col("provider_id").isNotNull()
    return resolved.select(
        "ingest_ord", F.when(is_fact, F.lit("fact")).otherwise(F.lit("reject")).alias("kind"), "provider_id",
        "quantity", "cutoff_date", F.when(~is_fact, reject_reason_column()).alias("reason"), *extra,
        F.col("service_code"))


def ingest_batch(records: DataFrame, providers: DataFrame) -> DataFrame:
    """The batch form of the stream: one classified row per distinct ingest_ord."""
    return classify(records.dropDuplicates(["ingest_ord"]), providers)


def unseen(batch: DataFrame, batch_id: int, stored: list[str]) -> DataFrame:
    """One copy of each ingest_ord of a micro-batch that no other batch has stored.

    Copies share their landing time, so only stored rows of the batch's landing
    times are read, and a record counts however late it arrives.
    """
    once = batch.dropDuplicates(["ingest_ord"])
    span = batch.agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).first()
    if batch_id == 0 or span.a is None:
        return once
    for path in stored:
        before = batch.sparkSession.read.parquet(path).filter(
            (F.col("batch") != batch_id) & F.col("loaded_at").between(F.lit(str(span.a)).cast("timestamp_ntz"),
                                                                       F.lit(str(span.b)).cast("timestamp_ntz")))
        once = once.join(before.select("ingest_ord"), "ingest_ord", "left_anti")
    return once


def start_ingest(stream: DataFrame, providers: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Starts the ingestion query: facts and rejects go to separate Parquet sinks.

    Each micro-batch is written under its batch id with overwrite, so a batch
    replayed after a restart replaces its own output; together with the
    checkpoint this gives exactly-once results.
    """
    classified = classify(stream, providers).drop("service_code")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch_id, [f"{out}/facts", f"{out}/rejects"]).persist()
        try:
            for kind in ("fact", "reject"):
                (fresh.filter(F.col("kind") == kind).drop("kind").write.mode("overwrite")
                 .parquet(f"{out}/{kind}s/batch={batch_id}"))
        finally:
            fresh.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Both sinks of the ingestion query as ``(ingest_ord, kind, provider_id, quantity, cutoff_date, reason)``."""
    parts = []
    for kind in ("fact", "reject"):
        df = spark.read.parquet(f"{out}/{kind}s").drop("batch")
        parts.append(df.withColumn("kind", F.lit(kind)))
    return parts[0].unionByName(parts[1]).select(*INGEST_COLUMNS, "loaded_at")


def start_dedup(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Starts the de-duplicating copy of the landing into a Parquet folder, exactly once and however late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        unseen(batch, batch_id, [out]).select(*stream.columns).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrivals_by_day(ingested: DataFrame) -> DataFrame:
    """Daily landing windows (midnight to midnight) with records, rejects and fact units."""
    start = F.date_trunc("day", F.col("loaded_at")).cast("timestamp_ntz")
    return (ingested.groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind") == "reject").alias("rejects"),
                 F.coalesce(F.sum(F.when(F.col("kind") == "fact", F.col("quantity").cast("long"))), F.lit(0))
                 .cast("long").alias("units"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                    "records", "rejects", "units"))


def reject_rate_by_hour(ingested: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Hourly landing windows with their reject rate and an alert above ``threshold``."""
    start = F.date_trunc("hour", F.col("loaded_at")).cast("timestamp_ntz")
    agg = ingested.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind") == "reject").alias("rejects"))
    rate = F.col("rejects").cast("double") / F.col("records").cast("double")
    return agg.select("window_start", "records", "rejects", rate.alias("reject_rate"),
                      (rate > F.lit(threshold)).alias("alert"))


def streaming_arrivals_by_day(classified_stream: DataFrame) -> DataFrame:
    """The daily windows as a streaming aggregate over the landing-time watermark of the
    de-duplicated stream; a window is final once the watermark passes its end."""
    spark = classified_stream.sparkSession
    w = classified_stream.groupBy(F.window("event_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind") == "reject").alias("rejects"),
        F.coalesce(F.sum(F.when(F.col("kind") == "fact", F.col("quantity").cast("long"))), F.lit(0))
        .cast("long").alias("units"))
    return w.select(clock_time(spark, F.col("w.start")).alias("window_start"),
                    clock_time(spark, F.col("w.end")).alias("window_end"), "records", "rejects", "units")


def earlier_max(per_time: DataFrame, value: str, bucket: str = "hour") -> DataFrame:
    """For each distinct landing time, the maximum of ``value`` over strictly earlier landing times.

    Computed in two levels so no task holds the whole input: a running maximum
    of per-``bucket`` maxima over the small bucket table, and a running maximum
    inside each bucket.
    """
    timed = per_time.withColumn("_b", F.date_trunc(bucket, F.col("loaded_at")))
    buckets = timed.groupBy("_b").agg(F.max(value).alias("_bmx"))
    earlier_buckets = buckets.select(
        "_b", F.max("_bmx").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    inside = timed.withColumn("_in", F.max(value).over(
        Window.partitionBy("_b").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)))
    return inside.join(earlier_buckets, "_b").select("loaded_at", F.greatest("_in", "_prev").alias("earlier_max"))


def late_reports(records: DataFrame, late_days: int = LATE_DAYS, bucket: str = "hour") -> DataFrame:
    """Records whose cutoff date lies more than ``late_days`` behind the latest cutoff date of
    everything that landed strictly earlier."""
    rows = records.dropDuplicates(["ingest_ord"]).select(
        "ingest_ord", "loaded_at", C.lenient_date("fecha_corte").alias("cutoff_date"))
    per_time = rows.groupBy("loaded_at").agg(F.max("cutoff_date").alias("_mx"))
    marks = earlier_max(per_time, "_mx", bucket).select(
        "loaded_at", F.date_sub("earlier_max", late_days).alias("watermark"))
    return (rows.join(marks, "loaded_at")
            .filter(F.col("cutoff_date").isNotNull() & (F.col("cutoff_date") < F.col("watermark")))
            .select("ingest_ord", "loaded_at", "cutoff_date", "watermark"))


def units_by_cutoff_month(ingested: DataFrame, late: DataFrame) -> DataFrame:
    """Monthly windows of fact units by capacity group, without late and undated records."""
    on_time = (ingested.filter((F.col("kind") == "fact") & F.col("cutoff_date").isNotNull())
               .join(late.select("ingest_ord"), "ingest_ord", "left_anti"))
    return (on_time.groupBy(F.trunc("cutoff_date", "month").alias("month_start"), "service_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("units")))


def _providers(spark, root):
    """The provider dimension, stored once so that no micro-batch builds it again."""
    return build_dim_provider(read_registry(spark, root)).checkpoint()


def _streamed(spark: SparkSession, root: str) -> DataFrame:
    """The capacity extract under ``root``, streamed through classification into two sinks and read back."""
    from capwarden.warehouse.store import shared_root
    import uuid

    base = f"{shared_root(spark)}/stream-ingest-{uuid.uuid4().hex}"
    q = start_ingest(stream_table(spark, root, "capacity_reports", specs.CAPACITY_SCHEMA), _providers(spark, root),
                     f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return read_ingested(spark, f"{base}/out")


def run_capacity_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the capacity extract under ``root`` through classification into two sinks."""
    return _streamed(spark, root).drop("loaded_at")


def run_capacity_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streams the capacity extract under ``root`` through landing de-duplication into a sink."""
    from capwarden.warehouse.store import shared_root
    import uuid

    base = f"{shared_root(spark)}/stream-dedup-{uuid.uuid4().hex}"
    q = start_dedup(stream_table(spark, root, "capacity_reports", specs.CAPACITY_SCHEMA), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out").drop("batch")


def run_capacity_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing volume of the capacity extract under ``root``, read as a stream."""
    return arrivals_by_day(_streamed(spark, root))


def run_reject_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly reject rate of the capacity extract under ``root``, read as a stream."""
    return reject_rate_by_hour(_streamed(spark, root))


def run_late_capacity_reports(spark: SparkSession, root: str) -> DataFrame:
    return late_reports(read_capacity(spark, root))


def run_capacity_by_cutoff_month_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the capacity extract under ``root`` into monthly windows; months still open come last."""
    from capwarden.warehouse.store import shared_root
    import uuid

    base = f"{shared_root(spark)}/stream-months-{uuid.uuid4().hex}"
    q = start_monthly_units(stream_table(spark, root, "capacity_reports", specs.CAPACITY_SCHEMA), _providers(spark, root),
                            f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return monthly_units_result(spark, f"{base}/out")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_monthly_units(stream: DataFrame, providers: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Starts the query that gathers classified records for the monthly windows, in whatever order files arrive.

    Whether a record is late depends on what landed before it, which may still
    be under way.  So each micro-batch only stores its records, once each and
    under its batch id; ``close_months`` emits the windows.
    """
    classified = classify(stream, providers).select("ingest_ord", "loaded_at", "kind", "service_code", "quantity", "cutoff_date")

    def step(batch: DataFrame, batch_id: int) -> None:
        unseen(batch, batch_id, [f"{out}/lines"]).write.mode("overwrite").parquet(f"{out}/lines/batch={batch_id}")

    writer = classified.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_windows(lines: DataFrame, late_days: int = LATE_DAYS) -> tuple[DataFrame, Column]:
    """Monthly fact units by capacity group without late records, and whether the watermark has passed a month's end.

    A record is late if its cutoff date lies more than ``late_days`` behind the
    latest one of all that landed strictly earlier.
    """
    marks = earlier_max(lines.groupBy("loaded_at").agg(F.max("cutoff_date").alias("_mx")), "_mx")
    on_time = lines.filter((F.col("kind") == "fact") & F.col("cutoff_date").isNotNull()).join(marks, "loaded_at").filter(
        F.col("earlier_max").isNull() | (F.col("cutoff_date") >= F.date_sub("earlier_max", late_days)))
    windows = on_time.groupBy(F.trunc("cutoff_date", "month").alias("month_start"), "service_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("units"))
    latest = lines.agg(F.max("cutoff_date")).first()[0]
    return windows, F.add_months("month_start", 1) <= F.date_sub(F.lit(latest).cast("date"), late_days)


def close_months(spark: SparkSession, out: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Emits each month that the watermark has passed since the last call; returns all months emitted so far.

    Call it when the files up to now have been read, as after a run over what
    is available.  A month is emitted once: records that arrive after it are
    left out of it, and stay in the stored lines.
    """
    windows, passed = monthly_windows(spark.read.parquet(f"{out}/lines"), late_days)
    closed = windows.filter(passed)
    if _exists(spark, f"{out}/emitted"):
        done = spark.read.parquet(f"{out}/emitted").select("month_start").distinct()
        closed = closed.join(done, "month_start", "left_anti")
    closed.write.mode("append").parquet(f"{out}/emitted")
    return spark.read.parquet(f"{out}/emitted")


def monthly_units_result(spark: SparkSession, out: str, flush: bool = True) -> DataFrame:
    """Emitted month windows; with ``flush`` also the months that are still open."""
    emitted = close_months(spark, out)
    if not flush:
        return emitted
    windows, _ = monthly_windows(spark.read.parquet(f"{out}/lines"))
    return emitted.unionByName(windows.join(emitted.select("month_start").distinct(), "month_start", "left_anti"))


def streaming_reject_rate_by_hour(classified_stream: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Hourly landing windows as a streaming aggregate over the landing-time watermark."""
    spark = classified_stream.sparkSession
    w = classified_stream.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind") == "reject").alias("rejects"))
    rate = F.col("rejects").cast("double") / F.col("records").cast("double")
    return w.select(clock_time(spark, F.col("w.start")).alias("window_start"), "records", "rejects",
                    rate.alias("reject_rate"), (rate > F.lit(threshold)).alias("alert"))
