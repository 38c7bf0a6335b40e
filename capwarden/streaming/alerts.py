"""Alerts on sites whose units of a service fall sharply from one report to the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from capwarden import specs
from capwarden.functions import cleaning as C
from capwarden.operators.joins import null_safe_join
from capwarden.plans.model import build_dim_provider, clean_capacity, resolve_providers
from capwarden.plans.sites import SITE_LINE, service_label
from capwarden.sources.tables import read_registry, stream_table
from capwarden.streaming.capacity import unseen
from capwarden.warehouse.store import shared_root

MAX_SHARE = 0.5
REPORT = ("ingest_ord", "loaded_at", *SITE_LINE, "quantity", "cutoff_date")


def dated_reports(records: DataFrame, providers: DataFrame) -> DataFrame:
    """Capacity records that can be compared: matched to a provider and a site, with readable units and a past cutoff date."""
    units = "num_cantidad_capacidad_instalada"
    readable = C.strip_outer(units).rlike(C.DECIMAL_PATTERN) & ~C.units_out_of_range(units)
    lines = resolve_providers(clean_capacity(records.filter(readable & F.col("c_digo_sede").isNotNull()), ("c_digo_sede", "loaded_at")), providers)
    return lines.filter(F.col("provider_id").isNotNull() & (F.col("cutoff_date") <= F.to_date("loaded_at"))).withColumns({
        "service_group": service_label("service_code"), "service": service_label("service_name")}).select(*REPORT)


def sharp_drops(reports: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Reports with at most ``max_share`` of the units of the one before.

    The one before is, of all that arrived earlier for the same line of a site,
    the one with the latest cutoff date.  Reports about a time before that date
    are corrections of the past and raise no alert.

    Earlier days are summed up in one row each, so a task holds the reports of
    one line and day, however long the line's history is.
    """
    report = F.struct("cutoff_date", "loaded_at", "ingest_ord", "quantity")
    daily, line = [*SITE_LINE, "_day"], list(SITE_LINE)
    so_far = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    dated = reports.withColumn("_day", F.to_date("loaded_at"))
    days = dated.groupBy(*daily).agg(F.max(report).alias("_top"))
    days = days.withColumn("_earlier", F.max("_top").over(so_far(line, ["_day"]))).drop("_top")
    same_day = dated.withColumn("_today", F.max(report).over(so_far(daily, ["loaded_at", "ingest_ord"])))
    before = F.greatest("_today", "_earlier")
    return null_safe_join(same_day, days, daily, "left").withColumn("_before", before).filter(
        (F.col("_before.quantity") > 0) & (F.col("_before.cutoff_date") <= F.col("cutoff_date"))
        & (F.col("quantity") <= F.col("_before.quantity") * F.lit(max_share))).select(
        "ingest_ord", *SITE_LINE, F.col("_before.ingest_ord").alias("previous_ord"),
        F.col("_before.quantity").alias("previous_units"), F.col("quantity").alias("units"))


def start_drop_alerts(stream: DataFrame, providers: DataFrame, out: str, checkpoint: str, max_share: float = MAX_SHARE,
                      available_now: bool = True):
    """Starts the query that stores arriving reports, once each, and writes the alerts of every line they belong to.

    A file that arrives late can change which report came before another, so
    a micro-batch judges the whole history of its lines anew; ``read_alerts``
    takes each line's latest verdict.  Each batch overwrites its own folders
    and reads those of earlier ones only, so a restart neither loses nor
    repeats an alert.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark, mine = batch.sparkSession, f"{out}/reports/batch={batch_id}"
        fresh = unseen(batch, batch_id, [f"{out}/reports"])
        dated_reports(fresh, providers).write.mode("overwrite").parquet(mine)
        stored = spark.read.parquet(f"{out}/reports").filter(F.col("batch") <= batch_id).select(*REPORT)
        touched = spark.read.parquet(mine).select(*SITE_LINE).distinct()
        drops = sharp_drops(null_safe_join(stored, touched, SITE_LINE, "left_semi"), max_share)
        drops.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold by all reports so far."""
    last = spark.read.parquet(f"{out}/reports").groupBy(*SITE_LINE).agg(F.max("batch").alias("_last"))
    alerts = spark.read.parquet(f"{out}/alerts")
    return null_safe_join(alerts, last, SITE_LINE, "inner").filter("batch = _last").drop("batch", "_last")


def run_capacity_drop_alerts(spark: SparkSession, root: str, max_share: float = MAX_SHARE) -> DataFrame:
    """Streams the capacity extract under ``root`` and returns the alerts that it raises."""
    base = f"{shared_root(spark)}/stream-alerts-{uuid.uuid4().hex}"
    start_drop_alerts(stream_table(spark, root, "capacity_reports", specs.CAPACITY_SCHEMA),
                      build_dim_provider(read_registry(spark, root)).checkpoint(), f"{base}/out", f"{base}/checkpoint",
                      max_share).awaitTermination()
    return read_alerts(spark, f"{base}/out")
