"""Quarantined capacity records whose tax id can be repaired, moved to the published fact."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden import specs
from capwarden.functions.cleaning import strip_outer
from capwarden.operators.joins import skew_aware_join
from capwarden.operators.keys import first_per_key
from capwarden.plans.reports import unmatched_tax_id_candidates
from capwarden.sources.tables import read_table
from capwarden.warehouse.increment import LINE_COLUMNS, appended_lines, logged, quarantined_lines
from capwarden.warehouse.refresh import RunLogger, full_refresh
from capwarden.warehouse.store import Warehouse, new_version

REPAIRS = "capacity_repairs"
REPAIR_COLUMNS = ["source_ord", "repaired_by", "provider_id", "quantity", "cutoff_date"]


def _blank(c: str) -> Column:
    return F.coalesce(strip_outer(c) == "", F.lit(True))


def repaired_tax_ids(waiting: DataFrame, providers: DataFrame) -> DataFrame:
    """``(nit_ips, provider_id)`` of tax ids that name a provider once white space and a check digit are gone.

    Where several tax ids of the registry differ by white space only, the one without any is meant.
    """
    known = providers.filter(~_blank("tax_id")).select("tax_id", "provider_id")
    unmatched = waiting.filter(~_blank("nit_ips")).withColumn("provider_id", F.lit(None).cast("long"))
    found = unmatched_tax_id_candidates(unmatched, providers).filter(~_blank("matched_tax_id"))
    exact = known.select(F.col("tax_id").alias("candidate_key"), F.col("provider_id").alias("exact_id"))
    return found.join(exact, "candidate_key", "left").join(known.withColumnRenamed("tax_id", "matched_tax_id"), "matched_tax_id").select(
        "nit_ips", F.coalesce("exact_id", "provider_id").alias("provider_id"))


def providers_of_sites(registry: DataFrame, providers: DataFrame) -> DataFrame:
    """``(c_digo_sede, provider_id)`` by the tax id in each site's first registry record."""
    first = first_per_key(registry.filter(F.col("codigohabilitacionsede").isNotNull()), "codigohabilitacionsede", "staging_id",
                          ["numeroidentificacion"]).filter(~_blank("numeroidentificacion"))
    return skew_aware_join(first, providers.select("tax_id", "provider_id"), "numeroidentificacion", "tax_id", "inner").select(
        F.col("codigohabilitacionsede").alias("c_digo_sede"), "provider_id")


def repair_quarantine(wh: Warehouse, run_ts: dt.datetime | None = None) -> DataFrame:
    """Finds providers for quarantined records and moves these records to the fact; the others stay.

    A tax id written with spaces or a check digit is repaired from the registry.
    A record without a tax id gets that of its site.  One that names an unknown
    tax id stays, also at a known site: it may belong to a provider that is not
    registered yet.  Facts keep their ids and the new ones continue after them;
    fact and rejects are published together.  Where nothing can be repaired,
    nothing is published.

    Returns ``REPAIR_COLUMNS`` for each record that was in the quarantine.
    """
    def run(logger: RunLogger) -> DataFrame:
        started, version = time.monotonic(), new_version()
        at = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rejects, providers = wh.table("rejects"), wh.table("dim_provider")
        # Only records without a tax id need their site.  A record staged twice has the same site both times.
        sites = wh.table("stg_capacity").filter(_blank("nit_ips")).groupBy("ingest_ord").agg(F.first("c_digo_sede", True).alias("c_digo_sede"))
        waiting = wh.checkpoint(quarantined_lines(rejects).join(sites, "ingest_ord", "left"), version, "waiting")

        by_id = repaired_tax_ids(waiting, providers).select(F.col("nit_ips").alias("_nit"), F.col("provider_id").alias("by_id"))
        by_site = providers_of_sites(wh.table("stg_registry"), providers).select(
            F.col("c_digo_sede").alias("_site"), F.col("provider_id").alias("by_site"))
        found = skew_aware_join(skew_aware_join(waiting, by_id, "nit_ips", "_nit"), by_site, "c_digo_sede", "_site")
        lines = wh.checkpoint(found.withColumns({
            "repaired_by": F.when(F.col("by_id").isNotNull(), "tax_id").when(F.col("by_site").isNotNull(), "site"),
            "provider_id": F.coalesce("by_id", "by_site")}).select("reject_id", *LINE_COLUMNS, "repaired_by"), version, "lines")

        moved = lines.filter("provider_id IS NOT NULL")
        n, n_moved = lines.count(), moved.count()
        repairs = lines.withColumnRenamed("ingest_ord", "source_ord").select(*REPAIR_COLUMNS)
        written = {REPAIRS: wh.write_version(REPAIRS, repairs, version)}
        if n_moved:
            kept = rejects.join(moved.select("reject_id"), "reject_id", "left_anti")
            written |= appended_lines(wh, moved.select(*LINE_COLUMNS), kept, version, at)
            if written["rejects"][1] != n - n_moved:
                raise RuntimeError(f"{n} rejects, {n_moved} repaired, but {written['rejects'][1]} left")
            wh.publish(written, version, as_of=wh.as_of())
        wh.drop_work(version)
        logger.append([
            logger.row(specs.TARGET_FACT, n, n_moved, 0, 0, specs.STATUS_OK, "repaired from the quarantine"),
            logger.row(specs.TARGET_REJECTS, n, 0, n - n_moved, 0, specs.STATUS_OK, "still in the quarantine"),
            logger.row(specs.TARGET_GLOBAL, 0, 0, 0, time.monotonic() - started, specs.STATUS_OK, "quarantine repaired")])
        return wh.read(written[REPAIRS][0])

    return logged(wh, run)


def run_quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the extracts under ``root``, then repairs what was quarantined."""
    wh = Warehouse.fresh(spark, "repair")
    full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    return repair_quarantine(wh)
