"""Change handling between the staged extracts and the next extract from the API pages.

The next registry extract is shaped into provider attributes by the same rules
as the provider dimension (first record per tax id, now by ``record_ord``), and
compared with, merged into or versioned against the current dimension.  Every
comparison is an equi-join on the natural key; null keys compare equal where
a row must keep its identity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden import specs
from capwarden.functions import cleaning as C
from capwarden.operators.joins import null_safe_join
from capwarden.operators.keys import dense_ids
from capwarden.plans.model import (PROVIDER_COLUMNS, PROVIDER_SOURCE_COLUMNS, build_dim_provider, clean_capacity,
                                   first_provider_rows, resolve_providers)
from capwarden.sources.feed import land_feed_pages, landed_dataset
from capwarden.sources.tables import read_capacity, read_feed_pages, read_registry, read_run_history

COMPARED = ("legal_nature", "municipality_code", "provider_class", "provider_name")
BASE_VALID_FROM = dt.date(2026, 11, 30)
NEXT_EFFECTIVE = dt.date(2026, 12, 31)


def next_registry(landed: DataFrame) -> DataFrame:
    """Registry records of the next extract with the registry's declared columns."""
    return landed_dataset(landed, specs.REGISTRY_DATASET, specs.REGISTRY_COLUMNS)


def next_capacity(landed: DataFrame) -> DataFrame:
    """Capacity records of the next extract with the capacity extract's declared columns."""
    return landed_dataset(landed, specs.CAPACITY_DATASET, specs.CAPACITY_COLUMNS)


def next_provider_rows(records: DataFrame) -> DataFrame:
    """Provider attributes of the next registry extract, first record per tax id."""
    return first_provider_rows(records, "record_ord")


def landed_providers(landed: DataFrame) -> DataFrame:
    """What providers are made of in the next registry extract, checkpointed, so pages are parsed once for all readers."""
    return next_registry(landed).select("record_ord", "numeroidentificacion", *PROVIDER_SOURCE_COLUMNS).checkpoint()


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def registry_snapshot_diff(current_registry: DataFrame, next_records: DataFrame) -> DataFrame:
    """Tax ids added, removed, or changed in name, class, legal nature or municipality."""
    old = first_provider_rows(current_registry).filter(F.col("tax_id").isNotNull())
    new = next_provider_rows(next_records).filter(F.col("tax_id").isNotNull())
    o = old.select("tax_id", F.lit(True).alias("_old"), *[F.col(c).alias(f"o_{c}") for c in COMPARED])
    n = new.select("tax_id", F.lit(True).alias("_new"), *[F.col(c).alias(f"n_{c}") for c in COMPARED])
    both = o.join(n, "tax_id", "full")
    fields = F.filter(F.array(*[F.when(_differs(F.col(f"o_{c}"), F.col(f"n_{c}")), F.lit(c)) for c in COMPARED]),
                      lambda x: x.isNotNull())
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.size(fields) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (both.select("tax_id", change.alias("change"),
                        F.when(change == "changed", fields).otherwise(empty).alias("changed_fields"))
            .filter(F.col("change").isNotNull()))


def provider_dim_upsert(current: DataFrame, next_records: DataFrame) -> DataFrame:
    """Known tax ids keep their id and take the new attributes; new tax ids get ids after the
    largest existing one, in order of first record; tax ids absent from the extract stay as they are."""
    new = next_provider_rows(next_records)
    attrs = [c for c in PROVIDER_COLUMNS if c not in ("provider_id", "tax_id")]
    cur = current.select(F.col("tax_id").alias("_ct"), "provider_id", *[F.col(a).alias(f"c_{a}") for a in attrs])
    nxt = new.select(F.col("tax_id").alias("_nt"), "record_ord", *[F.col(a).alias(f"n_{a}") for a in attrs])
    joined = cur.join(nxt, cur["_ct"].eqNullSafe(nxt["_nt"]), "full")
    known = joined.filter(F.col("provider_id").isNotNull()).select(
        "provider_id", F.col("_ct").alias("tax_id"),
        *[F.when(F.col("record_ord").isNotNull(), F.col(f"n_{a}")).otherwise(F.col(f"c_{a}")).alias(a)
          for a in attrs])
    top = current.agg(F.coalesce(F.max("provider_id"), F.lit(0)).alias("m")).first().m
    added = dense_ids(joined.filter(F.col("provider_id").isNull()), "record_ord", "_rank").select(
        (F.col("_rank") + F.lit(top)).cast("long").alias("provider_id"), F.col("_nt").alias("tax_id"),
        *[F.col(f"n_{a}").alias(a) for a in attrs])
    return known.unionByName(added).select(*PROVIDER_COLUMNS)


def provider_history_scd2(current: DataFrame, next_records: DataFrame, valid_from=BASE_VALID_FROM,
                          effective=NEXT_EFFECTIVE) -> DataFrame:
    """Type-2 history: a changed tax id closes its open version at ``effective`` and opens version 2."""
    new = next_provider_rows(next_records).filter(F.col("tax_id").isNotNull())
    keep = ["provider_name", "provider_class", "legal_nature", "municipality_code"]
    cur = current.filter(F.col("tax_id").isNotNull()).select("tax_id", *keep)
    nxt = new.select(F.col("tax_id").alias("_nt"), *[F.col(c).alias(f"n_{c}") for c in keep])
    joined = cur.join(nxt, cur["tax_id"] == nxt["_nt"], "full")
    changed = F.col("tax_id").isNotNull() & F.col("_nt").isNotNull() & F.exists(
        F.array(*[_differs(F.col(c), F.col(f"n_{c}")) for c in keep]), lambda x: x)
    d_from, d_eff = F.lit(valid_from).cast("date"), F.lit(effective).cast("date")
    null_date = F.lit(None).cast("date")
    first = joined.filter(F.col("tax_id").isNotNull()).select(
        "tax_id", F.lit(1).alias("version_no"), *keep, d_from.alias("valid_from"),
        F.when(changed, d_eff).otherwise(null_date).alias("valid_to"), (~changed).alias("is_current"))
    opened = joined.filter(changed | F.col("tax_id").isNull()).select(
        F.col("_nt").alias("tax_id"), F.when(F.col("tax_id").isNull(), 1).otherwise(2).alias("version_no"),
        *[F.col(f"n_{c}").alias(c) for c in keep], d_eff.alias("valid_from"), null_date.alias("valid_to"),
        F.lit(True).alias("is_current"))
    nulls = current.filter(F.col("tax_id").isNull()).select(
        "tax_id", F.lit(1).alias("version_no"), *keep, d_from.alias("valid_from"), null_date.alias("valid_to"),
        F.lit(True).alias("is_current"))
    return (first.unionByName(opened).unionByName(nulls)
            .withColumn("version_no", F.col("version_no").cast("int")))


LINE_KEY = ("nit_ips", "c_digo_sede", "nom_grupo_capacidad", "nom_descripcion_capacidad")


def _units_per_line(df: DataFrame) -> DataFrame:
    return df.groupBy(*LINE_KEY).agg(F.sum(C.lenient_int("num_cantidad_capacidad_instalada").cast("long"))
                                      .alias("units"))


def capacity_snapshot_delta(current_capacity: DataFrame, next_records: DataFrame) -> DataFrame:
    """Lines whose installed units differ between the staged extract and the next one."""
    old = _units_per_line(current_capacity.dropDuplicates()).withColumnRenamed("units", "old_units")
    new = _units_per_line(next_records).withColumnRenamed("units", "new_units")
    both = null_safe_join(old, new, LINE_KEY, "inner")
    return (both.filter(F.col("old_units") != F.col("new_units"))
            .select(*LINE_KEY, "old_units", "new_units",
                    (F.col("new_units") - F.col("old_units")).cast("long").alias("delta")))


def last_success_watermark(run_log: DataFrame):
    """Time of the latest completed run summary (success or warnings), or None."""
    ok = run_log.filter((F.col("target") == specs.TARGET_GLOBAL)
                        & F.col("status").isin(specs.STATUS_OK, specs.STATUS_WARN))
    return ok.agg(F.max("logged_at").alias("w")).first().w


def fact_capacity_incremental(registry: DataFrame, capacity: DataFrame, watermark) -> DataFrame:
    """Fact and reject rows of the capacity records landed after ``watermark``.

    The watermark is a literal, so the scan filter reaches the Parquet reader
    and row groups landed earlier are skipped by their statistics."""
    fresh = capacity if watermark is None else capacity.filter(F.col("loaded_at") > C.zoneless_time(watermark))
    resolved = resolve_providers(clean_capacity(fresh), build_dim_provider(registry))
    kind = F.when(F.col("provider_id").isNotNull(), F.lit("fact")).otherwise(F.lit("reject"))
    return resolved.select(kind.alias("kind"), "ingest_ord", "provider_id", "quantity", "cutoff_date")


def staging_append_dedup(current_capacity: DataFrame, next_records: DataFrame) -> DataFrame:
    """Incoming capacity records identical to no staged row and no earlier incoming record.

    Staged and incoming records are grouped together, so each is moved once, and
    copies are reduced before that.
    """
    cols = list(specs.CAPACITY_COLUMNS)
    staged = current_capacity.select(F.lit(None).cast("long").alias("record_ord"), *cols)
    alike = next_records.select("record_ord", *cols).unionByName(staged).groupBy(*cols).agg(
        F.min("record_ord").alias("first_ord"), F.count_if(F.col("record_ord").isNull()).alias("n_staged"))
    return alike.filter("n_staged = 0").select(F.col("first_ord").alias("record_ord"), *cols)


def _landed(spark, root):
    return land_feed_pages(read_feed_pages(spark, root))


def run_registry_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return registry_snapshot_diff(read_registry(spark, root), next_registry(_landed(spark, root)))


def run_provider_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    return provider_dim_upsert(build_dim_provider(read_registry(spark, root)), landed_providers(_landed(spark, root)))


def run_provider_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return provider_history_scd2(build_dim_provider(read_registry(spark, root)), landed_providers(_landed(spark, root)))


def run_capacity_snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    """The records are landed before the comparison, as large pages leave little memory to other tasks beside them."""
    incoming = next_capacity(_landed(spark, root)).select(*LINE_KEY, "num_cantidad_capacidad_instalada").checkpoint()
    return capacity_snapshot_delta(read_capacity(spark, root), incoming)


def run_fact_capacity_incremental(spark: SparkSession, root: str) -> DataFrame:
    watermark = last_success_watermark(read_run_history(spark, root))
    return fact_capacity_incremental(read_registry(spark, root), read_capacity(spark, root), watermark)


def run_staging_append_dedup(spark: SparkSession, root: str) -> DataFrame:
    return staging_append_dedup(read_capacity(spark, root), next_capacity(_landed(spark, root)))

