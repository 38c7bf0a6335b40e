"""Dimensions, capacity fact and quarantine of the capacity warehouse.

The registry gives three dimensions (department, municipality, provider);
the capacity extract is cleaned, resolved to providers by exact tax id, and
split into the fact and the rejects.  "First" always means the lowest landing
position (``ingest_ord``), so every build is deterministic.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.functions import cleaning as C
from capwarden.operators.joins import skew_aware_join
from capwarden.operators.keys import DEFAULT_BUCKET, dense_ids, first_per_key
from capwarden.sources.tables import read_capacity, read_registry

REASON_NULL_TAX_ID = "NIT_NULO_O_VACIO"
REASON_UNKNOWN_TAX_ID = "NIT_NO_EXISTE_EN_REPS"
REASON_NEGATIVE_UNITS = "CANTIDAD_NO_NUMERICA"

CAPACITY_SOURCE = "capacity_reports"


def build_dim_department(registry: DataFrame) -> DataFrame:
    """One row per two-digit department code of the site municipality codes."""
    rows = (registry.filter(F.col("municipiosede").isNotNull())
            .select(C.parent_code("municipiosede").alias("department_code"), "ingest_ord",
                    "departamentodededesc"))
    first = first_per_key(rows, "department_code", "ingest_ord", ["departamentodededesc"])
    return first.select("department_code", C.normalize_text("departamentodededesc").alias("department_name"))


def build_dim_municipality(registry: DataFrame) -> DataFrame:
    """One row per site municipality code exactly as sent (5001 and 05001 stay apart)."""
    rows = registry.filter(F.col("municipiosede").isNotNull()).select("municipiosede", "ingest_ord",
                                                                      "municipiosededesc")
    first = first_per_key(rows, "municipiosede", "ingest_ord", ["municipiosededesc"])
    return first.select(F.col("municipiosede").alias("municipality_code"),
                        C.normalize_text("municipiosededesc").alias("municipality_name"),
                        C.parent_code("municipiosede").alias("department_code"))


def provider_attributes(first: DataFrame, order_col: str = "ingest_ord") -> DataFrame:
    """Cleaned provider attributes from one first registry row per tax id."""
    return first.select(
        order_col,
        F.col("codigoprestador").alias("provider_code"),
        F.col("numeroidentificacion").alias("tax_id"),
        C.normalize_text(C.fill_default("nombreprestador")).alias("provider_name"),
        C.normalize_text(C.fill_default("claseprestador")).alias("provider_class"),
        C.normalize_text(C.fill_default("naturalezajuridica")).alias("legal_nature"),
        F.col("municipiosede").alias("municipality_code"))


PROVIDER_SOURCE_COLUMNS = ["codigoprestador", "nombreprestador", "claseprestador", "naturalezajuridica",
                           "municipiosede"]
PROVIDER_COLUMNS = ["provider_id", "provider_code", "tax_id", "provider_name", "provider_class",
                    "legal_nature", "municipality_code"]


def first_provider_rows(registry: DataFrame, order_col: str = "ingest_ord") -> DataFrame:
    """Cleaned attributes of each tax id's first registry row (tax ids compared exactly; nulls one group)."""
    first = first_per_key(registry, "numeroidentificacion", order_col, PROVIDER_SOURCE_COLUMNS)
    return provider_attributes(first, order_col)


def build_dim_provider(registry: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per registry tax id with dense ids in order of the tax id's first record."""
    keyed = dense_ids(first_provider_rows(registry), "ingest_ord", "provider_id", bucket_size)
    return keyed.select(*PROVIDER_COLUMNS)


def clean_capacity(capacity: DataFrame, extra=()) -> DataFrame:
    """The fields the fact keeps, with units and cutoff date cleaned; ``extra`` source columns ride along."""
    return capacity.select(
        "ingest_ord", "nit_ips", *extra,
        F.col("nom_grupo_capacidad").alias("service_code"),
        F.col("nom_descripcion_capacidad").alias("service_name"),
        C.lenient_int("num_cantidad_capacidad_instalada").alias("quantity"),
        C.lenient_date("fecha_corte").alias("cutoff_date"))


def resolve_providers(cleaned: DataFrame, providers: DataFrame, skew_split: bool = True, attributes=()) -> DataFrame:
    """Left join from tax id to provider id; null and unknown tax ids keep a null id.

    ``attributes`` are columns of the provider that come along, so that reports need no second join.

    The provider side has one row per tax id.  Tax ids holding a large share
    of the lines (a hospital network) and null tax ids are spread over many tasks
    by a salt; adaptive execution may still turn the join into a broadcast when
    the provider side is small.
    """
    lookup = providers.select(F.col("tax_id").alias("_tax_id"), "provider_id", *attributes)
    if skew_split and not cleaned.isStreaming:
        joined = skew_aware_join(cleaned, lookup, "nit_ips", "_tax_id", "left")
    else:
        joined = cleaned.join(lookup, cleaned["nit_ips"] == lookup["_tax_id"], "left")
    return joined.drop("_tax_id")


FACT_COLUMNS = ["capacity_id", "provider_id", "service_code", "service_name", "quantity", "cutoff_date"]
REJECT_COLUMNS = ["reject_id", "reason", "source_table", "payload", "rejected_at"]


def build_fact(resolved: DataFrame, bucket_size: int = DEFAULT_BUCKET, keep_order: bool = False) -> DataFrame:
    """Matched capacity lines, repeats included, numbered 1..n by landing position."""
    matched = resolved.filter(F.col("provider_id").isNotNull())
    keyed = dense_ids(matched, "ingest_ord", "capacity_id", bucket_size)
    return keyed.select(*(FACT_COLUMNS + (["ingest_ord"] if keep_order else [])))


def reject_reason_column() -> Column:
    """Reasons of an unmatched line: null or empty tax id, unknown tax id, negative units."""
    return C.reject_reasons([
        (F.col("nit_ips").isNull() | (F.col("nit_ips") == ""), REASON_NULL_TAX_ID),
        (F.lit(True), REASON_UNKNOWN_TAX_ID),
        (F.col("quantity") < 0, REASON_NEGATIVE_UNITS),
    ])


def reject_payload_column() -> Column:
    return C.row_to_json([
        ("tax_id", F.col("nit_ips")),
        ("service_code", F.col("service_code")),
        ("service_name", F.col("service_name")),
        ("quantity", F.col("quantity")),
        ("cutoff_date", F.col("cutoff_date")),
        ("provider_id", F.lit(None).cast("bigint")),
    ])


def run_time_column(run_ts) -> Column:
    if run_ts is None:
        return F.localtimestamp()
    return C.zoneless_time(run_ts)


def build_rejects(resolved: DataFrame, run_ts=None, source_table: str = CAPACITY_SOURCE,
                  bucket_size: int = DEFAULT_BUCKET, keep_order: bool = False) -> DataFrame:
    """Unmatched capacity lines with reasons, origin, JSON payload and one batch time."""
    unmatched = resolved.filter(F.col("provider_id").isNull())
    keyed = dense_ids(unmatched, "ingest_ord", "reject_id", bucket_size)
    return keyed.select(
        "reject_id", reject_reason_column().alias("reason"), F.lit(source_table).alias("source_table"),
        reject_payload_column().alias("payload"), run_time_column(run_ts).alias("rejected_at"),
        *(["ingest_ord"] if keep_order else []))


class CapacityModel:
    """Lazily built tables of one warehouse run over a registry and a capacity extract."""

    def __init__(self, registry: DataFrame, capacity: DataFrame, run_ts=None,
                 bucket_size: int = DEFAULT_BUCKET, extra=()):
        self.registry = registry
        self.capacity = capacity
        self.run_ts = run_ts
        self.bucket_size = bucket_size
        self.extra = tuple(extra)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, run_ts=None, extra=()) -> "CapacityModel":
        return cls(read_registry(spark, root), read_capacity(spark, root), run_ts, extra=extra)

    @cached_property
    def dim_department(self) -> DataFrame:
        return build_dim_department(self.registry)

    @cached_property
    def dim_municipality(self) -> DataFrame:
        return build_dim_municipality(self.registry)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return build_dim_provider(self.registry, self.bucket_size)

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_capacity(self.capacity, self.extra)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_providers(self.cleaned, self.dim_provider)

    @cached_property
    def resolved_stored(self) -> DataFrame:
        """The resolved lines written once to the shared checkpoint folder.

        Numbering the fact and the rejects reads its input twice each; reading
        a checkpoint instead of recomputing the scan and the lookup keeps that
        cheap and cuts the lineage a lost executor would have to replay.
        """
        return self.resolved.checkpoint()

    @cached_property
    def matched(self) -> DataFrame:
        """Fact rows without their surrogate key, for reports that do not need it."""
        return self.resolved.filter(F.col("provider_id").isNotNull()).select(
            "ingest_ord", "provider_id", "service_code", "service_name", "quantity", "cutoff_date", *self.extra)

    def matched_with(self, *attributes: str) -> DataFrame:
        """Fact rows without their surrogate key, with attributes of their provider from the same join."""
        found = resolve_providers(self.cleaned, self.dim_provider, attributes=attributes)
        return found.filter(F.col("provider_id").isNotNull())

    @cached_property
    def fact_capacity(self) -> DataFrame:
        return build_fact(self.resolved_stored, self.bucket_size)

    @cached_property
    def rejects(self) -> DataFrame:
        return build_rejects(self.resolved_stored, self.run_ts, bucket_size=self.bucket_size)


DEFAULT_RUN_TS = None
DEFAULT_AS_OF = dt.date(2027, 1, 1)


def run_dim_department(spark: SparkSession, root: str) -> DataFrame:
    """Department dimension of the registry under ``root``."""
    return build_dim_department(read_registry(spark, root))


def run_dim_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Municipality dimension of the registry under ``root``."""
    return build_dim_municipality(read_registry(spark, root))


def run_dim_provider(spark: SparkSession, root: str) -> DataFrame:
    """Provider dimension of the registry under ``root``."""
    return build_dim_provider(read_registry(spark, root))


def run_fact_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Capacity fact of the extracts under ``root``."""
    return CapacityModel.from_root(spark, root).fact_capacity


def run_rejects(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Quarantined capacity lines of the extracts under ``root``."""
    return CapacityModel.from_root(spark, root, run_ts).rejects
