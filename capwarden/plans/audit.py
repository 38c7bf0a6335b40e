"""Profiles of the raw extracts and the checks of a warehouse build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from capwarden.functions import cleaning as C
from capwarden.operators import profiling as P, quality as Q
from capwarden.plans.model import CapacityModel
from capwarden.sources.tables import read_table

RAW_EXTRACTS = ("provider_sites", "capacity_reports")
RAW_TABLES = ("provider_sites", "capacity_reports", "feed_pages", "run_history")

# Declared text lengths checked before publishing, per core table.
BOUNDED_COLUMNS = (
    ("dim_department", {"department_name": 150}),
    ("dim_municipality", {"municipality_name": 150}),
    ("dim_provider", {"provider_name": 255, "provider_class": 100, "legal_nature": 100, "tax_id": 20}),
    ("fact_capacity", {"service_code": 100, "service_name": 500}),
)
UNITS_COLUMN = "num_cantidad_capacidad_instalada"


def _raw(spark, root, names):
    return {n: read_table(spark, root, n) for n in names}


def run_profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and stored column count of each raw table."""
    return P.profile_shape(_raw(spark, root, RAW_TABLES))


def run_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both raw extracts, and how many lack the tax id, place, units or date that a load needs."""
    missing = lambda c: F.coalesce(F.trim(F.col(c)), F.lit("")) == ""
    return P.count_rows({
        "provider_sites": (read_table(spark, root, "provider_sites"), {
            "without tax id": missing("numeroidentificacion"), "without municipality": missing("municipiosede")}),
        "capacity_reports": (read_table(spark, root, "capacity_reports"), {
            "without tax id": missing("nit_ips"), "without units": missing(UNITS_COLUMN),
            "without cutoff date": missing("fecha_corte")}),
    })


def run_profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of the two raw extracts."""
    return P.profile_nulls(_raw(spark, root, RAW_EXTRACTS))


def run_top_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Ten columns with most nulls per raw extract."""
    return P.top_null_columns(P.profile_nulls(_raw(spark, root, RAW_EXTRACTS)))


def run_profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated records per raw extract, over all columns and over source columns only."""
    return P.profile_duplicates(_raw(spark, root, RAW_EXTRACTS))


def run_dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Capacity extract with whole-row repeats reduced to one copy."""
    return P.dedup_exact(read_table(spark, root, "capacity_reports"))


def primary_key_check(m: CapacityModel) -> DataFrame:
    return Q.check_primary_key([
        ("dim_department", m.dim_department, "department_code"),
        ("dim_municipality", m.dim_municipality, "municipality_code"),
        ("dim_provider", m.dim_provider, "provider_id"),
        ("fact_capacity", m.fact_capacity, "capacity_id"),
        ("rejects", m.rejects, "reject_id"),
    ])


def foreign_key_check(m: CapacityModel, fact: DataFrame | None = None) -> DataFrame:
    fact = m.matched if fact is None else fact
    return Q.check_foreign_keys([
        ("dim_municipality.department_code", m.dim_municipality, "department_code", m.dim_department,
         "department_code"),
        ("dim_provider.municipality_code", m.dim_provider, "municipality_code", m.dim_municipality,
         "municipality_code"),
        ("fact_capacity.provider_id", fact, "provider_id", m.dim_provider, "provider_id"),
    ])


def units_bound(capacity: DataFrame) -> DataFrame:
    over = capacity.agg(F.count_if(C.units_out_of_range(UNITS_COLUMN)).cast("long").alias("over_limit"))
    return over.select(F.lit(f"capacity_reports.{UNITS_COLUMN}").alias("column_name"),
                       F.lit(C.INT_MAX).cast("long").alias("limit_value"), "over_limit")


def bounds_check(m: CapacityModel, tables: dict | None = None) -> DataFrame:
    tables = tables or {"dim_department": m.dim_department, "dim_municipality": m.dim_municipality,
                        "dim_provider": m.dim_provider, "fact_capacity": m.matched}
    frames = [Q.check_lengths(name, tables[name], limits) for name, limits in BOUNDED_COLUMNS]
    frames.append(units_bound(m.capacity))
    return Q.with_bound_status(P.union_all(frames))


def gate(m: CapacityModel) -> DataFrame:
    return Q.quality_gate(m.dim_provider, m.matched, m.resolved.filter(F.col("provider_id").isNull()), m.capacity)


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key check of the five core tables built from the extracts under ``root``."""
    return primary_key_check(CapacityModel.from_root(spark, root))


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reference check of the three snowflake edges."""
    return foreign_key_check(CapacityModel.from_root(spark, root))


def run_check_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Whether every line of the fact has its provider, as one check row."""
    m = CapacityModel.from_root(spark, root)
    return Q.check_orphans(m.matched, m.dim_provider)


def run_check_column_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Declared text lengths and the 32-bit unit range."""
    return bounds_check(CapacityModel.from_root(spark, root))


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Orphans, null provider names, row balance and the verdict."""
    return gate(CapacityModel.from_root(spark, root))

