"""Single building blocks of the warehouse run, each as its own job over the whole extracts.

They expose what one rule or join does to every row, which is what a data team
looks at when a number in a report is questioned: the cleaned text next to
the raw text, the parsed units and dates, the tax-id lookup, the snowflake
join and its orphans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from capwarden.functions import cleaning as C
from capwarden.operators.joins import broadcast_if_small
from capwarden.plans.model import DEFAULT_AS_OF, CapacityModel, reject_payload_column
from capwarden.sources.tables import read_capacity, read_registry


def normalized_names(registry: DataFrame) -> DataFrame:
    """Raw and normalised provider, department and municipality names of every registry row."""
    return registry.select(
        "ingest_ord", "nombreprestador", C.normalize_text("nombreprestador").alias("provider_name"),
        "departamentodededesc", C.normalize_text("departamentodededesc").alias("department_name"),
        "municipiosededesc", C.normalize_text("municipiosededesc").alias("municipality_name"))


def parent_codes(registry: DataFrame) -> DataFrame:
    """Site municipality code of every registry row with its department code."""
    return registry.select("ingest_ord", "municipiosede", C.parent_code("municipiosede").alias("department_code"))


def filled_defaults(registry: DataFrame) -> DataFrame:
    """Provider attributes with missing values replaced by the fill label (empty text kept)."""
    return registry.select(
        "ingest_ord", *[C.fill_default(c).alias(c) for c in ("nombreprestador", "claseprestador", "naturalezajuridica")])


def parsed_units(capacity: DataFrame) -> DataFrame:
    """Units text, its class and the integer it loads as, for every capacity row."""
    u = "num_cantidad_capacidad_instalada"
    return capacity.select("ingest_ord", u, C.units_outcome(u).alias("outcome"), C.lenient_int(u).alias("quantity"))


def parsed_dates(capacity: DataFrame) -> DataFrame:
    """Cutoff text, its layout and the date it loads as, for every capacity row."""
    return capacity.select("ingest_ord", "fecha_corte", C.date_form("fecha_corte").alias("form"),
                           C.lenient_date("fecha_corte").alias("cutoff_date"))


def cutoff_ages(capacity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days from each capacity row's cutoff date to ``as_of``, with its freshness label."""
    d = C.lenient_date("fecha_corte")
    age = C.age_days(d, as_of)
    return capacity.select("ingest_ord", d.alias("cutoff_date"), age.alias("age_days"),
                           C.freshness_bucket(age).alias("freshness"))


def payloads(resolved: DataFrame) -> DataFrame:
    """JSON payload of the cleaned fields of every capacity row."""
    return resolved.select("ingest_ord", reject_payload_column().alias("payload"))


def resolved_lines(resolved: DataFrame) -> DataFrame:
    """Every capacity row with the provider its tax id resolves to, split into valid and rejected."""
    return resolved.select("ingest_ord", "nit_ips", "provider_id",
                           F.col("provider_id").isNotNull().alias("valid"))


def fact_geography(fact: DataFrame, municipalities: DataFrame, departments: DataFrame) -> DataFrame:
    """Each fact row, with the municipality code of its provider, through the snowflake: municipality and department."""
    places = broadcast_if_small(municipalities.join(departments, "department_code"))
    return fact.join(places, "municipality_code").select(
        "ingest_ord", "provider_id", "municipality_code", "municipality_name", "department_code", "department_name",
        "service_code", "service_name", "quantity")


def orphan_facts(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Fact rows whose provider id has no provider row."""
    return fact.join(providers.select("provider_id"), "provider_id", "left_anti")


def not_null_checks(providers: DataFrame, fact: DataFrame) -> DataFrame:
    """Null provider names and null fact provider ids, with their status."""
    names = providers.agg(F.count_if(F.col("provider_name").isNull()).alias("observed")).select(
        F.lit("dim_provider.provider_name").alias("column_name"), "observed")
    keys = fact.agg(F.count_if(F.col("provider_id").isNull()).alias("observed")).select(
        F.lit("fact_capacity.provider_id").alias("column_name"), "observed")
    out = names.unionByName(keys)
    return out.withColumn("status", F.when(F.col("observed") > 0, "FAILED").otherwise("PASSED"))


def run_normalized_names(spark: SparkSession, root: str) -> DataFrame:
    return normalized_names(read_registry(spark, root))


def run_parent_codes(spark: SparkSession, root: str) -> DataFrame:
    return parent_codes(read_registry(spark, root))


def run_filled_defaults(spark: SparkSession, root: str) -> DataFrame:
    return filled_defaults(read_registry(spark, root))


def run_parsed_units(spark: SparkSession, root: str) -> DataFrame:
    return parsed_units(read_capacity(spark, root))


def run_parsed_dates(spark: SparkSession, root: str) -> DataFrame:
    return parsed_dates(read_capacity(spark, root))


def run_cutoff_ages(spark: SparkSession, root: str) -> DataFrame:
    return cutoff_ages(read_capacity(spark, root))


def run_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads(CapacityModel.from_root(spark, root).resolved)


def run_resolved_lines(spark: SparkSession, root: str) -> DataFrame:
    return resolved_lines(CapacityModel.from_root(spark, root).resolved)


def run_cleaned_capacity(spark: SparkSession, root: str) -> DataFrame:
    """The capacity fields the fact keeps, under their English names, units and dates cleaned."""
    return CapacityModel.from_root(spark, root).cleaned


def run_fact_geography(spark: SparkSession, root: str) -> DataFrame:
    m = CapacityModel.from_root(spark, root)
    return fact_geography(m.matched_with("municipality_code"), m.dim_municipality, m.dim_department)


def run_orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    m = CapacityModel.from_root(spark, root)
    return orphan_facts(m.fact_capacity, m.dim_provider)


def run_not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    m = CapacityModel.from_root(spark, root)
    return not_null_checks(m.dim_provider, m.matched)
