"""Entity resolution over the registry and the rejected capacity lines.

* contact clusters: tax ids linked through shared site phones or e-mails;
* name matching: rejected lines resolved to providers by site code, or by
  name and place, when their tax id is missing or wrong.

Both join on exact normalised keys (blocking), never on all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.functions import cleaning as C
from capwarden.operators.graph import connected_components
from capwarden.operators.keys import first_per_key
from capwarden.plans.model import CapacityModel
from capwarden.sources.tables import read_registry

# Accented capitals of Spanish text and their plain letters, for matching keys.
ACCENTED = "ÁÉÍÓÚÜÑ"
PLAIN = "AEIOUUN"


def match_key(c) -> Column:
    """Upper case, accents of Spanish letters removed, white space collapsed and trimmed."""
    up = F.translate(F.upper(c if isinstance(c, Column) else F.col(c)), ACCENTED, PLAIN)
    key = F.trim(F.regexp_replace(up, r"(?U)\s+", " "))
    return F.when(key != "", key)


def contact_edges(registry: DataFrame) -> DataFrame:
    """(tax id, contact) pairs from site phones and site e-mails; phones and e-mails never collide."""
    phone = C.strip_outer("t_lefonosede")
    email = F.lower(C.strip_outer("email_sede"))
    tagged = registry.filter(F.col("numeroidentificacion").isNotNull()).select(
        F.col("numeroidentificacion").alias("node"),
        F.array(F.when(phone != "", F.concat(F.lit("phone:"), phone)),
                F.when(email != "", F.concat(F.lit("email:"), email))).alias("_c"))
    return (tagged.select("node", F.explode("_c").alias("group")).filter(F.col("group").isNotNull()).distinct())


def provider_contact_clusters(registry: DataFrame) -> DataFrame:
    """Tax ids in clusters of two or more linked by shared contacts, with the cluster's smallest id."""
    comp = connected_components(contact_edges(registry))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).filter(F.col("cluster_size") > 1)
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("tax_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def name_matches(resolved: DataFrame, registry: DataFrame, providers: DataFrame) -> DataFrame:
    """Rejected lines with a provider found by site code, else by name and municipality, else by a
    name that only one provider carries.  ``candidates`` counts providers sharing the winning key;
    the smallest provider id among them is proposed."""
    rejected = resolved.filter(F.col("provider_id").isNull()).select(
        "ingest_ord", "nit_ips", "c_digo_sede", match_key("nombre_prestador").alias("name_key"),
        match_key("municipio").alias("place_key"))
    by_tax = providers.select(F.col("tax_id").alias("_tax"), F.col("provider_id").alias("_pid"))
    sites = first_per_key(registry.filter(F.col("codigohabilitacionsede").isNotNull()), "codigohabilitacionsede",
                          "ingest_ord", ["numeroidentificacion"])
    site_hits = (sites.join(by_tax, sites["numeroidentificacion"] == by_tax["_tax"])
                 .select(F.col("codigohabilitacionsede").alias("c_digo_sede"), F.col("_pid").alias("site_pid"),
                         F.lit(1).cast("long").alias("site_n")))
    named = registry.filter(F.col("numeroidentificacion").isNotNull()).select(
        F.col("numeroidentificacion").alias("_tax"), match_key("nombreprestador").alias("name_key"),
        match_key("municipiosededesc").alias("place_key")).join(by_tax, "_tax").distinct()
    by_place = (named.filter(F.col("name_key").isNotNull() & F.col("place_key").isNotNull())
                .groupBy("name_key", "place_key")
                .agg(F.min("_pid").alias("place_pid"), F.count_distinct("_pid").alias("place_n")))
    by_name = (named.filter(F.col("name_key").isNotNull()).groupBy("name_key")
               .agg(F.min("_pid").alias("name_pid"), F.count_distinct("_pid").alias("name_n")))
    joined = (rejected.join(site_hits, "c_digo_sede", "left")
              .join(by_place, ["name_key", "place_key"], "left")
              .join(by_name, "name_key", "left"))
    method = (F.when(F.col("site_pid").isNotNull(), F.lit("site"))
              .when(F.col("place_pid").isNotNull(), F.lit("name_place"))
              .when(F.col("name_n") == 1, F.lit("name")))
    pid = F.coalesce("site_pid", "place_pid", F.when(F.col("name_n") == 1, F.col("name_pid")))
    cand = F.coalesce("site_n", "place_n", "name_n")
    out = joined.select("ingest_ord", "nit_ips", method.alias("method"), pid.alias("provider_id"),
                        cand.alias("candidates")).filter(F.col("method").isNotNull())
    return (out.join(providers.select("provider_id", F.col("tax_id").alias("matched_tax_id")), "provider_id")
            .select("ingest_ord", "nit_ips", "provider_id", "matched_tax_id", "method", "candidates"))


def run_provider_contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Contact clusters of the registry under ``root``."""
    return provider_contact_clusters(read_registry(spark, root))


def run_provider_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Providers proposed for the rejected lines of the extracts under ``root``."""
    m = CapacityModel.from_root(spark, root, extra=("c_digo_sede", "nombre_prestador", "municipio"))
    return name_matches(m.resolved, m.registry, m.dim_provider)
