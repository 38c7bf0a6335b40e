"""Analytical reports over the capacity model.

Reports that place capacity geographically first reduce the fact to one row
per provider and group (a partial aggregate that collapses even a provider
holding a large share of all lines), then join that small result to the
provider's first-site geography.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from capwarden.functions import cleaning as C
from capwarden.operators.keys import first_per_key
from capwarden.plans.model import DEFAULT_AS_OF, CapacityModel, reject_reason_column
from capwarden.plans.views import provider_geography, service_key
from capwarden.sources.tables import read_capacity, read_registry

BEDS_GROUP = "CAMAS"


def _units(c="quantity"):
    return F.sum(F.col(c).cast("long"))


def capacity_by_department(fact, providers, municipalities, departments) -> DataFrame:
    """Units, reporting providers and lines per department and capacity group as stored."""
    per_provider = (fact.groupBy("provider_id", "service_code")
                    .agg(_units().alias("_units"), F.count(F.lit(1)).alias("_lines")))
    geo = provider_geography(providers, municipalities, departments)
    return (per_provider.join(geo, "provider_id")
            .groupBy("department_code", "service_code")
            .agg(F.min("department_name").alias("department_name"),
                 F.sum("_units").cast("long").alias("total_units"),
                 F.count(F.lit(1)).alias("provider_count"),
                 F.sum("_lines").cast("long").alias("line_count"))
            .select("department_code", "department_name", "service_code", "total_units", "provider_count",
                    "line_count"))


def provider_capacity_totals(fact) -> DataFrame:
    """Per provider and capacity group: units, lines and share of the provider's units."""
    groups = (fact.groupBy("provider_id", "service_code")
              .agg(_units().alias("total_units"), F.count(F.lit(1)).alias("lines")))
    provider_total = F.sum("total_units").over(Window.partitionBy("provider_id"))
    share = F.when(provider_total != 0, F.col("total_units").cast("double") / provider_total.cast("double"))
    return groups.select("provider_id", "service_code", "total_units", "lines", share.alias("share"))


def freshness_by_department(fact, providers, municipalities, departments, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact lines and units per first-site department and freshness label."""
    labelled = fact.select("provider_id", "quantity",
                           C.freshness_bucket(C.age_days("cutoff_date", as_of)).alias("freshness"))
    per_provider = (labelled.groupBy("provider_id", "freshness")
                    .agg(F.count(F.lit(1)).alias("_lines"), _units().alias("_units")))
    geo = provider_geography(providers, municipalities, departments)
    return (per_provider.join(geo, "provider_id").groupBy("department_code", "freshness")
            .agg(F.sum("_lines").cast("long").alias("lines"), F.sum("_units").cast("long").alias("units")))


def rejects_by_reported_department(resolved) -> DataFrame:
    """Rejected lines per reporter-typed department and reason, with their share of that
    department's capacity lines.  One grouped pass counts both; the share window runs over
    the aggregated groups."""
    tagged = resolved.select(
        C.normalize_text("departamento").alias("department"),
        F.when(F.col("provider_id").isNull(), reject_reason_column()).alias("reason"))
    groups = tagged.groupBy("department", "reason").agg(F.count(F.lit(1)).alias("reject_count"))
    dept_total = F.sum("reject_count").over(Window.partitionBy("department"))
    return (groups.select("department", "reason", "reject_count",
                          (F.col("reject_count").cast("double") / dept_total.cast("double")).alias("share"))
            .filter(F.col("reason").isNotNull()))


def multi_site_providers(registry) -> DataFrame:
    """Tax ids whose registry sites lie in more than one (zero-padded) municipality."""
    rows = (registry.filter(F.col("numeroidentificacion").isNotNull())
            .select(F.col("numeroidentificacion").alias("tax_id"), "ingest_ord",
                    C.padded_code("municipiosede").alias("padded")))
    return (rows.groupBy("tax_id")
            .agg(F.count_distinct("padded").alias("municipalities"), F.count(F.lit(1)).alias("site_rows"),
                 F.min(F.struct("ingest_ord", "padded")).alias("_first"))
            .filter(F.col("municipalities") > 1)
            .select("tax_id", "municipalities", "site_rows", F.col("_first.padded").alias("first_municipality")))


ATTRIBUTES = (("provider_name", "nombreprestador"), ("provider_class", "claseprestador"),
              ("legal_nature", "naturalezajuridica"))


def tax_id_conflicts(registry) -> DataFrame:
    """(tax id, attribute) pairs whose registry rows disagree after cleaning, with the kept value."""
    cleaned = registry.filter(F.col("numeroidentificacion").isNotNull()).select(
        F.col("numeroidentificacion").alias("tax_id"), "ingest_ord",
        *[C.normalize_text(C.fill_default(src)).alias(name) for name, src in ATTRIBUTES])
    per_tax = cleaned.groupBy("tax_id").agg(
        *[F.count_distinct(name).alias(f"{name}_n") for name, _ in ATTRIBUTES],
        F.min(F.struct("ingest_ord", *[name for name, _ in ATTRIBUTES])).alias("_first"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(f"{name}_n").alias("variants"),
                 F.col(f"_first.{name}").alias("kept_value")) for name, _ in ATTRIBUTES]))
    return (per_tax.select("tax_id", pairs.alias("p")).select("tax_id", "p.*")
            .filter(F.col("variants") > 1))


def candidate_key(c) -> "F.Column":
    """Tax id with all white space and a trailing '-<digit>' check digit removed."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", ""), r"-[0-9]$", "")


def unmatched_tax_id_candidates(resolved, providers) -> DataFrame:
    """For each rejected non-empty tax id, the registry tax id it matches once cleaned."""
    rejected = (resolved.filter(F.col("provider_id").isNull() & F.col("nit_ips").isNotNull()
                                & (F.col("nit_ips") != ""))
                .groupBy("nit_ips").agg(F.count(F.lit(1)).alias("rejected_rows"))
                .withColumn("candidate_key", candidate_key(F.col("nit_ips"))))
    registry_keys = (providers.filter(F.col("tax_id").isNotNull())
                     .groupBy(F.regexp_replace("tax_id", r"(?U)\s+", "").alias("_key"))
                     .agg(F.min("tax_id").alias("matched_tax_id")))
    return (rejected.join(registry_keys, rejected["candidate_key"] == registry_keys["_key"], "left")
            .select("nit_ips", "candidate_key", "matched_tax_id", F.col("rejected_rows").cast("long")))


def municipality_code_collisions(municipalities) -> DataFrame:
    """Padded municipality codes held by more than one code as sent, with codes and names."""
    grouped = (municipalities.groupBy(C.padded_code("municipality_code").alias("padded_code"))
               .agg(F.array_sort(F.collect_list(F.struct("municipality_code", "municipality_name"))).alias("m"))
               .filter(F.size("m") > 1))
    return grouped.select("padded_code", F.transform("m", lambda r: r["municipality_code"]).alias("codes"),
                          F.transform("m", lambda r: r["municipality_name"]).alias("names"))


def service_name_variants(fact) -> DataFrame:
    """Service names equal once case, outer spaces and accents are folded but spelled apart.

    The fact is reduced to distinct names before accents are folded, so the
    Python step sees each distinct name once."""
    names = fact.groupBy("service_name").agg(F.count(F.lit(1)).alias("_lines"))
    folded = names.select("service_name", "_lines",
                          C.fold_accents(C.normalize_text("service_name")).alias("fold_key"))
    return (folded.groupBy("fold_key")
            .agg(F.count_distinct("service_name").alias("spellings"),
                 F.count_distinct(service_key()).alias("view_groups"),
                 F.sum("_lines").cast("long").alias("lines"))
            .filter(F.col("spellings") > 1))


def top_providers_per_department(fact, providers, municipalities, departments, n: int = 10) -> DataFrame:
    """The ``n`` providers with most installed beds per first-site department."""
    beds = (fact.filter(C.normalize_text("service_code") == BEDS_GROUP)
            .groupBy("provider_id").agg(_units().alias("beds")))
    geo = provider_geography(providers, municipalities, departments)
    ranked = beds.join(geo, "provider_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("department_code")
                                    .orderBy(F.desc("beds"), F.asc("provider_id"))).cast("int"))
    return (ranked.filter(F.col("rank") <= n)
            .join(providers.select("provider_id", "provider_name"), "provider_id")
            .select("department_code", "rank", "provider_id", "provider_name", "beds"))


def quantity_coercion_audit(capacity) -> DataFrame:
    """How the units texts fall into null, digits, out_of_range, negative, fractional and junk."""
    units = "num_cantidad_capacidad_instalada"
    return (capacity.groupBy(C.units_outcome(units).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(C.lenient_int(units).cast("long")).alias("cleaned_units")))


def cutoff_date_parse_audit(capacity) -> DataFrame:
    """Which layout each cutoff text has and whether it names a real day."""
    prefix = F.coalesce(F.col("fecha_corte").startswith(C.CUTOFF_PREFIX.rstrip()), F.lit(False))
    parsed = C.lenient_date("fecha_corte")
    return (capacity.groupBy(C.date_form("fecha_corte").alias("form"), prefix.alias("had_prefix"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(parsed).alias("min_date"), F.max(parsed).alias("max_date")))


def provider_mix_by_department(providers, municipalities, departments) -> DataFrame:
    """Providers per department, legal nature and class."""
    geo = provider_geography(providers, municipalities, departments)
    return (providers.select("provider_id", "legal_nature", "provider_class").join(geo, "provider_id")
            .groupBy("department_code", "legal_nature", "provider_class")
            .agg(F.count(F.lit(1)).alias("providers")))


def department_capacity_share(by_department) -> DataFrame:
    """Each department's percent of the nation's units per capacity group.

    The percent is null where the group's units add up to zero, or where negative
    units leave so small a total that a share has more than three digits.
    """
    total = F.sum("total_units").over(Window.partitionBy("service_code"))
    percent = F.when(total != 0, F.round(F.col("total_units").cast("decimal(38,0)") * F.lit(100) / total, 2)
                     .try_cast("decimal(5,2)"))
    return by_department.select("department_code", "service_code", F.col("total_units").alias("units"),
                                percent.alias("percent"))


def capacity_sites_missing_in_registry(capacity, registry) -> DataFrame:
    """Capacity site codes that no registry site carries, with lines and distinct tax ids."""
    sites = registry.select(F.col("codigohabilitacionsede").alias("c_digo_sede")).filter(
        F.col("c_digo_sede").isNotNull()).distinct()
    per_site = (capacity.filter(F.col("c_digo_sede").isNotNull()).groupBy("c_digo_sede")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("nit_ips").alias("tax_ids")))
    return per_site.join(sites, "c_digo_sede", "left_anti")


def stale_providers(fact, providers, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Providers whose latest report is more than a year before ``as_of`` or undated."""
    per = fact.groupBy("provider_id").agg(F.max("cutoff_date").alias("latest_cutoff"),
                                          F.count(F.lit(1)).alias("lines"))
    days = C.age_days("latest_cutoff", as_of)
    return (per.filter(F.col("latest_cutoff").isNull() | (days > 365))
            .join(providers.select("provider_id", "provider_name"), "provider_id")
            .select("provider_id", "provider_name", "latest_cutoff", days.cast("int").alias("days_old"), "lines"))


def capacity_by_site_municipality(fact_with_site, registry) -> DataFrame:
    """Units per reporting site's own (padded) municipality and capacity group."""
    sites = first_per_key(registry.filter(F.col("codigohabilitacionsede").isNotNull()),
                          "codigohabilitacionsede", "ingest_ord", ["municipiosede"])
    sites = sites.select(F.col("codigohabilitacionsede").alias("c_digo_sede"),
                         C.padded_code("municipiosede").alias("site_municipality"))
    per = (fact_with_site.groupBy("c_digo_sede", "service_code", "provider_id")
           .agg(_units().alias("_units"), F.count(F.lit(1)).alias("_lines")))
    return (per.join(sites, "c_digo_sede", "left")
            .groupBy("site_municipality", "service_code")
            .agg(F.sum("_units").cast("long").alias("units"), F.sum("_lines").cast("long").alias("lines"),
                 F.count_distinct("provider_id").alias("providers")))


def approx_providers_by_municipality(fact, providers, municipalities, departments,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated reporting providers per view group from mergeable HyperLogLog++ sketches."""
    geo = provider_geography(providers, municipalities, departments)
    offered = fact.groupBy("provider_id", service_key().alias("_skey")).agg(F.min("service_name").alias("service_name"))
    return (offered.join(geo, "provider_id")
            .groupBy("department_name", "municipality_name", "_skey")
            .agg(F.min("service_name").alias("service_name"),
                 F.approx_count_distinct("provider_id", rsd).alias("approx_providers"))
            .select("department_name", "municipality_name", "service_name", "approx_providers"))


def approx_quantity_quantiles(fact, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per capacity group (exact count)."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("service_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("service_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def reject_review_sample(rejects, k: int = 20, seed: int = 7) -> DataFrame:
    """Uniform random ``k`` rejects per reason, reproducible for a seed.

    Rows are ordered by a seeded 64-bit hash of their id; the first ``k`` per
    reason form a uniform random subset.  The rank filter lets Spark keep only
    ``k`` rows per reason in every map task before the shuffle."""
    w = Window.partitionBy("reason").orderBy(F.xxhash64(F.lit(seed), "reject_id"), "reject_id")
    return (rejects.select("reject_id", "reason", "payload").withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= k).drop("_r"))


def _model(spark, root, **kw):
    return CapacityModel.from_root(spark, root, **kw)


def _geo_args(m):
    return (m.dim_provider, m.dim_municipality, m.dim_department)


def run_capacity_by_department(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return capacity_by_department(m.matched, *_geo_args(m))


def run_provider_capacity_totals(spark: SparkSession, root: str) -> DataFrame:
    return provider_capacity_totals(_model(spark, root).matched)


def run_freshness_by_department(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, root)
    return freshness_by_department(m.matched, *_geo_args(m), as_of)


def run_rejects_by_reported_department(spark: SparkSession, root: str) -> DataFrame:
    return rejects_by_reported_department(_model(spark, root, extra=("departamento",)).resolved)


def run_multi_site_providers(spark: SparkSession, root: str) -> DataFrame:
    return multi_site_providers(read_registry(spark, root))


def run_tax_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return tax_id_conflicts(read_registry(spark, root))


def run_unmatched_tax_id_candidates(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return unmatched_tax_id_candidates(m.resolved, m.dim_provider)


def run_municipality_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return municipality_code_collisions(_model(spark, root).dim_municipality)


def run_service_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return service_name_variants(_model(spark, root).matched)


def run_top_providers_per_department(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return top_providers_per_department(m.matched, *_geo_args(m))


def run_quantity_coercion_audit(spark: SparkSession, root: str) -> DataFrame:
    return quantity_coercion_audit(read_capacity(spark, root))


def run_cutoff_date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return cutoff_date_parse_audit(read_capacity(spark, root))


def run_provider_mix_by_department(spark: SparkSession, root: str) -> DataFrame:
    return provider_mix_by_department(*_geo_args(_model(spark, root)))


def run_department_capacity_share(spark: SparkSession, root: str) -> DataFrame:
    return department_capacity_share(run_capacity_by_department(spark, root))


def run_capacity_sites_missing_in_registry(spark: SparkSession, root: str) -> DataFrame:
    return capacity_sites_missing_in_registry(read_capacity(spark, root), read_registry(spark, root))


def run_stale_providers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, root)
    return stale_providers(m.matched, m.dim_provider, as_of)


def run_capacity_by_site_municipality(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, extra=("c_digo_sede",))
    return capacity_by_site_municipality(m.matched, m.registry)


def run_approx_providers_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return approx_providers_by_municipality(m.matched, *_geo_args(m))


def run_approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantity_quantiles(_model(spark, root).matched)


def run_reject_review_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 7) -> DataFrame:
    return reject_review_sample(_model(spark, root).rejects, k, seed)



PAYLOAD_SCHEMA = ("tax_id string, service_code string, service_name string, quantity int, cutoff_date date, "
                  "provider_id bigint")


def reject_payload_fields(rejects) -> DataFrame:
    """Rejected records read back from their JSON payload into typed columns."""
    p = F.from_json("payload", PAYLOAD_SCHEMA, {"dateFormat": "yyyy-MM-dd"})
    return rejects.select("reject_id", "reason", p.alias("p")).select(
        "reject_id", "reason", "p.tax_id", "p.service_code", "p.service_name", "p.quantity", "p.cutoff_date")


def run_reject_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return reject_payload_fields(_model(spark, root).rejects)
