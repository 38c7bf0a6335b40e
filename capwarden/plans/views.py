"""The four reporting views over the published model.

Each view is stated once, as SQL with its tables in braces.  The functions
here run it over DataFrames, and the warehouse's catalog keeps it as a
permanent view.  The municipal view adds up the fact per provider first, so
its joins see at most one row per provider and service, never the raw lines
of a large provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from capwarden.functions import cleaning as C
from capwarden.operators.joins import broadcast_if_small
from capwarden.plans.model import DEFAULT_AS_OF, CapacityModel

PROVIDER_PROFILE = """
SELECT provider_name, tax_id, provider_class, legal_nature, service_name, quantity, cutoff_date
FROM {fact} JOIN {providers} USING (provider_id)"""

FRESHNESS_STATUS = f"""
SELECT provider_name, provider_class, service_name, quantity, cutoff_date,
       CASE WHEN cutoff_date < date_sub({{as_of}}, {C.OUTDATED_DAYS}) THEN '{C.LABEL_OUTDATED}'
            WHEN cutoff_date < date_sub({{as_of}}, {C.STALE_DAYS}) THEN '{C.LABEL_NEEDS_UPDATE}'
            ELSE '{C.LABEL_CURRENT}' END AS freshness
FROM {{fact}} JOIN {{providers}} USING (provider_id)"""

CAPACITY_BY_MUNICIPALITY = """
WITH services AS (
  SELECT provider_id, rtrim(upper(service_name)) AS service, min(service_name) AS spelling, sum(quantity) AS units
  FROM {fact} GROUP BY provider_id, service)
SELECT department_name, municipality_name, min(spelling) AS service_name, sum(units) AS total_units,
       count(*) AS provider_count
FROM services JOIN {providers} USING (provider_id) JOIN {municipalities} USING (municipality_code)
     JOIN {departments} USING (department_code)
GROUP BY department_name, municipality_name, service"""

REJECT_SUMMARY = f"""
WITH reasons AS (
  SELECT source_table, reason, count(*) AS reject_count, max(rejected_at) AS last_rejected_at
  FROM {{rejects}} GROUP BY source_table, reason)
SELECT source_table, coalesce(reason, '{C.UNCATEGORIZED}') AS reason, reject_count, last_rejected_at,
       CAST(round(100BD * reject_count / sum(reject_count) OVER (), 2) AS DECIMAL(5,2)) AS percent
FROM reasons"""

VIEWS = {
    "view_provider_profile": PROVIDER_PROFILE,
    "view_freshness_status": FRESHNESS_STATUS,
    "view_capacity_by_municipality": CAPACITY_BY_MUNICIPALITY,
    "view_reject_summary": REJECT_SUMMARY,
}


def service_key(c="service_name"):
    """Grouping key of service names: upper case, trailing spaces removed; accents and leading
    spaces still matter."""
    return F.rtrim(F.upper(F.col(c)))


def view_provider_profile(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Each fact row with its provider's name, tax id, class and legal nature."""
    return fact.sparkSession.sql(PROVIDER_PROFILE, fact=fact, providers=providers)


def view_freshness_status(fact: DataFrame, providers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each fact row with a freshness label from the age of its cutoff date at ``as_of``."""
    return fact.sparkSession.sql(FRESHNESS_STATUS, fact=fact, providers=providers, as_of=F.lit(as_of).cast("date"))


def provider_geography(providers: DataFrame, municipalities: DataFrame, departments: DataFrame) -> DataFrame:
    """provider_id with its first site's municipality and department; providers whose municipality
    is unknown drop out.  The two geography tables are broadcast behind a row-count check."""
    m = broadcast_if_small(municipalities.select("municipality_code", "municipality_name", "department_code"))
    d = broadcast_if_small(departments.select("department_code", "department_name"))
    return (providers.select("provider_id", "municipality_code")
            .join(m, "municipality_code").join(d, "department_code"))


def view_capacity_by_municipality(fact: DataFrame, providers: DataFrame, municipalities: DataFrame,
                                  departments: DataFrame) -> DataFrame:
    """Total units and reporting providers per department name, municipality name and service.

    Service names count as one if they differ in case or trailing spaces only.
    """
    return fact.sparkSession.sql(CAPACITY_BY_MUNICIPALITY, fact=fact, providers=providers, municipalities=municipalities,
                                 departments=departments)


def view_reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per origin and raw reason with count, latest time and percent of all rejects."""
    return rejects.sparkSession.sql(REJECT_SUMMARY, rejects=rejects)


def run_view_provider_profile(spark: SparkSession, root: str) -> DataFrame:
    """Provider profile view over the extracts under ``root``."""
    lines = CapacityModel.from_root(spark, root).matched_with("provider_name", "tax_id", "provider_class", "legal_nature")
    return lines.select("provider_name", "tax_id", "provider_class", "legal_nature", "service_name", "quantity", "cutoff_date")


def run_view_freshness_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freshness view over the extracts under ``root`` at ``as_of``."""
    lines = CapacityModel.from_root(spark, root).matched_with("provider_name", "provider_class")
    return lines.select("provider_name", "provider_class", "service_name", "quantity", "cutoff_date",
                        C.freshness_bucket(C.age_days("cutoff_date", as_of)).alias("freshness"))


def run_view_capacity_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Municipal capacity view over the extracts under ``root``."""
    m = CapacityModel.from_root(spark, root)
    return view_capacity_by_municipality(m.matched, m.dim_provider, m.dim_municipality, m.dim_department)


def run_view_reject_summary(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Reject summary over the extracts under ``root``."""
    return view_reject_summary(CapacityModel.from_root(spark, root, run_ts).rejects)
