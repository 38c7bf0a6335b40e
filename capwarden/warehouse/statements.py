"""DuckDB statements of what the loading jobs return, over the landed tables under their own names."""

from __future__ import annotations

from capwarden import specs
from capwarden.plans.statements import (CAPACITY_TEXT, CLEANED, MODEL_CTES, PAGE_RECORDS, PROVIDER_DIM_UPSERT_SQL,
                                        STAGING_APPEND_DEDUP_SQL, extract, with_model, with_next)

# The next extract's records in place of the landed tables.
SOURCE_TO_WAREHOUSE_SQL = f"""
WITH {PAGE_RECORDS},
provider_sites AS (
  SELECT record_ord AS ingest_ord, {extract(specs.REGISTRY_COLUMNS)} FROM recs WHERE dataset_id = '{specs.REGISTRY_DATASET}'),
capacity_reports AS (
  SELECT record_ord AS ingest_ord, {extract(specs.CAPACITY_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS loaded_at
  FROM recs WHERE dataset_id = '{specs.CAPACITY_DATASET}'),{MODEL_CTES}
SELECT f.capacity_id, p.tax_id, p.provider_name, m.municipality_name, d.department_name, f.service_code, f.service_name,
       f.quantity, f.cutoff_date
FROM fact_capacity f JOIN dim_provider p USING (provider_id)
LEFT JOIN dim_municipality m USING (municipality_code) LEFT JOIN dim_department d USING (department_code)"""

INCREMENTAL_REFRESH_SQL = with_next(f"""
, merged AS ({PROVIDER_DIM_UPSERT_SQL}),
appended AS ({STAGING_APPEND_DEDUP_SQL}),
arrived AS (
  WITH capacity_reports AS (SELECT record_ord AS ingest_ord, NULL AS loaded_at, * EXCLUDE (record_ord) FROM appended),
  {CAPACITY_TEXT},{CLEANED}
  SELECT * FROM cleaned),
looked_at AS (
  SELECT 'quarantined' AS origin, ingest_ord, nit_ips, quantity, cutoff_date FROM reject_rows
  UNION ALL SELECT 'incoming', ingest_ord, nit_ips, quantity, cutoff_date FROM arrived)
SELECT origin, ingest_ord AS source_ord, CASE WHEN m.provider_id IS NULL THEN 'reject' ELSE 'fact' END AS kind,
       m.provider_id, quantity, cutoff_date
FROM looked_at l LEFT JOIN merged m ON l.nit_ips = m.tax_id""").replace("\n\n,", "\n,")

QUARANTINE_REPAIR_SQL = with_model("""
, keys AS (
  SELECT regexp_replace(tax_id, '\\s+', '', 'g') AS key, min(tax_id) AS matched FROM dim_provider WHERE tax_id IS NOT NULL GROUP BY 1),
first_sites AS (
  SELECT codigohabilitacionsede AS site, numeroidentificacion AS tax_id FROM provider_sites WHERE codigohabilitacionsede IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigohabilitacionsede ORDER BY ingest_ord) = 1),
waiting AS (
  SELECT *, coalesce(trim(nit_ips), '') = '' AS blank,
         regexp_replace(regexp_replace(nit_ips, '\\s+', '', 'g'), '-[0-9]$', '') AS key
  FROM reject_rows),
repaired AS (
  SELECT w.*, CASE WHEN w.blank THEN nullif(trim(s.tax_id), '') IS NOT NULL ELSE nullif(trim(k.matched), '') IS NOT NULL END AS found,
         CASE WHEN w.blank THEN s.tax_id WHEN w.key IN (SELECT tax_id FROM dim_provider WHERE tax_id IS NOT NULL) THEN w.key
              ELSE k.matched END AS right_id
  FROM waiting w LEFT JOIN keys k USING (key) LEFT JOIN first_sites s ON s.site = w.c_digo_sede)
SELECT r.ingest_ord AS source_ord, CASE WHEN found AND blank THEN 'site' WHEN found THEN 'tax_id' END AS repaired_by,
       p.provider_id, r.quantity, r.cutoff_date
FROM repaired r LEFT JOIN dim_provider p ON r.found AND p.tax_id = r.right_id""").replace("\n\n,", "\n,")
