"""DuckDB statements of what the coverage and history jobs return, over the landed tables under their own names."""

from __future__ import annotations

from capwarden.plans.statements import CAPACITY_TEXT, CLEANED, normalized, with_model

# Archived extracts cleaned by the fact's rules, with their time.
_ARCHIVE = f"""
archive AS (
  WITH capacity_reports AS (
    SELECT extract_ord AS ingest_ord, extracted_at AS loaded_at, NULL AS departamento, * EXCLUDE (extract_ord, extracted_at)
    FROM capacity_extracts),{CAPACITY_TEXT},{CLEANED}
  SELECT loaded_at AS extracted_at, * EXCLUDE (loaded_at) FROM cleaned),
times AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
  FROM (SELECT DISTINCT extracted_at FROM capacity_extracts))"""

_ARCHIVED_FACTS = """
archived_facts AS (
  SELECT a.extracted_at, p.provider_id, a.quantity FROM archive a JOIN dim_provider p ON a.nit_ips = p.tax_id)"""

PROVIDER_CAPACITY_TREND_SQL = with_model(f"""
,{_ARCHIVE},{_ARCHIVED_FACTS},
grid AS (SELECT * FROM (SELECT DISTINCT provider_id FROM archived_facts), times),
units AS (
  SELECT g.provider_id, g.extracted_at, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
  FROM grid g LEFT JOIN archived_facts f ON f.provider_id = g.provider_id AND f.extracted_at = g.extracted_at GROUP BY ALL)
SELECT provider_id, extracted_at, tax_id, provider_name, units,
       lag(units) OVER w AS previous_units, units - lag(units) OVER w AS change
FROM units JOIN dim_provider USING (provider_id) WINDOW w AS (PARTITION BY provider_id ORDER BY extracted_at)""").replace("\n\n,", "\n,")

VERSION_CLEANUP_SQL = with_model(f"""
,{_ARCHIVE},{_ARCHIVED_FACTS}
SELECT t.extracted_at, CAST(count(f.provider_id) AS BIGINT) AS row_count, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_units,
       t.next_at IS NULL AS is_current
FROM times t LEFT JOIN archived_facts f ON t.extracted_at = f.extracted_at
WHERE t.n > (SELECT max(n) - 3 FROM times) GROUP BY ALL""").replace("\n\n,", "\n,")

WAREHOUSE_ROLLBACK_SQL = with_model(f"""
,{_ARCHIVE}
SELECT CAST(row_number() OVER (ORDER BY a.ingest_ord) AS BIGINT) AS capacity_id, p.provider_id, a.service_code, a.service_name,
       a.quantity, a.cutoff_date
FROM archive a JOIN dim_provider p ON a.nit_ips = p.tax_id
WHERE a.extracted_at = (SELECT max(extracted_at) FROM times WHERE extracted_at <= TIMESTAMP '2025-01-15 00:00:00')""").replace("\n\n,", "\n,")

CAPACITY_LINE_HISTORY_SQL = f"""
WITH {_ARCHIVE},
lines AS (
  SELECT nit_ips, c_digo_sede, {normalized("service_code")} AS service_code, {normalized("service_name")} AS service_name,
         extracted_at, CAST(sum(quantity) AS BIGINT) AS units
  FROM archive GROUP BY ALL),
marked AS (
  SELECT l.*, t.n, t.next_at,
         CASE WHEN lag(t.n) OVER w = t.n - 1 AND lag(l.units) OVER w = l.units THEN 0 ELSE 1 END AS starts
  FROM lines l JOIN times t USING (extracted_at)
  WINDOW w AS (PARTITION BY nit_ips, c_digo_sede, service_code, service_name ORDER BY t.n)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY nit_ips, c_digo_sede, service_code, service_name ORDER BY n) AS period FROM marked)
SELECT nit_ips, c_digo_sede, service_code, service_name, min(extracted_at) AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM times) THEN max(next_at) END AS valid_to, any_value(units) AS units
FROM numbered GROUP BY nit_ips, c_digo_sede, service_code, service_name, period"""

_PLACES = f"""
, people AS (
  SELECT lpad(municipality_code, 5, '0') AS code, arg_max(population, (year, population_id)) AS inhabitants
  FROM municipality_population WHERE population IS NOT NULL AND year <= 2026 GROUP BY 1),
sites AS (
  SELECT codigohabilitacionsede AS c_digo_sede, lpad(arg_min(coalesce(municipiosede, ''), ingest_ord), 5, '0') AS code
  FROM provider_sites WHERE codigohabilitacionsede IS NOT NULL GROUP BY 1),
placed AS (
  SELECT nullif(s.code, '00000') AS code, {normalized("f.service_code")} AS service_group, f.quantity
  FROM fact_capacity f LEFT JOIN sites s USING (c_digo_sede))"""

CAPACITY_PER_INHABITANT_SQL = with_model(f"""{_PLACES},
units AS (
  SELECT code, sum(CASE WHEN service_group = 'CAMAS' THEN quantity ELSE 0 END) AS beds,
         sum(CASE WHEN service_group = 'CONSULTORIOS' THEN quantity ELSE 0 END) AS offices
  FROM placed WHERE code IS NOT NULL AND service_group IN ('CAMAS', 'CONSULTORIOS') GROUP BY 1),
towns AS (SELECT code, inhabitants, coalesce(beds, 0) AS beds, coalesce(offices, 0) AS offices FROM people FULL JOIN units USING (code)),
both_levels AS (
  SELECT 'municipality' AS level, code AS place_code, inhabitants, beds, offices FROM towns
  UNION ALL SELECT 'department', code[1:2], sum(inhabitants), sum(beds), sum(offices) FROM towns GROUP BY 2)
SELECT level, place_code, CAST(inhabitants AS BIGINT) AS inhabitants, CAST(beds AS BIGINT) AS beds, CAST(offices AS BIGINT) AS offices,
       CAST(beds * 10000 AS DOUBLE) / nullif(inhabitants, 0) AS beds_per_10000,
       CAST(offices * 10000 AS DOUBLE) / nullif(inhabitants, 0) AS offices_per_10000
FROM both_levels""").replace("\n\n,", "\n,")

SERVICE_COVERAGE_GAPS_SQL = with_model(f"""{_PLACES},
wanted AS (SELECT DISTINCT service_group FROM placed WHERE service_group IS NOT NULL),
counted AS (SELECT * FROM placed WHERE quantity > 0 AND code IS NOT NULL)
SELECT p.code AS municipality_code, w.service_group, p.inhabitants,
       CAST(coalesce((SELECT sum(quantity) FROM counted c WHERE c.code[1:2] = p.code[1:2] AND c.service_group = w.service_group), 0)
            AS BIGINT) AS department_units
FROM people p, wanted w
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.code = p.code AND c.service_group = w.service_group)""").replace("\n\n,", "\n,")
