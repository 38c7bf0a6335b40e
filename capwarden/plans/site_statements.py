"""DuckDB statements of what the jobs on registered sites return, over the landed tables under their own names."""

from __future__ import annotations

from capwarden.plans.statements import normalized, with_model, with_next


def _label(x: str) -> str:
    return f"trim(regexp_replace(strip_accents(upper({x})), '\\s+', ' ', 'g'))"


_CURRENT = f"""
, reports AS (
  SELECT DISTINCT f.provider_id, f.c_digo_sede, {_label("f.service_code")} AS service_group, {_label("f.service_name")} AS service,
         f.quantity, f.ingest_ord, r.loaded_at, CASE WHEN f.cutoff_date <= CAST(r.loaded_at AS DATE) THEN f.cutoff_date END AS cutoff_date
  FROM fact_capacity f JOIN (SELECT DISTINCT ingest_ord, loaded_at FROM capacity_reports) r USING (ingest_ord)),
current_units AS (
  SELECT provider_id, c_digo_sede, service_group, service, quantity AS units, cutoff_date,
         CAST(count(*) OVER (PARTITION BY provider_id, c_digo_sede, service_group, service) AS BIGINT) AS reports
  FROM reports
  QUALIFY row_number() OVER (PARTITION BY provider_id, c_digo_sede, service_group, service
                             ORDER BY cutoff_date DESC NULLS LAST, loaded_at DESC, ingest_ord DESC) = 1),
sites AS (
  SELECT * FROM provider_sites WHERE codigohabilitacionsede IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigohabilitacionsede ORDER BY ingest_ord) = 1)"""


def _tidy(sql: str) -> str:
    return sql.replace("\n\n,", "\n,")


CURRENT_CAPACITY_BY_SITE_SQL = _tidy(with_model(f"""{_CURRENT}
SELECT * FROM current_units"""))

REPORTING_COMPLETENESS_SQL = _tidy(with_model(f"""{_CURRENT},
marked AS (
  SELECT substr(lpad(s.municipiosede, 5, '0'), 1, 2) AS department_code,
         {normalized("coalesce(s.claseprestador, 'NO REPORTA')")} AS provider_class,
         EXISTS (SELECT 1 FROM cleaned c WHERE c.c_digo_sede = s.codigohabilitacionsede) AS reports,
         EXISTS (SELECT 1 FROM cleaned c WHERE c.c_digo_sede = s.codigohabilitacionsede
                 AND c.cutoff_date >= DATE '2027-01-01' - 365) AS is_current
  FROM sites s)
SELECT department_code, provider_class, CAST(count(*) AS BIGINT) AS sites, CAST(count(*) FILTER (reports) AS BIGINT) AS reporting_sites,
       CAST(count(*) FILTER (is_current) AS BIGINT) AS current_sites, count(*) FILTER (is_current) / count(*) AS current_share
FROM marked GROUP BY ALL"""))

SITE_DIRECTORY_SQL = _tidy(with_model(f"""{_CURRENT},
per_service AS (
  SELECT c_digo_sede, service_group, service, CAST(sum(units) AS BIGINT) AS units FROM current_units GROUP BY ALL HAVING sum(units) > 0),
listed AS (
  SELECT c_digo_sede, list({{'service_group': service_group, 'service': service, 'units': units}}
                           ORDER BY service_group NULLS FIRST, service NULLS FIRST) AS services
  FROM per_service GROUP BY 1)
SELECT s.codigohabilitacionsede AS site_code, s.nombresede AS site_name,
       coalesce(p.provider_name, {normalized("coalesce(s.nombreprestador, 'NO REPORTA')")}) AS provider_name,
       m.municipality_name, d.department_name, s.direcci_nsede AS address, s.t_lefonosede AS phone, coalesce(l.services, []) AS services,
       (SELECT max(cutoff_date) FROM current_units c WHERE c.c_digo_sede = s.codigohabilitacionsede) AS last_report
FROM sites s LEFT JOIN dim_provider p ON p.tax_id = s.numeroidentificacion
LEFT JOIN dim_municipality m ON m.municipality_code = s.municipiosede LEFT JOIN dim_department d USING (department_code)
LEFT JOIN listed l ON l.c_digo_sede = s.codigohabilitacionsede"""))

SITE_CLOSURE_IMPACT_SQL = _tidy(with_next(f"""{_CURRENT},
placed AS (
  SELECT lpad(s.municipiosede, 5, '0') AS municipality_code, c.service_group, c.c_digo_sede, c.units,
         s.codigohabilitacionsede IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM next_registry n WHERE n.codigohabilitacionsede = s.codigohabilitacionsede) AS closed
  FROM current_units c LEFT JOIN sites s ON s.codigohabilitacionsede = c.c_digo_sede WHERE c.units > 0)
SELECT municipality_code, service_group, CAST(count(DISTINCT c_digo_sede) FILTER (closed) AS BIGINT) AS closed_sites,
       CAST(sum(units) FILTER (closed) AS BIGINT) AS lost_units,
       CAST(coalesce(sum(units) FILTER (NOT closed), 0) AS BIGINT) AS remaining_units
FROM placed GROUP BY ALL HAVING count(*) FILTER (closed) > 0"""))

CAPACITY_DROP_ALERTS_SQL = _tidy(with_model(f"""
, dated AS (
  SELECT DISTINCT f.ingest_ord, f.provider_id, f.c_digo_sede, {_label("f.service_code")} AS service_group,
         {_label("f.service_name")} AS service, f.quantity, f.cutoff_date, t.loaded_at
  FROM fact_capacity f JOIN cap_text t USING (ingest_ord)
  WHERE f.c_digo_sede IS NOT NULL AND f.cutoff_date <= CAST(t.loaded_at AS DATE)
        AND regexp_full_match(t.u, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND try_cast(t.u AS DOUBLE) > -2147483649 AND try_cast(t.u AS DOUBLE) < 2147483648),
pairs AS (
  SELECT a.*, b.ingest_ord AS previous_ord, b.quantity AS previous_units, b.cutoff_date AS previous_date
  FROM dated a JOIN dated b ON a.provider_id = b.provider_id AND a.c_digo_sede = b.c_digo_sede
       AND a.service_group IS NOT DISTINCT FROM b.service_group AND a.service IS NOT DISTINCT FROM b.service
       AND (b.loaded_at < a.loaded_at OR (b.loaded_at = a.loaded_at AND b.ingest_ord < a.ingest_ord))
  QUALIFY row_number() OVER (PARTITION BY a.ingest_ord ORDER BY b.cutoff_date DESC, b.loaded_at DESC, b.ingest_ord DESC) = 1)
SELECT ingest_ord, provider_id, c_digo_sede, service_group, service, previous_ord, previous_units, quantity AS units
FROM pairs WHERE previous_units > 0 AND previous_date <= cutoff_date AND quantity <= 0.5 * previous_units"""))
