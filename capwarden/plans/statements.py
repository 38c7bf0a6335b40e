"""DuckDB statements that state what the model queries return.

They run over the landed tables registered as views under their own names
(``provider_sites``, ``capacity_reports``, ``feed_pages``, ``run_history``)
and are used by the test-suite to check the Spark plans row for row.  Shared
steps are written once as common table expressions and composed here.
"""

from __future__ import annotations

from capwarden import specs

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def normalized(x: str) -> str:
    return _STRIP.format(x=f"upper({x})")


_REGISTRY_FIRST = """
reg_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY numeroidentificacion ORDER BY ingest_ord) AS rn
    FROM provider_sites) WHERE rn = 1
)"""

_DIM_PROVIDER = f"""
dim_provider AS (
  SELECT CAST(row_number() OVER (ORDER BY ingest_ord) AS BIGINT) AS provider_id,
         codigoprestador AS provider_code, numeroidentificacion AS tax_id,
         {normalized("coalesce(nombreprestador, 'NO REPORTA')")} AS provider_name,
         {normalized("coalesce(claseprestador, 'NO REPORTA')")} AS provider_class,
         {normalized("coalesce(naturalezajuridica, 'NO REPORTA')")} AS legal_nature,
         municipiosede AS municipality_code
  FROM reg_first
)"""

_DIM_DEPARTMENT = f"""
dim_department AS (
  SELECT department_code, {normalized("departamentodededesc")} AS department_name FROM (
    SELECT substr(lpad(municipiosede, 5, '0'), 1, 2) AS department_code, departamentodededesc,
           row_number() OVER (PARTITION BY substr(lpad(municipiosede, 5, '0'), 1, 2) ORDER BY ingest_ord) AS rn
    FROM provider_sites WHERE municipiosede IS NOT NULL) WHERE rn = 1
)"""

_DIM_MUNICIPALITY = f"""
dim_municipality AS (
  SELECT municipiosede AS municipality_code, {normalized("municipiosededesc")} AS municipality_name,
         substr(lpad(municipiosede, 5, '0'), 1, 2) AS department_code FROM (
    SELECT municipiosede, municipiosededesc,
           row_number() OVER (PARTITION BY municipiosede ORDER BY ingest_ord) AS rn
    FROM provider_sites WHERE municipiosede IS NOT NULL) WHERE rn = 1
)"""

_UNITS = """CASE WHEN regexp_full_match(u, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND try_cast(u AS DOUBLE) > -2147483649 AND try_cast(u AS DOUBLE) < 2147483648
             THEN CAST(trunc(try_cast(u AS DOUBLE)) AS INTEGER) ELSE 0 END"""

_DATE = """coalesce(
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?')
           THEN try_cast(regexp_extract(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS DATE) END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(d, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]')
           THEN CAST(try_strptime(d, '%b %d %Y %I:%M%p') AS DATE) END)"""

CAPACITY_TEXT = """
cap_text AS (
  SELECT *, regexp_replace(num_cantidad_capacidad_instalada, '^\\s+|\\s+$', '', 'g') AS u,
         trim(regexp_replace(replace(fecha_corte, 'Fecha corte REPS: ', ''), '\\s+', ' ', 'g')) AS d
  FROM capacity_reports
)"""

CLEANED = f"""
cleaned AS (
  SELECT ingest_ord, loaded_at, nit_ips, departamento, c_digo_sede, nom_grupo_capacidad AS service_code,
         nom_descripcion_capacidad AS service_name, {_UNITS} AS quantity, {_DATE} AS cutoff_date
  FROM cap_text
)"""

_RESOLVED = """
resolved AS (
  SELECT c.*, p.provider_id FROM cleaned c LEFT JOIN dim_provider p ON c.nit_ips = p.tax_id
)"""

_FACT = """
fact_capacity AS (
  SELECT CAST(row_number() OVER (ORDER BY ingest_ord) AS BIGINT) AS capacity_id, provider_id, service_code,
         service_name, quantity, cutoff_date, ingest_ord, c_digo_sede
  FROM resolved WHERE provider_id IS NOT NULL
)"""

_REJECT_ROWS = """
reject_rows AS (
  SELECT CAST(row_number() OVER (ORDER BY ingest_ord) AS BIGINT) AS reject_id,
         concat_ws(' | ', CASE WHEN nit_ips IS NULL OR nit_ips = '' THEN 'NIT_NULO_O_VACIO' END,
                   'NIT_NO_EXISTE_EN_REPS', CASE WHEN quantity < 0 THEN 'CANTIDAD_NO_NUMERICA' END) AS reason,
         *
  FROM resolved WHERE provider_id IS NULL
)"""

_GEO = """
geo AS (
  SELECT p.provider_id, m.municipality_code, m.municipality_name, d.department_code, d.department_name
  FROM dim_provider p JOIN dim_municipality m ON p.municipality_code = m.municipality_code
  JOIN dim_department d ON m.department_code = d.department_code
)"""

MODEL_CTES = ",".join([_REGISTRY_FIRST, _DIM_PROVIDER, _DIM_DEPARTMENT, _DIM_MUNICIPALITY, CAPACITY_TEXT,
                       CLEANED, _RESOLVED, _FACT, _REJECT_ROWS, _GEO])


def with_model(select: str) -> str:
    return f"WITH {MODEL_CTES}\n{select}"


DIM_DEPARTMENT_SQL = with_model("SELECT department_code, department_name FROM dim_department")
DIM_MUNICIPALITY_SQL = with_model("SELECT municipality_code, municipality_name, department_code FROM dim_municipality")
DIM_PROVIDER_SQL = with_model("SELECT * FROM dim_provider")
FACT_CAPACITY_SQL = with_model(
    "SELECT capacity_id, provider_id, service_code, service_name, quantity, cutoff_date FROM fact_capacity")


def rejects_sql(run_ts: str) -> str:
    """Quarantine with a fixed batch time, written as a timestamp literal."""
    return with_model(f"""
SELECT reject_id, reason, 'capacity_reports' AS source_table,
       '{{"tax_id":' || coalesce(to_json(nit_ips)::VARCHAR, 'null') ||
       ',"service_code":' || coalesce(to_json(service_code)::VARCHAR, 'null') ||
       ',"service_name":' || coalesce(to_json(service_name)::VARCHAR, 'null') ||
       ',"quantity":' || CAST(quantity AS VARCHAR) ||
       ',"cutoff_date":' || coalesce('"' || strftime(cutoff_date, '%Y-%m-%d') || '"', 'null') ||
       ',"provider_id":null}}' AS payload,
       TIMESTAMP '{run_ts}' AS rejected_at
FROM reject_rows""")


VIEW_PROVIDER_PROFILE_SQL = with_model("""
SELECT p.provider_name, p.tax_id, p.provider_class, p.legal_nature, f.service_name, f.quantity, f.cutoff_date
FROM fact_capacity f JOIN dim_provider p USING (provider_id)""")

VIEW_FRESHNESS_STATUS_SQL = with_model("""
SELECT p.provider_name, p.provider_class, f.service_name, f.quantity, f.cutoff_date,
       CASE WHEN date_diff('day', f.cutoff_date, DATE '2027-01-01') > 365 THEN 'Información Desactualizada'
            WHEN date_diff('day', f.cutoff_date, DATE '2027-01-01') > 180 THEN 'Requiere Actualización'
            ELSE 'Información Vigente' END AS freshness
FROM fact_capacity f JOIN dim_provider p USING (provider_id)""")

VIEW_CAPACITY_BY_MUNICIPALITY_SQL = with_model("""
SELECT g.department_name, g.municipality_name, min(f.service_name) AS service_name,
       CAST(sum(f.quantity) AS BIGINT) AS total_units, CAST(count(DISTINCT f.provider_id) AS BIGINT) AS provider_count
FROM fact_capacity f JOIN geo g USING (provider_id)
GROUP BY g.department_name, g.municipality_name, rtrim(upper(f.service_name), ' ')""")


def view_reject_summary_sql(run_ts: str) -> str:
    return with_model(f"""
SELECT 'capacity_reports' AS source_table, coalesce(reason, 'Error no categorizado') AS reason,
       CAST(count(*) AS BIGINT) AS reject_count, TIMESTAMP '{run_ts}' AS last_rejected_at,
       CAST(round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS DECIMAL(5,2)) AS percent
FROM reject_rows GROUP BY reason""")


_REGISTRY_ALL = ("ingest_ord",) + specs.REGISTRY_COLUMNS + ("loaded_at",)
_CAPACITY_ALL = ("ingest_ord",) + specs.CAPACITY_COLUMNS + ("loaded_at",)
_EXTRACTS = (("provider_sites", _REGISTRY_ALL), ("capacity_reports", _CAPACITY_ALL))

PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in (("provider_sites", 24), ("capacity_reports", 22), ("feed_pages", 8), ("run_history", 9)))

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{counted}' AS counted, count(*) AS row_count FROM {t}"
    + (f" WHERE trim(coalesce({c}, '')) = ''" if c else "")
    for t, counted, c in (
        ("provider_sites", "all rows", None), ("provider_sites", "without tax id", "numeroidentificacion"),
        ("provider_sites", "without municipality", "municipiosede"), ("capacity_reports", "all rows", None),
        ("capacity_reports", "without tax id", "nit_ips"),
        ("capacity_reports", "without units", "num_cantidad_capacidad_instalada"),
        ("capacity_reports", "without cutoff date", "fecha_corte")))

_NULLS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {t}"
    for t, cols in _EXTRACTS for c in cols)

PROFILE_NULLS_SQL = _NULLS

TOP_NULL_COLUMNS_SQL = f"""
SELECT table_name, CAST(rank AS INTEGER) AS rank, column_name, null_count FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name) AS rank
  FROM ({_NULLS})) WHERE rank <= 10"""

PROFILE_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{cmp}' AS comparison, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cs)} FROM {t})) AS BIGINT)"
    f" AS duplicate_rows"
    for t, cols in _EXTRACTS
    for cmp, cs in (("all_columns", cols), ("source_columns", [c for c in cols if c not in ("ingest_ord", "loaded_at")])))

DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM capacity_reports"

CHECK_PRIMARY_KEY_SQL = with_model("\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(count(*) - count({k}) AS BIGINT) AS null_keys,
       CAST(count({k}) - count(DISTINCT {k}) AS BIGINT) AS repeated_keys,
       CASE WHEN count(*) - count({k}) > 0 OR count({k}) - count(DISTINCT {k}) > 0 THEN 'FAILED' ELSE 'PASSED' END
         AS status FROM {src}"""
    for t, k, src in (("dim_department", "department_code", "dim_department"),
                      ("dim_municipality", "municipality_code", "dim_municipality"),
                      ("dim_provider", "provider_id", "dim_provider"),
                      ("fact_capacity", "capacity_id", "fact_capacity"),
                      ("rejects", "reject_id", "reject_rows"))))

CHECK_FOREIGN_KEYS_SQL = with_model("\nUNION ALL\n".join(
    f"""SELECT '{edge}' AS edge, CAST(count(*) AS BIGINT) AS missing,
       CASE WHEN count(*) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status
       FROM {child} c WHERE c.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})"""
    for edge, child, key, parent in (
        ("dim_municipality.department_code", "dim_municipality", "department_code", "dim_department"),
        ("dim_provider.municipality_code", "dim_provider", "municipality_code", "dim_municipality"),
        ("fact_capacity.provider_id", "fact_capacity", "provider_id", "dim_provider"))))

_BOUNDS = (("dim_department", "department_name", 150), ("dim_municipality", "municipality_name", 150),
           ("dim_provider", "provider_name", 255), ("dim_provider", "provider_class", 100),
           ("dim_provider", "legal_nature", 100), ("dim_provider", "tax_id", 20),
           ("fact_capacity", "service_code", 100), ("fact_capacity", "service_name", 500))

CHECK_COLUMN_BOUNDS_SQL = with_model("SELECT *, CASE WHEN over_limit > 0 THEN 'FAILED' ELSE 'PASSED' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}.{c}' AS column_name, CAST({n} AS BIGINT) AS limit_value, "
        f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS over_limit FROM {t}"
        for t, c, n in _BOUNDS)
    + """
UNION ALL
SELECT 'capacity_reports.num_cantidad_capacidad_instalada', CAST(2147483647 AS BIGINT),
       CAST(count(*) FILTER (WHERE regexp_full_match(u, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND (try_cast(u AS DOUBLE) <= -2147483649 OR try_cast(u AS DOUBLE) >= 2147483648)) AS BIGINT)
FROM cap_text)""")

QUALITY_GATE_SQL = with_model("""
, checks AS (
  SELECT 'orphans' AS check_name, CAST(count(*) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected
  FROM fact_capacity f WHERE NOT EXISTS (SELECT 1 FROM dim_provider p WHERE p.provider_id = f.provider_id)
  UNION ALL
  SELECT 'null_provider_name', CAST(count(*) FILTER (WHERE provider_name IS NULL) AS BIGINT), 0 FROM dim_provider
  UNION ALL
  SELECT 'row_balance', CAST((SELECT count(*) FROM fact_capacity) + (SELECT count(*) FROM reject_rows) AS BIGINT),
         CAST((SELECT count(*) FROM capacity_reports) AS BIGINT)
), rated AS (
  SELECT check_name, CASE WHEN check_name = 'row_balance' THEN
           CASE WHEN observed <> expected THEN 'WARNING' ELSE 'PASSED' END
         WHEN observed > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, observed, expected FROM checks
)
SELECT * FROM rated
UNION ALL
SELECT 'summary', CASE WHEN bool_or(status = 'FAILED') THEN 'CON_ADVERTENCIAS' ELSE 'EXITOSO' END,
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM rated""").replace("FROM reject_rows)\n\n,", "FROM reject_rows)\n,")


def _n(x: str) -> str:
    return normalized(x)


_AS_OF = "DATE '2027-01-01'"
_FRESH = f"""CASE WHEN date_diff('day', cutoff_date, {_AS_OF}) > 365 THEN 'Información Desactualizada'
            WHEN date_diff('day', cutoff_date, {_AS_OF}) > 180 THEN 'Requiere Actualización'
            ELSE 'Información Vigente' END"""

CAPACITY_BY_DEPARTMENT_SQL = with_model("""
SELECT g.department_code, min(g.department_name) AS department_name, f.service_code,
       CAST(sum(f.quantity) AS BIGINT) AS total_units, CAST(count(DISTINCT f.provider_id) AS BIGINT) AS provider_count,
       CAST(count(*) AS BIGINT) AS line_count
FROM fact_capacity f JOIN geo g USING (provider_id) GROUP BY g.department_code, f.service_code""")

PROVIDER_CAPACITY_TOTALS_SQL = with_model("""
SELECT provider_id, service_code, total_units, lines,
       CASE WHEN sum(total_units) OVER (PARTITION BY provider_id) <> 0
            THEN total_units / sum(total_units) OVER (PARTITION BY provider_id) END AS share
FROM (SELECT provider_id, service_code, CAST(sum(quantity) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS lines
      FROM fact_capacity GROUP BY provider_id, service_code)""")

FRESHNESS_BY_DEPARTMENT_SQL = with_model(f"""
SELECT g.department_code, {_FRESH} AS freshness, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_capacity f JOIN geo g USING (provider_id) GROUP BY ALL""")

REJECTS_BY_REPORTED_DEPARTMENT_SQL = with_model(f"""
, tagged AS (
  SELECT {_n("departamento")} AS department,
         CASE WHEN provider_id IS NULL THEN concat_ws(' | ',
              CASE WHEN nit_ips IS NULL OR nit_ips = '' THEN 'NIT_NULO_O_VACIO' END, 'NIT_NO_EXISTE_EN_REPS',
              CASE WHEN quantity < 0 THEN 'CANTIDAD_NO_NUMERICA' END) END AS reason
  FROM resolved)
SELECT department, reason, CAST(count(*) AS BIGINT) AS reject_count,
       count(*) / (SELECT count(*) FROM tagged t WHERE t.department IS NOT DISTINCT FROM x.department) AS share
FROM tagged x WHERE reason IS NOT NULL GROUP BY department, reason""").replace("\n\n,", "\n,")

MULTI_SITE_PROVIDERS_SQL = """
SELECT numeroidentificacion AS tax_id, CAST(count(DISTINCT lpad(municipiosede, 5, '0')) AS BIGINT) AS municipalities,
       CAST(count(*) AS BIGINT) AS site_rows, arg_min(lpad(municipiosede, 5, '0'), ingest_ord) AS first_municipality
FROM provider_sites WHERE numeroidentificacion IS NOT NULL
GROUP BY numeroidentificacion HAVING count(DISTINCT lpad(municipiosede, 5, '0')) > 1"""

TAX_ID_CONFLICTS_SQL = f"""
WITH c AS (
  SELECT numeroidentificacion AS tax_id, ingest_ord,
         {_n("coalesce(nombreprestador, 'NO REPORTA')")} AS provider_name,
         {_n("coalesce(claseprestador, 'NO REPORTA')")} AS provider_class,
         {_n("coalesce(naturalezajuridica, 'NO REPORTA')")} AS legal_nature
  FROM provider_sites WHERE numeroidentificacion IS NOT NULL),
u AS (
  SELECT tax_id, ingest_ord, 'provider_name' AS attribute, provider_name AS v FROM c
  UNION ALL SELECT tax_id, ingest_ord, 'provider_class', provider_class FROM c
  UNION ALL SELECT tax_id, ingest_ord, 'legal_nature', legal_nature FROM c)
SELECT tax_id, attribute, CAST(count(DISTINCT v) AS BIGINT) AS variants, arg_min(v, ingest_ord) AS kept_value
FROM u GROUP BY tax_id, attribute HAVING count(DISTINCT v) > 1"""

UNMATCHED_TAX_ID_CANDIDATES_SQL = with_model("""
, r AS (
  SELECT nit_ips, regexp_replace(regexp_replace(nit_ips, '\\s+', '', 'g'), '-[0-9]$', '') AS candidate_key,
         CAST(count(*) AS BIGINT) AS rejected_rows
  FROM resolved WHERE provider_id IS NULL AND nit_ips IS NOT NULL AND nit_ips <> '' GROUP BY nit_ips),
k AS (
  SELECT regexp_replace(tax_id, '\\s+', '', 'g') AS key, min(tax_id) AS matched_tax_id
  FROM dim_provider WHERE tax_id IS NOT NULL GROUP BY 1)
SELECT r.nit_ips, r.candidate_key, k.matched_tax_id, r.rejected_rows FROM r LEFT JOIN k ON r.candidate_key = k.key
""").replace("\n\n,", "\n,")

MUNICIPALITY_CODE_COLLISIONS_SQL = with_model("""
SELECT lpad(municipality_code, 5, '0') AS padded_code,
       list(municipality_code ORDER BY municipality_code) AS codes,
       list(municipality_name ORDER BY municipality_code) AS names
FROM dim_municipality GROUP BY 1 HAVING count(*) > 1""")

SERVICE_NAME_VARIANTS_SQL = with_model(f"""
SELECT strip_accents({_n("service_name")}) AS fold_key, CAST(count(DISTINCT service_name) AS BIGINT) AS spellings,
       CAST(count(DISTINCT rtrim(upper(service_name), ' ')) AS BIGINT) AS view_groups,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_capacity GROUP BY 1 HAVING count(DISTINCT service_name) > 1""")

TOP_PROVIDERS_PER_DEPARTMENT_SQL = with_model(f"""
SELECT department_code, CAST(rank AS INTEGER) AS rank, provider_id, provider_name, beds FROM (
  SELECT g.department_code, b.provider_id, p.provider_name, b.beds,
         row_number() OVER (PARTITION BY g.department_code ORDER BY b.beds DESC, b.provider_id) AS rank
  FROM (SELECT provider_id, CAST(sum(quantity) AS BIGINT) AS beds FROM fact_capacity
        WHERE {_n("service_code")} = 'CAMAS' GROUP BY provider_id) b
  JOIN geo g USING (provider_id) JOIN dim_provider p USING (provider_id))
WHERE rank <= 10""")

_DECIMAL = "regexp_full_match(u, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"

QUANTITY_COERCION_AUDIT_SQL = with_model(f"""
SELECT outcome, CAST(count(*) AS BIGINT) AS rows, CAST(sum(q) AS BIGINT) AS cleaned_units FROM (
  SELECT CASE WHEN u IS NULL THEN 'null'
              WHEN regexp_full_match(u, '[0-9]+') THEN 'digits'
              WHEN {_DECIMAL} AND (try_cast(u AS DOUBLE) <= -2147483649 OR try_cast(u AS DOUBLE) >= 2147483648)
                THEN 'out_of_range'
              WHEN {_DECIMAL} AND try_cast(u AS DOUBLE) < 0 THEN 'negative'
              WHEN {_DECIMAL} THEN 'fractional'
              ELSE 'junk' END AS outcome,
         {_UNITS} AS q
  FROM cap_text) GROUP BY outcome""")

CUTOFF_DATE_PARSE_AUDIT_SQL = with_model("""
SELECT form, had_prefix, CAST(count(*) AS BIGINT) AS rows, min(dte) AS min_date, max(dte) AS max_date FROM (
  SELECT CASE WHEN fecha_corte IS NULL THEN 'null'
              WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?')
                   AND try_cast(regexp_extract(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS DATE) IS NOT NULL THEN 'iso'
              WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(d, '%m/%d/%Y') IS NOT NULL
                THEN 'm_d_y'
              WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(d, '%d/%m/%Y') IS NOT NULL
                THEN 'd_m_y'
              WHEN regexp_full_match(d, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]')
                   AND try_strptime(d, '%b %d %Y %I:%M%p') IS NOT NULL THEN 'month_name'
              WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?')
                   OR regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   OR regexp_full_match(d, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]') THEN 'invalid'
              ELSE 'unparsed' END AS form,
         coalesce(starts_with(fecha_corte, 'Fecha corte REPS:'), false) AS had_prefix,
         """ + _DATE + """ AS dte
  FROM cap_text) GROUP BY form, had_prefix""")

PROVIDER_MIX_BY_DEPARTMENT_SQL = with_model("""
SELECT g.department_code, p.legal_nature, p.provider_class, CAST(count(*) AS BIGINT) AS providers
FROM dim_provider p JOIN geo g USING (provider_id) GROUP BY ALL""")

DEPARTMENT_CAPACITY_SHARE_SQL = with_model("""
, d AS (SELECT g.department_code, f.service_code, CAST(sum(f.quantity) AS BIGINT) AS units
        FROM fact_capacity f JOIN geo g USING (provider_id) GROUP BY ALL)
SELECT department_code, service_code, units,
       CASE WHEN sum(units) OVER (PARTITION BY service_code) <> 0
            THEN CAST(round(CAST(units AS DECIMAL(38,0)) * 100 / sum(units) OVER (PARTITION BY service_code), 2)
                      AS DECIMAL(5,2)) END AS percent
FROM d""").replace("\n\n,", "\n,")

CAPACITY_SITES_MISSING_IN_REGISTRY_SQL = """
SELECT c_digo_sede, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT nit_ips) AS BIGINT) AS tax_ids
FROM capacity_reports c WHERE c_digo_sede IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM provider_sites s WHERE s.codigohabilitacionsede = c.c_digo_sede)
GROUP BY c_digo_sede"""

STALE_PROVIDERS_SQL = with_model(f"""
SELECT f.provider_id, p.provider_name, max(cutoff_date) AS latest_cutoff,
       CAST(date_diff('day', max(cutoff_date), {_AS_OF}) AS INTEGER) AS days_old, CAST(count(*) AS BIGINT) AS lines
FROM fact_capacity f JOIN dim_provider p USING (provider_id)
GROUP BY f.provider_id, p.provider_name
HAVING max(cutoff_date) IS NULL OR date_diff('day', max(cutoff_date), {_AS_OF}) > 365""")

CAPACITY_BY_SITE_MUNICIPALITY_SQL = with_model("""
, sites AS (
  SELECT codigohabilitacionsede AS c_digo_sede, lpad(arg_min(municipiosede, ingest_ord), 5, '0') AS site_municipality
  FROM provider_sites WHERE codigohabilitacionsede IS NOT NULL GROUP BY 1)
SELECT s.site_municipality, f.service_code, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT f.provider_id) AS BIGINT) AS providers
FROM fact_capacity f LEFT JOIN sites s ON f.c_digo_sede = s.c_digo_sede GROUP BY ALL""").replace("\n\n,", "\n,")


PAGE_RECORDS = """
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY attempt, fetch_id) AS rn_page
    FROM feed_pages WHERE http_status = 200) WHERE rn_page = 1
),
recs AS (
  SELECT dataset_id, page_offset + i AS record_ord, rec FROM (
    SELECT dataset_id, page_offset, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i,
           unnest(CAST(body AS JSON[])) AS rec
    FROM chosen)
)"""


def extract(columns) -> str:
    return ", ".join(f"rec->>'{c}' AS {c}" for c in columns)


_NEXT = f"""{PAGE_RECORDS},
next_registry AS (
  SELECT record_ord, {extract(specs.REGISTRY_COLUMNS)} FROM recs WHERE dataset_id = '{specs.REGISTRY_DATASET}'
),
next_capacity AS (
  SELECT record_ord, {extract(specs.CAPACITY_COLUMNS)} FROM recs WHERE dataset_id = '{specs.CAPACITY_DATASET}'
),
next_provider AS (
  SELECT record_ord, codigoprestador AS provider_code, numeroidentificacion AS tax_id,
         {normalized("coalesce(nombreprestador, 'NO REPORTA')")} AS provider_name,
         {normalized("coalesce(claseprestador, 'NO REPORTA')")} AS provider_class,
         {normalized("coalesce(naturalezajuridica, 'NO REPORTA')")} AS legal_nature,
         municipiosede AS municipality_code
  FROM (SELECT *, row_number() OVER (PARTITION BY numeroidentificacion ORDER BY record_ord) AS rn_first
        FROM next_registry) WHERE rn_first = 1
)"""


def with_next(select: str) -> str:
    return f"WITH {MODEL_CTES},{_NEXT}\n{select}"


_CHANGED = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in
                       ("legal_nature", "municipality_code", "provider_class", "provider_name"))
_FIELDS = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in
                    ("legal_nature", "municipality_code", "provider_class", "provider_name"))

REGISTRY_SNAPSHOT_DIFF_SQL = with_next(f"""
SELECT coalesce(o.tax_id, n.tax_id) AS tax_id,
       CASE WHEN o.tax_id IS NULL THEN 'added' WHEN n.tax_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.tax_id IS NULL OR n.tax_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([{_FIELDS}], lambda x: x IS NOT NULL) END AS changed_fields
FROM (SELECT * FROM dim_provider WHERE tax_id IS NOT NULL) o
FULL JOIN (SELECT * FROM next_provider WHERE tax_id IS NOT NULL) n ON o.tax_id = n.tax_id
WHERE o.tax_id IS NULL OR n.tax_id IS NULL OR {_CHANGED}""")

_ATTRS = ("provider_code", "provider_name", "provider_class", "legal_nature", "municipality_code")

PROVIDER_DIM_UPSERT_SQL = with_next(f"""
SELECT o.provider_id, {", ".join(f"CASE WHEN n.record_ord IS NOT NULL THEN n.{a} ELSE o.{a} END AS {a}"
                                 for a in _ATTRS[:1])}, o.tax_id,
       {", ".join(f"CASE WHEN n.record_ord IS NOT NULL THEN n.{a} ELSE o.{a} END AS {a}" for a in _ATTRS[1:])}
FROM dim_provider o LEFT JOIN next_provider n ON o.tax_id IS NOT DISTINCT FROM n.tax_id
UNION ALL
SELECT CAST((SELECT max(provider_id) FROM dim_provider) + row_number() OVER (ORDER BY n.record_ord) AS BIGINT),
       n.provider_code, n.tax_id, n.provider_name, n.provider_class, n.legal_nature, n.municipality_code
FROM next_provider n WHERE NOT EXISTS (SELECT 1 FROM dim_provider o WHERE o.tax_id IS NOT DISTINCT FROM n.tax_id)""")

_KEEP = "provider_name, provider_class, legal_nature, municipality_code"

PROVIDER_HISTORY_SCD2_SQL = with_next(f"""
, pair AS (
  SELECT o.tax_id AS o_tax, n.tax_id AS n_tax,
         o.provider_name AS o_provider_name, o.provider_class AS o_provider_class,
         o.legal_nature AS o_legal_nature, o.municipality_code AS o_municipality_code,
         n.provider_name AS n_provider_name, n.provider_class AS n_provider_class,
         n.legal_nature AS n_legal_nature, n.municipality_code AS n_municipality_code,
         (o.tax_id IS NOT NULL AND n.tax_id IS NOT NULL AND ({_CHANGED})) AS changed
  FROM (SELECT * FROM dim_provider WHERE tax_id IS NOT NULL) o
  FULL JOIN (SELECT * FROM next_provider WHERE tax_id IS NOT NULL) n ON o.tax_id = n.tax_id)
SELECT o_tax AS tax_id, 1 AS version_no, o_provider_name AS provider_name, o_provider_class AS provider_class,
       o_legal_nature AS legal_nature, o_municipality_code AS municipality_code, DATE '2026-11-30' AS valid_from,
       CASE WHEN changed THEN DATE '2026-12-31' END AS valid_to, NOT changed AS is_current
FROM pair WHERE o_tax IS NOT NULL
UNION ALL
SELECT n_tax, CASE WHEN o_tax IS NULL THEN 1 ELSE 2 END, n_provider_name, n_provider_class, n_legal_nature,
       n_municipality_code, DATE '2026-12-31', CAST(NULL AS DATE), true
FROM pair WHERE changed OR o_tax IS NULL
UNION ALL
SELECT tax_id, 1, {_KEEP}, DATE '2026-11-30', CAST(NULL AS DATE), true FROM dim_provider WHERE tax_id IS NULL
""").replace("\n\n,", "\n,")

_LINE = ("nit_ips", "c_digo_sede", "nom_grupo_capacidad", "nom_descripcion_capacidad")
_U = _UNITS.replace("u,", "u,")


def _line_units(src: str) -> str:
    return (f"SELECT {', '.join(_LINE)}, CAST(sum({_UNITS}) AS BIGINT) AS units FROM "
            f"(SELECT *, regexp_replace(num_cantidad_capacidad_instalada, '^\\s+|\\s+$', '', 'g') AS u FROM {src}) "
            f"GROUP BY ALL")


CAPACITY_SNAPSHOT_DELTA_SQL = with_next(f"""
SELECT o.nit_ips, o.c_digo_sede, o.nom_grupo_capacidad, o.nom_descripcion_capacidad,
       o.units AS old_units, n.units AS new_units, CAST(n.units - o.units AS BIGINT) AS delta
FROM ({_line_units("(SELECT DISTINCT * FROM capacity_reports)")}) o
JOIN ({_line_units("next_capacity")}) n ON {" AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in _LINE)}
WHERE o.units <> n.units""")

STAGING_APPEND_DEDUP_SQL = with_next(f"""
SELECT i.record_ord, {", ".join(f"i.{c}" for c in specs.CAPACITY_COLUMNS)}
FROM (SELECT min(record_ord) AS record_ord, {", ".join(specs.CAPACITY_COLUMNS)} FROM next_capacity GROUP BY ALL) i
WHERE NOT EXISTS (SELECT 1 FROM capacity_reports e
                  WHERE {" AND ".join(f"e.{c} IS NOT DISTINCT FROM i.{c}" for c in specs.CAPACITY_COLUMNS)})""")

FACT_CAPACITY_INCREMENTAL_SQL = with_model("""
, wm AS (SELECT max(logged_at) AS w FROM run_history
         WHERE target = 'PIPELINE_GLOBAL' AND status IN ('EXITOSO', 'CON_ADVERTENCIAS'))
SELECT CASE WHEN provider_id IS NOT NULL THEN 'fact' ELSE 'reject' END AS kind, ingest_ord, provider_id, quantity,
       cutoff_date
FROM resolved, wm WHERE wm.w IS NULL OR loaded_at > wm.w""").replace("\n\n,", "\n,")

RUN_HISTORY_SUMMARY_SQL = """
SELECT target, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE status = 'FALLIDO') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'CON_ADVERTENCIAS') AS BIGINT) AS warned,
       avg(CAST(duration_s AS DOUBLE)) AS mean_duration_s, max(duration_s) AS max_duration_s,
       max(logged_at) FILTER (WHERE status IN ('EXITOSO', 'CON_ADVERTENCIAS')) AS last_success_at
FROM run_history GROUP BY target"""

UNFINISHED_RUNS_SQL = """
WITH flagged AS (
  SELECT *, CASE WHEN target = 'stg_registry' OR lag(target) OVER (ORDER BY log_id) IS NULL
                      OR lag(target) OVER (ORDER BY log_id) = 'PIPELINE_GLOBAL' THEN 1 ELSE 0 END AS s
  FROM run_history),
numbered AS (SELECT *, sum(s) OVER (ORDER BY log_id ROWS UNBOUNDED PRECEDING) AS run_no FROM flagged)
SELECT min(log_id) AS first_log_id, min(logged_at) AS started_at, list(target ORDER BY log_id) AS steps_done
FROM numbered GROUP BY run_no HAVING count(*) FILTER (WHERE target = 'PIPELINE_GLOBAL') = 0"""

REJECT_PAYLOAD_FIELDS_SQL = with_model("""
SELECT reject_id, reason, nit_ips AS tax_id, service_code, service_name, quantity, cutoff_date FROM reject_rows""")

STAGE_PROVIDER_SITES_SQL = (f"SELECT ingest_ord AS staging_id, {', '.join(specs.REGISTRY_COLUMNS)}, loaded_at "
                            f"FROM provider_sites")

STAGE_CAPACITY_REPORTS_SQL = (f"SELECT ingest_ord, {', '.join(specs.CAPACITY_COLUMNS)}, loaded_at "
                              f"FROM capacity_reports")

WAREHOUSE_FULL_REFRESH_SQL = with_model("""
SELECT 'dim_department' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_department
UNION ALL SELECT 'dim_municipality', count(*) FROM dim_municipality
UNION ALL SELECT 'dim_provider', count(*) FROM dim_provider
UNION ALL SELECT 'fact_capacity', count(*) FROM fact_capacity
UNION ALL SELECT 'rejects', count(*) FROM reject_rows""")

TABLE_SCAN_SQL = """
SELECT ingest_ord, nit_ips, nom_grupo_capacidad, nom_descripcion_capacidad, num_cantidad_capacidad_instalada,
       fecha_corte
FROM capacity_reports"""
