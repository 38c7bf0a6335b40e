"""DuckDB statements stating the final results of the capacity streams over ``capacity_reports``."""

from __future__ import annotations

from capwarden.plans.statements import with_model

_INGESTED = """
, ingested AS (
  SELECT DISTINCT ingest_ord, CASE WHEN provider_id IS NOT NULL THEN 'fact' ELSE 'reject' END AS kind, provider_id,
         quantity, cutoff_date,
         CASE WHEN provider_id IS NULL THEN concat_ws(' | ',
              CASE WHEN nit_ips IS NULL OR nit_ips = '' THEN 'NIT_NULO_O_VACIO' END, 'NIT_NO_EXISTE_EN_REPS',
              CASE WHEN quantity < 0 THEN 'CANTIDAD_NO_NUMERICA' END) END AS reason,
         loaded_at, service_code
  FROM resolved
),
per_time AS (SELECT loaded_at, max(cutoff_date) AS mx FROM ingested GROUP BY loaded_at),
marks AS (
  SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 DAY AS watermark
  FROM per_time
),
late AS (
  SELECT i.ingest_ord, i.loaded_at, i.cutoff_date, CAST(m.watermark AS DATE) AS watermark
  FROM ingested i JOIN marks m USING (loaded_at)
  WHERE i.cutoff_date IS NOT NULL AND i.cutoff_date < m.watermark
)"""


def _with(select: str) -> str:
    return with_model(_INGESTED + "\n" + select).replace("\n\n,", "\n,")


CAPACITY_STREAM_INGEST_SQL = _with(
    "SELECT ingest_ord, kind, provider_id, quantity, cutoff_date, reason FROM ingested")

CAPACITY_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM capacity_reports"

CAPACITY_ARRIVALS_BY_DAY_SQL = _with("""
SELECT CAST(date_trunc('day', loaded_at) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', loaded_at) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE kind = 'reject') AS BIGINT) AS rejects,
       CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'fact'), 0) AS BIGINT) AS units
FROM ingested GROUP BY 1, 2""")

REJECT_RATE_BY_HOUR_SQL = _with("""
SELECT CAST(date_trunc('hour', loaded_at) AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE kind = 'reject') AS BIGINT) AS rejects,
       count(*) FILTER (WHERE kind = 'reject') / count(*) AS reject_rate,
       count(*) FILTER (WHERE kind = 'reject') / count(*) > 0.05 AS alert
FROM ingested GROUP BY 1""")

LATE_CAPACITY_REPORTS_SQL = _with("SELECT * FROM late")

CAPACITY_BY_CUTOFF_MONTH_STREAM_SQL = _with("""
SELECT CAST(date_trunc('month', cutoff_date) AS DATE) AS month_start, service_code, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ingested WHERE kind = 'fact' AND cutoff_date IS NOT NULL AND ingest_ord NOT IN (SELECT ingest_ord FROM late)
GROUP BY 1, 2""")
