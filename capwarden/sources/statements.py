"""DuckDB statements that state what the page-landing reports return, over ``feed_pages``."""

from __future__ import annotations

from capwarden import specs

_CHOSEN = """
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY attempt, fetch_id) AS rn
    FROM feed_pages WHERE http_status = 200) WHERE rn = 1
),
recs AS (
  SELECT dataset_id, page_offset + i AS record_ord, rec FROM (
    SELECT dataset_id, page_offset, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i,
           unnest(CAST(body AS JSON[])) AS rec
    FROM chosen)
)"""

SOURCE_COUNT_SQL = f"""
WITH {_CHOSEN}
SELECT f.dataset_id, CAST(coalesce(r.n, 0) AS BIGINT) AS record_count,
       CAST(count(DISTINCT f.page_offset) FILTER (WHERE f.http_status = 200) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE f.http_status <> 200) AS BIGINT) AS failed_fetches,
       CAST(count(*) FILTER (WHERE f.http_status = 200) - count(DISTINCT f.page_offset) FILTER (WHERE f.http_status = 200)
            AS BIGINT) AS repeated_fetches
FROM feed_pages f LEFT JOIN (SELECT dataset_id, count(*) AS n FROM recs GROUP BY 1) r USING (dataset_id)
GROUP BY f.dataset_id, r.n"""

_DECLARED = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset_id, '{k}' AS key_name"
    for d, ks in ((specs.REGISTRY_DATASET, specs.REGISTRY_COLUMNS), (specs.CAPACITY_DATASET, specs.CAPACITY_COLUMNS))
    for k in ks)

FEED_SCHEMA_DRIFT_SQL = f"""
WITH {_CHOSEN},
sent AS (
  SELECT dataset_id, key_name, count(*) AS n FROM (
    SELECT dataset_id, rec, unnest(json_keys(rec)) AS key_name FROM recs)
  WHERE json_type(rec, '$."' || key_name || '"') <> 'NULL' GROUP BY 1, 2
),
decl AS ({_DECLARED})
SELECT coalesce(s.dataset_id, d.dataset_id) AS dataset_id, coalesce(s.key_name, d.key_name) AS key_name,
       CASE WHEN d.key_name IS NULL THEN 'extra' WHEN s.key_name IS NULL THEN 'never_sent' ELSE 'ok' END AS status,
       CAST(coalesce(s.n, 0) AS BIGINT) AS records_with_key
FROM sent s FULL JOIN decl d ON s.dataset_id = d.dataset_id AND s.key_name = d.key_name"""
