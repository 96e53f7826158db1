WITH l AS (SELECT *, config->>'$.indicator' AS indicator_id FROM run_ledger WHERE status = 'start'),
r AS (
  SELECT * FROM l
  QUALIFY row_number() OVER (PARTITION BY indicator_id ORDER BY timestamp DESC, pipeline_name DESC, run_id DESC) = 1
), m AS (SELECT indicator_id, max(year) AS mark FROM indicator_facts GROUP BY indicator_id),
q AS (
  SELECT r.indicator_id, r.pipeline_name, r.run_id,
         CASE WHEN config->>'$.extract_type' = 'incremental' AND mark IS NOT NULL THEN (mark + 1) || ':' || (mark + 1)
              ELSE config->>'$.date_range' END AS date_range
  FROM r LEFT JOIN m ON r.indicator_id = m.indicator_id
  WHERE NOT EXISTS (SELECT 1 FROM run_ledger s WHERE s.status = 'success' AND s.pipeline_name = r.pipeline_name AND s.run_id = r.run_id)
), v AS (
  SELECT o.*, q.indicator_id FROM observations o JOIN q ON o.indicator.id = q.indicator_id
  WHERE o.countryiso3code IS NOT NULL AND o.date IS NOT NULL
    AND substr(o.date, 1, 4) BETWEEN split_part(q.date_range, ':', 1) AND split_part(q.date_range, ':', 2)
  QUALIFY row_number() OVER (PARTITION BY o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST) = 1
), u AS (
  SELECT indicator_id, count(*) FILTER (NOT regexp_full_match(date, '[0-9]+')) AS odd,
         count(*) FILTER (countryiso3code IN (SELECT code FROM economies WHERE code IS NOT NULL)) AS n
  FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY indicator_id
)
SELECT q.indicator_id, pipeline_name, run_id, date_range, CASE WHEN odd > 0 THEN 'fail' ELSE 'success' END AS status,
       CASE WHEN odd > 0 THEN 0 ELSE coalesce(n, 0) END AS rows_loaded
FROM q LEFT JOIN u ON q.indicator_id = u.indicator_id
