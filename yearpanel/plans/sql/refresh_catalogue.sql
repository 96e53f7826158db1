WITH marks AS (SELECT indicator_id, max(year) AS mark FROM indicator_facts GROUP BY indicator_id),
r AS (
  SELECT c.indicator_id, c.table_name, coalesce(m.mark + 1, 2019) AS lo, coalesce(m.mark + 1, 2021) AS hi, m.mark
  FROM indicator_catalogue c LEFT JOIN marks m USING (indicator_id) WHERE c.active
), v AS (
  SELECT o.* FROM observations o JOIN r ON o.indicator.id = r.indicator_id
  WHERE o.countryiso3code IS NOT NULL AND o.date IS NOT NULL
    AND regexp_full_match(substr(o.date, 1, 4), '[0-9]{4}')
    AND CAST(substr(o.date, 1, 4) AS INTEGER) BETWEEN r.lo AND r.hi
  QUALIFY row_number() OVER (PARTITION BY o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST, o.unit DESC NULLS LAST, o.obs_status DESC NULLS LAST, o.decimal DESC NULLS LAST) = 1
), u AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
bad AS (SELECT DISTINCT indicator.id AS indicator_id FROM u WHERE NOT regexp_full_match(date, '[0-9]+')),
e AS (SELECT code FROM economies WHERE code IS NOT NULL AND code <> '' GROUP BY code),
b AS (
  SELECT u.indicator.id AS indicator_id, CAST(u.date AS INTEGER) AS year
  FROM u JOIN e ON u.countryiso3code = e.code
  WHERE u.indicator.id NOT IN (SELECT indicator_id FROM bad)
)
SELECT r.indicator_id, r.table_name, r.lo || ':' || r.hi AS date_range,
       CASE WHEN r.indicator_id IN (SELECT indicator_id FROM bad) THEN 'fail' ELSE 'success' END AS status,
       (SELECT count(*) FROM b WHERE b.indicator_id = r.indicator_id) AS rows_loaded,
       greatest(r.mark, (SELECT max(year) FROM b WHERE b.indicator_id = r.indicator_id)) AS last_year
FROM r
