WITH m AS (SELECT indicator_id, max(year) AS mark FROM indicator_facts GROUP BY 1),
r AS (
  SELECT c.indicator_id, coalesce(m.mark + 1, 2019) AS lo, coalesce(m.mark + 1, 2021) AS hi
  FROM indicator_catalogue c LEFT JOIN m USING (indicator_id) WHERE c.active
), v AS (
  SELECT * FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
), a AS (
  SELECT r.indicator_id, count(v.fetch_id) AS available
  FROM r LEFT JOIN v ON v.indicator.id = r.indicator_id
     AND regexp_full_match(substr(v.date, 1, 4), '[0-9]{4}')
     AND CAST(substr(v.date, 1, 4) AS INTEGER) BETWEEN r.lo AND r.hi
     AND v.value IS NOT NULL AND NOT isnan(v.value)
  GROUP BY r.indicator_id
)
SELECT r.indicator_id, r.lo || ':' || r.hi AS date_range, a.available, a.available = 0 AS stalled
FROM r JOIN a USING (indicator_id)
