WITH k AS (
  SELECT indicator.id AS indicator_id, countryiso3code, date, value, fetch_id, landed_at,
         row_number() OVER w AS n, lag(value) OVER w AS before
  FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
  WINDOW w AS (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at, fetch_id, indicator.value NULLS FIRST, country.id NULLS FIRST, country.value NULLS FIRST, value NULLS FIRST, unit NULLS FIRST, obs_status NULLS FIRST, decimal NULLS FIRST)
), v AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_id, countryiso3code, date ORDER BY n) AS version
  FROM k WHERE n = 1 OR value IS DISTINCT FROM before
)
SELECT indicator_id, countryiso3code, date, version, value, fetch_id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY indicator_id, countryiso3code, date ORDER BY version) AS valid_to
FROM v
