WITH v AS (
  SELECT * FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
    AND indicator.id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'exports')
    AND regexp_full_match(substr(date, 1, 4), '[0-9]{4}')
    AND CAST(substr(date, 1, 4) AS INTEGER) BETWEEN 2019 AND 2021
  QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
),
u AS (
  SELECT * FROM v
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND country.value IN (SELECT country_name FROM watchlist WHERE list_name = 'exports_watch')
)
SELECT CAST(date AS INTEGER) AS year, countryiso3code AS country_code, country.value AS country_name,
       indicator.id AS indicator_id, indicator.value AS indicator_value, value
FROM u
WHERE NOT EXISTS (SELECT 1 FROM u x WHERE NOT regexp_full_match(x.date, '[0-9]+'))
