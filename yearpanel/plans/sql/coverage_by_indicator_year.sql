WITH v AS (
  SELECT * FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
), y AS (
  SELECT indicator.id AS indicator_id, CAST(date AS INTEGER) AS year, countryiso3code, value
  FROM v WHERE regexp_full_match(date, '[0-9]+')
), econ AS (
  SELECT DISTINCT code FROM economies WHERE code IS NOT NULL AND region IS NOT NULL
)
SELECT indicator_id, year,
       count(DISTINCT CASE WHEN value IS NOT NULL AND NOT isnan(value) AND countryiso3code IN (SELECT code FROM econ) THEN countryiso3code END) AS reporting,
       (SELECT count(*) FROM econ) AS economies,
       count(DISTINCT CASE WHEN value IS NOT NULL AND NOT isnan(value) AND countryiso3code IN (SELECT code FROM econ) THEN countryiso3code END)::DOUBLE / (SELECT count(*) FROM econ) AS share
FROM y GROUP BY indicator_id, year
