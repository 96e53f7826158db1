WITH u AS (
  SELECT * FROM observations WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), bad AS (SELECT DISTINCT fetch_id FROM u WHERE NOT regexp_full_match(date, '[0-9]+'))
SELECT CAST(date AS INTEGER) AS year, countryiso3code AS country_code, country.value AS country_name,
       indicator.id AS indicator_id, indicator.value AS indicator_value, value
FROM u WHERE fetch_id NOT IN (SELECT fetch_id FROM bad)
