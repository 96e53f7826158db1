WITH m AS (SELECT max(year) AS mark FROM indicator_facts WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp')),
v AS (
  SELECT * FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
    AND indicator.id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp')
    AND regexp_full_match(substr(date, 1, 4), '[0-9]{4}')
    AND CAST(substr(date, 1, 4) AS INTEGER) > coalesce((SELECT mark FROM m), -2147483648)
  QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
),
u AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
bad AS (SELECT DISTINCT fetch_id FROM u WHERE NOT regexp_full_match(date, '[0-9]+')),
e AS (SELECT code, min(region) AS region FROM economies WHERE code IS NOT NULL AND code <> '' GROUP BY code),
b AS (
  SELECT CAST(u.date AS INTEGER) AS year, u.countryiso3code AS country_code, u.country.value AS country_name,
         u.indicator.id AS indicator_id, u.indicator.value AS indicator_value, u.value, e.region
  FROM u JOIN e ON u.countryiso3code = e.code
  WHERE u.fetch_id NOT IN (SELECT fetch_id FROM bad)
)
SELECT * FROM b
UNION ALL
SELECT year, country_code, country_name, indicator_id, indicator_value, value, region FROM indicator_facts
