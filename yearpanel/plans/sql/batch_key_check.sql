WITH u AS (
  SELECT * FROM observations WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), bad AS (SELECT DISTINCT fetch_id FROM u WHERE NOT regexp_full_match(date, '[0-9]+')),
e AS (SELECT code, min(region) AS region FROM economies WHERE code IS NOT NULL AND code <> '' GROUP BY code)
SELECT u.fetch_id, u.indicator.id AS indicator_id, CAST(u.date AS INTEGER) AS year, u.countryiso3code AS country_code,
       count(*) AS occurrences
FROM u JOIN e ON u.countryiso3code = e.code
WHERE u.fetch_id NOT IN (SELECT fetch_id FROM bad)
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
