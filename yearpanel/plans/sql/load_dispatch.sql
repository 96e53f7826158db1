WITH v AS (
  SELECT * FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
    AND indicator.id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp')
    AND regexp_full_match(substr(date, 1, 4), '[0-9]{4}')
    AND CAST(substr(date, 1, 4) AS INTEGER) BETWEEN 2019 AND 2021
  QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
), u AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
bad AS (SELECT DISTINCT fetch_id FROM u WHERE NOT regexp_full_match(date, '[0-9]+')),
e AS (SELECT code FROM economies WHERE code IS NOT NULL AND code <> '' GROUP BY code),
b AS (
  SELECT u.indicator.id AS indicator_id, CAST(u.date AS INTEGER) AS year, u.countryiso3code AS country_code
  FROM u JOIN e ON u.countryiso3code = e.code
  WHERE u.fetch_id NOT IN (SELECT fetch_id FROM bad)
),
stored AS (SELECT count(*) AS n FROM indicator_facts),
clash AS (
  SELECT count(*) AS n FROM b JOIN indicator_facts f
    ON f.indicator_id = b.indicator_id AND f.year = b.year AND f.country_code = b.country_code
),
gdp_rows AS (SELECT count(*) AS n FROM indicator_facts WHERE indicator_id IN (SELECT indicator_id FROM b))
SELECT 'insert' AS mode,
       CASE WHEN (SELECT n FROM clash) > 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
       CASE WHEN (SELECT n FROM clash) > 0 THEN (SELECT n FROM stored) ELSE (SELECT n FROM stored) + (SELECT count(*) FROM b) END AS rows_after
UNION ALL
SELECT 'upsert', 'loaded', (SELECT n FROM stored) + (SELECT count(*) FROM b) - (SELECT n FROM clash)
UNION ALL
SELECT 'overwrite', 'loaded',
       CASE WHEN (SELECT count(*) FROM b) = 0 THEN (SELECT n FROM stored)
            ELSE (SELECT n FROM stored) - (SELECT n FROM gdp_rows) + (SELECT count(*) FROM b) END
UNION ALL
SELECT 'merge', 'rejected', (SELECT n FROM stored)
