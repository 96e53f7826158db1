WITH v AS (
  SELECT o.* FROM observations o WHERE o.countryiso3code IS NOT NULL AND o.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST) = 1
), s AS (
  SELECT v.indicator.id AS indicator_id, CAST(date AS INTEGER) AS year, countryiso3code AS country_code, value, region
  FROM v JOIN (SELECT code, min(region) AS region FROM economies GROUP BY code) e ON countryiso3code = code
  WHERE regexp_full_match(date, '[0-9]{4}') AND value IS NOT NULL AND NOT isnan(value)
), f AS (SELECT indicator_id, year, country_code, value, region FROM indicator_facts),
r AS (
  SELECT 1 AS release, *, true AS changed FROM f
  UNION ALL
  SELECT 2, s.*, f.year IS NULL OR f.value IS DISTINCT FROM s.value
  FROM s LEFT JOIN f ON s.indicator_id = f.indicator_id AND s.year = f.year AND s.country_code = f.country_code
  UNION ALL
  SELECT 2, f.*, false FROM f ANTI JOIN s ON s.indicator_id = f.indicator_id AND s.year = f.year AND s.country_code = f.country_code
)
SELECT release, indicator_id, count(*) AS fact_rows, count(*) FILTER (region <> 'nan') AS ranked_rows,
       max(year) AS last_year, count(*) FILTER (changed) AS changed_rows
FROM r GROUP BY release, indicator_id
