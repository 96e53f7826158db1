WITH s AS (SELECT indicator_id, min(year) AS lo, max(year) AS hi FROM indicator_facts GROUP BY indicator_id),
v AS (
  SELECT o.* FROM observations o WHERE o.countryiso3code IS NOT NULL AND o.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST) = 1
), u AS (
  SELECT v.indicator.id AS indicator_id, CAST(date AS INTEGER) AS year, countryiso3code AS country_code, value
  FROM v WHERE regexp_full_match(date, '[0-9]{4}') AND value IS NOT NULL AND NOT isnan(value)
    AND countryiso3code IN (SELECT code FROM economies WHERE code IS NOT NULL)
)
SELECT u.indicator_id, u.year, u.country_code, CASE WHEN f.year IS NULL THEN 'added' ELSE 'revised' END AS change,
       f.value AS old_value, u.value AS new_value
FROM u JOIN s ON u.indicator_id = s.indicator_id AND u.year BETWEEN s.lo AND s.hi
LEFT JOIN indicator_facts f ON u.indicator_id = f.indicator_id AND u.year = f.year AND u.country_code = f.country_code
WHERE f.year IS NULL OR f.value IS DISTINCT FROM u.value
