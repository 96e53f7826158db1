WITH t AS (SELECT unnest([TIMESTAMPTZ '2025-07-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00']) AS as_of),
v AS (
  SELECT t.as_of, o.* FROM t JOIN observations o ON o.landed_at <= t.as_of
  WHERE o.countryiso3code IS NOT NULL AND o.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.as_of, o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST) = 1
), e AS (SELECT code, min(region) AS region FROM economies GROUP BY code),
r AS (
  SELECT as_of, v.indicator.id AS indicator_id, CAST(date AS INTEGER) AS year, code AS country_code, v.country.value AS country_name, region, value
  FROM v JOIN e ON countryiso3code = code
  WHERE regexp_full_match(date, '[0-9]{4}') AND value IS NOT NULL AND NOT isnan(value) AND region <> 'nan'
)
SELECT *, avg(value) OVER (PARTITION BY as_of, indicator_id, year) AS avg_by_year,
       avg(value) OVER (PARTITION BY as_of, indicator_id, region) AS avg_by_region,
       rank() OVER (PARTITION BY as_of, indicator_id, year ORDER BY value DESC) AS rank_by_year,
       rank() OVER (PARTITION BY as_of, indicator_id, year, region ORDER BY value DESC) AS rank_by_region
FROM r
