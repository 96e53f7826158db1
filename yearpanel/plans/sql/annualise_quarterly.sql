WITH v AS (
  SELECT o.* FROM observations o
  WHERE o.countryiso3code IS NOT NULL AND regexp_full_match(o.date, '[0-9]{4}Q[1-4]')
    AND o.indicator.id IN (SELECT indicator_id FROM indicator_catalogue WHERE frequency = 'quarterly')
  QUALIFY row_number() OVER (PARTITION BY o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST) = 1
), a AS (
  SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, countryiso3code AS country_code, arg_max(v.country.value, date) AS country_name,
         v.indicator.id AS indicator_id, arg_max(v.indicator.value, date) AS indicator_value, avg(value) AS value
  FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL HAVING count(*) = 4
)
SELECT a.*, region FROM a JOIN (SELECT code, min(region) AS region FROM economies GROUP BY code) e ON country_code = code
