SELECT fetch_id, landed_at, indicator, country, countryiso3code, date, value, unit, obs_status, decimal
FROM observations
WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
  AND indicator.id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp')
  AND regexp_full_match(substr(date, 1, 4), '[0-9]{4}')
  AND CAST(substr(date, 1, 4) AS INTEGER) BETWEEN 2019 AND 2021
QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
