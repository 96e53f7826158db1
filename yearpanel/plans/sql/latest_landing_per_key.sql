SELECT indicator.id AS indicator_id, countryiso3code, date, fetch_id, landed_at, value,
       country.value AS country_name, indicator.value AS indicator_value
FROM observations
WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
