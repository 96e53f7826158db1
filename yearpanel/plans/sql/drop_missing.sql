SELECT date AS year, countryiso3code AS country_code, country.value AS country_name,
       indicator.id AS indicator_id, indicator.value AS indicator_value, value
FROM observations
WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
