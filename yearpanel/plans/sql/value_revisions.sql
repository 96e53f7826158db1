WITH r AS (
  SELECT indicator.id AS indicator_id, countryiso3code, date, fetch_id, landed_at, value FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), g AS (
  SELECT indicator_id, countryiso3code, date, count(DISTINCT fetch_id) AS landings, count(DISTINCT value) AS distinct_values,
         arg_min(value, (landed_at, fetch_id)) AS first_value, arg_max(value, (landed_at, fetch_id)) AS last_value,
         max(landed_at) AS last_landed_at
  FROM r GROUP BY 1, 2, 3
)
SELECT * FROM g WHERE distinct_values >= 2
