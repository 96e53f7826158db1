SELECT countryiso3code, count(*) AS rows, count(DISTINCT fetch_id) AS landings, count(DISTINCT country.value) AS names
FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM economies e WHERE e.code = o.countryiso3code AND e.code <> '')
GROUP BY countryiso3code
