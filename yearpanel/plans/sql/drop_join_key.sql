WITH e AS (SELECT code, min(region) AS region FROM economies WHERE code IS NOT NULL AND code <> '' GROUP BY code)
SELECT o.*, e.region FROM observations o JOIN e ON o.countryiso3code = e.code
