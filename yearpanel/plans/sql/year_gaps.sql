WITH s AS (
  SELECT indicator_id, country_code, min(year) AS lo, max(year) AS hi FROM indicator_facts GROUP BY 1, 2
), c AS (
  SELECT s.indicator_id, s.country_code, g.y AS missing_year
  FROM s, LATERAL (SELECT unnest(range(s.lo + 1, s.hi)) AS y) g
)
SELECT c.indicator_id, c.country_code, c.missing_year FROM c
WHERE NOT EXISTS (SELECT 1 FROM indicator_facts f
                  WHERE f.indicator_id = c.indicator_id AND f.country_code = c.country_code AND f.year = c.missing_year)
