WITH r AS (
  SELECT country_code, year, value FROM indicator_facts
  WHERE region <> 'nan' AND value IS NOT NULL
    AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'cpi')
), s AS (
  SELECT country_code, min(year) AS first_year, max(year) AS last_year FROM r GROUP BY country_code
), g AS (
  SELECT s.country_code, s.first_year, s.last_year, f.value AS first_cpi, l.value AS last_cpi,
         CASE WHEN f.value <> 0 AND s.first_year <> s.last_year THEN l.value / f.value - 1 END AS growth
  FROM s JOIN r f ON f.country_code = s.country_code AND f.year = s.first_year
         JOIN r l ON l.country_code = s.country_code AND l.year = s.last_year
)
SELECT country_code, first_year, last_year, first_cpi, last_cpi, growth,
       CASE WHEN growth IS NOT NULL THEN rank() OVER (ORDER BY growth DESC NULLS LAST) END AS growth_rank
FROM g
