WITH r AS (
  SELECT country_code, year, value FROM indicator_facts
  WHERE region <> 'nan' AND value IS NOT NULL
    AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'industrial')
), s AS (
  SELECT country_code, count(*) AS years, min(year) AS first_year, max(year) AS last_year FROM r GROUP BY country_code
)
SELECT s.country_code, s.years, s.first_year, s.last_year, f.value AS first_value, l.value AS last_value,
       CASE WHEN s.first_year = s.last_year THEN 0.0 ELSE l.value - f.value END AS change
FROM s JOIN r f ON f.country_code = s.country_code AND f.year = s.first_year
       JOIN r l ON l.country_code = s.country_code AND l.year = s.last_year
