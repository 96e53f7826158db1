WITH e AS (
  SELECT country_code, year, value FROM indicator_facts
  WHERE region <> 'nan'
    AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'exports')
)
SELECT c.country_code, c.year, c.value AS exports, p.value AS prev_exports,
       c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN 100.0 * (c.value - p.value) / p.value END AS pct_change
FROM e c JOIN e p ON p.country_code = c.country_code AND p.year = c.year - 1
