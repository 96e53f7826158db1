SELECT year, country_code, country_name, region, value AS industrial,
       avg(value) OVER (PARTITION BY year) AS avg_industrial_by_year,
       avg(value) OVER (PARTITION BY region) AS avg_industrial_by_region,
       rank() OVER (PARTITION BY year ORDER BY value DESC NULLS FIRST) AS rank_industrial_by_year,
       rank() OVER (PARTITION BY year, region ORDER BY value DESC NULLS FIRST) AS rank_industrial_by_region
FROM indicator_facts
WHERE region <> 'nan'
  AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'industrial')
ORDER BY year, country_code
