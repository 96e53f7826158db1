SELECT indicator_id, year, country_code, region, value,
       avg(value) OVER (PARTITION BY indicator_id, region) AS avg_by_region
FROM indicator_facts WHERE region <> 'nan'
