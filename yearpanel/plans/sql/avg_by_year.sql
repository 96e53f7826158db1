SELECT indicator_id, year, country_code, region, value,
       avg(value) OVER (PARTITION BY indicator_id, year) AS avg_by_year
FROM indicator_facts WHERE region <> 'nan'
