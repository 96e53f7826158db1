SELECT indicator_id, year, country_code, region, value,
       rank() OVER (PARTITION BY indicator_id, year ORDER BY value DESC NULLS FIRST) AS rank_by_year
FROM indicator_facts WHERE region <> 'nan'
