SELECT indicator_id, year, country_code, region, value,
       rank() OVER (PARTITION BY indicator_id, year, region ORDER BY value DESC NULLS FIRST) AS rank_by_region
FROM indicator_facts WHERE region <> 'nan'
