SELECT indicator_id, region, year, count(*) AS countries, count(value) AS reporting,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM indicator_facts WHERE region <> 'nan'
GROUP BY indicator_id, region, year
