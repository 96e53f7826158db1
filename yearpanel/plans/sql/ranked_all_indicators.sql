SELECT f.indicator_id, c.table_name, f.year, f.country_code, f.country_name, f.region, f.value,
       avg(f.value) OVER (PARTITION BY f.indicator_id, f.year) AS avg_by_year,
       avg(f.value) OVER (PARTITION BY f.indicator_id, f.region) AS avg_by_region,
       rank() OVER (PARTITION BY f.indicator_id, f.year ORDER BY f.value DESC NULLS FIRST) AS rank_by_year,
       rank() OVER (PARTITION BY f.indicator_id, f.year, f.region ORDER BY f.value DESC NULLS FIRST) AS rank_by_region
FROM indicator_facts f LEFT JOIN indicator_catalogue c ON c.indicator_id = f.indicator_id
WHERE f.region <> 'nan'
