SELECT f.country_code, f.year,
       max(f.value) FILTER (WHERE c.table_name = 'unemployment') AS unemployment,
       max(f.value) FILTER (WHERE c.table_name = 'cpi') AS cpi,
       max(f.value) FILTER (WHERE c.table_name = 'gdp') AS gdp,
       max(f.value) FILTER (WHERE c.table_name = 'exports') AS exports,
       max(f.value) FILTER (WHERE c.table_name = 'industrial') AS industrial
FROM indicator_facts f JOIN indicator_catalogue c ON c.indicator_id = f.indicator_id
WHERE c.table_name IN ('unemployment', 'cpi', 'gdp', 'exports', 'industrial')
GROUP BY f.country_code, f.year
