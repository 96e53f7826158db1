SELECT year, country_code, country_name, region, value AS gdp
FROM indicator_facts
WHERE region <> 'nan'
  AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp')
