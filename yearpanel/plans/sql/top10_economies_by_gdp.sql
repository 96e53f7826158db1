SELECT year, rank_gdp_by_year, country_code, country_name, region, gdp
FROM (
  SELECT year, country_code, country_name, region, value AS gdp,
         rank() OVER (PARTITION BY year ORDER BY value DESC NULLS FIRST) AS rank_gdp_by_year
  FROM indicator_facts
  WHERE region <> 'nan'
    AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp')
) r
WHERE rank_gdp_by_year <= 10
