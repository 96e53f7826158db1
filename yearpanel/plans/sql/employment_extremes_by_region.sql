WITH r AS (
  SELECT year, region, country_code, value FROM indicator_facts
  WHERE region <> 'nan' AND value IS NOT NULL
    AND indicator_id IN (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'unemployment')
), lo AS (
  SELECT year, region, country_code, value,
         row_number() OVER (PARTITION BY year, region ORDER BY value ASC, country_code ASC) AS k FROM r
), hi AS (
  SELECT year, region, country_code, value,
         row_number() OVER (PARTITION BY year, region ORDER BY value DESC, country_code ASC) AS k FROM r
)
SELECT lo.year, lo.region, lo.country_code AS lowest_unemployment_code, lo.value AS lowest_unemployment,
       hi.country_code AS highest_unemployment_code, hi.value AS highest_unemployment
FROM lo JOIN hi ON lo.year = hi.year AND lo.region = hi.region AND hi.k = 1
WHERE lo.k = 1
