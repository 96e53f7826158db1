WITH r AS (
  SELECT indicator_id, country_code, region, year,
         rank() OVER (PARTITION BY indicator_id, year, region ORDER BY value DESC NULLS FIRST) AS rank_by_region
  FROM indicator_facts WHERE region <> 'nan'
)
SELECT c.indicator_id, c.country_code, c.region, c.year, c.rank_by_region,
       p.rank_by_region AS prev_rank_by_region, p.rank_by_region - c.rank_by_region AS rank_change
FROM r c JOIN r p
  ON p.indicator_id = c.indicator_id AND p.country_code = c.country_code
 AND p.year = c.year - 1 AND p.region = c.region
