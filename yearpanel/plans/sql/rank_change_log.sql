WITH m AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month FROM observations),
v AS (
  SELECT m.month, o.* FROM m JOIN observations o ON date_trunc('month', o.landed_at) <= m.month
  WHERE o.countryiso3code IS NOT NULL AND regexp_full_match(o.date, '[0-9]{4}')
  QUALIFY row_number() OVER (PARTITION BY m.month, o.indicator.id, o.countryiso3code, o.date ORDER BY o.landed_at DESC, o.fetch_id DESC, o.indicator.value DESC NULLS LAST, o.country.id DESC NULLS LAST, o.country.value DESC NULLS LAST, o.value DESC NULLS LAST) = 1
), r AS (
  SELECT month, v.indicator.id AS indicator_id, CAST(date AS INTEGER) AS year, countryiso3code AS country_code,
         rank() OVER (PARTITION BY month, v.indicator.id, date ORDER BY value DESC) AS rank_by_year,
         rank() OVER (PARTITION BY month, v.indicator.id, date, region ORDER BY value DESC) AS rank_by_region
  FROM v JOIN (SELECT code, min(region) AS region FROM economies GROUP BY code) e ON countryiso3code = code
  WHERE value IS NOT NULL AND NOT isnan(value) AND region <> 'nan'
), k AS (SELECT DISTINCT indicator_id, year, country_code FROM r),
s AS (
  SELECT m.month, k.*, r.rank_by_year, r.rank_by_region,
         lag(r.rank_by_year) OVER w AS old_year, lag(r.rank_by_region) OVER w AS old_region
  FROM m CROSS JOIN k
  LEFT JOIN r ON r.month = m.month AND r.indicator_id = k.indicator_id AND r.year = k.year AND r.country_code = k.country_code
  WINDOW w AS (PARTITION BY k.indicator_id, k.year, k.country_code ORDER BY m.month)
)
SELECT month, indicator_id, year, country_code, rank_by_year, rank_by_region
FROM s WHERE rank_by_year IS DISTINCT FROM old_year OR rank_by_region IS DISTINCT FROM old_region
