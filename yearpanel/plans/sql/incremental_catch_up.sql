WITH ind AS (SELECT indicator_id FROM indicator_catalogue WHERE table_name = 'gdp'),
m AS (SELECT max(year) AS mark FROM indicator_facts WHERE indicator_id IN (SELECT indicator_id FROM ind)),
v AS (
  SELECT * FROM observations
  WHERE countryiso3code IS NOT NULL AND date IS NOT NULL
    AND indicator.id IN (SELECT indicator_id FROM ind)
    AND regexp_full_match(date, '[0-9]+')
    AND date = CAST(TRY_CAST(date AS INTEGER) AS VARCHAR)
    AND CAST(date AS INTEGER) > (SELECT mark FROM m)
  QUALIFY row_number() OVER (PARTITION BY indicator.id, countryiso3code, date ORDER BY landed_at DESC, fetch_id DESC, indicator.value DESC NULLS LAST, country.id DESC NULLS LAST, country.value DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, obs_status DESC NULLS LAST, decimal DESC NULLS LAST) = 1
), e AS (SELECT code FROM economies WHERE code IS NOT NULL AND code <> '' GROUP BY code),
c AS (
  SELECT CAST(v.date AS INTEGER) AS year, count(*) AS n
  FROM v JOIN e ON v.countryiso3code = e.code
  WHERE v.value IS NOT NULL AND NOT isnan(v.value)
  GROUP BY 1
), s AS (
  SELECT CAST(g.y AS INTEGER) AS y FROM m, LATERAL (SELECT unnest(range(m.mark + 1, m.mark + 2 + (SELECT count(*) FROM c))) AS y) g
), stop AS (SELECT min(y) AS y FROM s WHERE y NOT IN (SELECT year FROM c))
SELECT CAST(row_number() OVER (ORDER BY s.y) AS INTEGER) AS step, s.y AS year, coalesce(c.n, 0) AS rows_loaded
FROM s LEFT JOIN c ON c.year = s.y
WHERE s.y <= (SELECT y FROM stop)
