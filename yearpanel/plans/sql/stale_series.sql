WITH e AS (SELECT * FROM indicator_facts WHERE region <> 'nan'),
s AS (SELECT indicator_id, country_code, max(year) AS last_year FROM e GROUP BY 1, 2),
n AS (SELECT indicator_id, max(year) AS indicator_last_year FROM e GROUP BY 1)
SELECT s.indicator_id, s.country_code, s.last_year, n.indicator_last_year,
       n.indicator_last_year - s.last_year AS years_behind
FROM s JOIN n USING (indicator_id)
WHERE s.last_year < n.indicator_last_year
