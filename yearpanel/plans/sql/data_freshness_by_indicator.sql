WITH o AS (
  SELECT indicator.id AS indicator_id, max(landed_at) AS last_landed_at,
         max(CASE WHEN value IS NOT NULL AND NOT isnan(value) AND regexp_full_match(date, '[0-9]+') THEN CAST(date AS INTEGER) END) AS latest_source_year
  FROM observations GROUP BY 1
), f AS (SELECT indicator_id, max(year) AS stored_year FROM indicator_facts GROUP BY 1)
SELECT c.indicator_id, c.table_name, c.active, o.last_landed_at, o.latest_source_year, f.stored_year,
       o.latest_source_year - f.stored_year AS lag_years
FROM indicator_catalogue c LEFT JOIN o USING (indicator_id) LEFT JOIN f USING (indicator_id)
