WITH p AS (SELECT DISTINCT * FROM api_pages),
f AS (
  SELECT fetch_id, indicator, date_range, page, status, fetched_at,
         CASE WHEN status <> 200 OR NOT json_valid(body) THEN true
              WHEN json_array_length(body) < 2 THEN true
              WHEN json_type(json_extract(body, '$[1]')) <> 'ARRAY' THEN true
              WHEN json_array_length(json_extract(body, '$[1]')) = 0 THEN true
              ELSE false END AS bad
  FROM p
), c AS (SELECT fetch_id, min(page) FILTER (WHERE bad) AS cut FROM f GROUP BY fetch_id)
SELECT DISTINCT f.fetch_id, f.indicator, f.date_range, f.page, f.status, f.fetched_at
FROM f JOIN c USING (fetch_id)
WHERE c.cut IS NULL OR f.page < c.cut
