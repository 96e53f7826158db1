WITH p AS (SELECT DISTINCT * FROM api_pages),
f AS (
  SELECT *, json_valid(body) AS valid,
         CASE WHEN NOT json_valid(body) THEN false
              WHEN json_array_length(body) < 2 THEN true
              WHEN json_type(json_extract(body, '$[1]')) <> 'ARRAY' THEN true
              WHEN json_array_length(json_extract(body, '$[1]')) = 0 THEN true
              ELSE false END AS is_end
  FROM p
), e AS (SELECT fetch_id, min(page) FILTER (WHERE is_end) AS end_page FROM f GROUP BY fetch_id),
t AS (SELECT f.* FROM f JOIN e USING (fetch_id) WHERE e.end_page IS NULL OR f.page < e.end_page),
failed AS (SELECT DISTINCT fetch_id FROM t WHERE status <> 200 OR NOT valid)
SELECT fetch_id, indicator, date_range, page, status, fetched_at, body
FROM t WHERE fetch_id NOT IN (SELECT fetch_id FROM failed)
