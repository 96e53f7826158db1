SELECT DISTINCT fetch_id, page, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS reason, fetched_at
FROM api_pages
WHERE status <> 200 OR NOT json_valid(body)
